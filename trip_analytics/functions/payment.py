"""Payment type labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment codes of the yellow-taxi data dictionary and their labels.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
}
# Label for every other code, for NULL and for text that is not a whole number.
VOIDED_LABEL = "Voided trip"


def payment_label(code: Column) -> Column:
    """Label of a payment code given as text or number.

    The code is read as a whole number; text that is not one (``CSH``) gives
    NULL and so the voided label.  Never raises.
    """
    number = code.try_cast("int")
    expr = None
    for value, label in PAYMENT_LABELS.items():
        expr = (F.when if expr is None else expr.when)(number == value, F.lit(label))
    return expr.otherwise(F.lit(VOIDED_LABEL))
