"""Reading numbers and codes from loosely typed feed columns.

Feeds deliver the same field as text in one file and as a number in another.
These helpers never raise on bad input: text that is not a number becomes
NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

# Exact text values that zone files use for "no value".
NULL_MARKERS = ("N/A", "NA", "")

# Decimal number text: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent, surrounding blanks allowed.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def as_double(c: Column, dtype: DataType | None = None) -> Column:
    """Number as DOUBLE; text such as ``148.0`` parses, ``NV`` or empty text is NULL.

    Text must be a decimal number: Spark's own cast would also accept Java
    number suffixes (``1d``, ``2f``), which are not numbers in a feed.
    """
    if dtype is None or isinstance(dtype, StringType):
        return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
    return c.try_cast("double")


def as_int(c: Column, dtype: DataType) -> Column:
    """Whole number as INT, truncated toward zero.

    Text and fractional input go through DOUBLE first, because ``'1.0'`` does
    not cast to INT directly.  Values out of INT range become NULL.
    """
    if isinstance(dtype, IntegralType):
        return c.try_cast("int")
    return as_double(c, dtype).try_cast("int")


def code_text(c: Column, dtype: DataType) -> Column:
    """A code as text: text is kept as it is, numbers are written without a
    fractional part when they are whole (``1.0`` gives ``1``)."""
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, IntegralType):
        return c.cast("string")
    if isinstance(dtype, FractionalType):
        whole = c == F.floor(c)
        as_whole = c.try_cast("bigint").cast("string")
        return F.when(whole, F.coalesce(as_whole, c.cast("string"))).otherwise(c.cast("string"))
    return c.cast("string")


def null_markers_to_null(c: Column, markers: tuple[str, ...] = NULL_MARKERS) -> Column:
    """Exact marker texts (``N/A``, ``NA``, empty) become NULL; other text is untouched."""
    return F.when(c.isin(*markers), F.lit(None).cast("string")).otherwise(c)
