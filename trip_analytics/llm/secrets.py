"""Credentials in texts, judged by who else in the corpus holds them.

Three shapes are always reported: an assignment to a password-like name, a cloud
access key and a long hexadecimal run.  Other long opaque strings are only
candidates.  Each candidate's hash is counted over the whole corpus by distinct
repositories and owners: a string that many owners hold is a copied example, one
that a single owner holds looks like a live credential and is reported as well.

Everything is DataFrame expressions.  Texts are read once; what is shuffled are
candidates' hashes and positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trip_analytics.llm.links import stored

#: Kinds of secret in the order in which equal starts are listed.  ``value`` is the
#: group that holds the secret itself, of ``least`` characters at least.
ASSIGN = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
BASE_KINDS = (("assign", ASSIGN, 1, 6), ("access", ACCESS, 0, 20), ("hex", HEX, 0, 24))
#: A candidate run of key-like characters; it must mix both cases and digits.
OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}"
#: Places where neighbours change between lower case, upper case and digits.  Words joined to a link,
#: path or name have few of them; a random string of letters and digits has one in every two or three characters.
CHANGE = r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"
CHARACTERS_PER_CHANGE = 6
#: A candidate is live-looking if no more owners hold it and, where repositories are known, no more of those.
LIVE_OWNERS = 1
LIVE_REPOSITORIES = 3
MASK = "[SECRET]"

SPAN = "struct<start: int, end: int, kind: int, value: bigint>"


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern, leftmost and not overlapping, with their offsets in characters.

    The text between matches gives the distance from one to the next.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    start = F.expr("struct(0 AS at, CAST(array() AS array<struct<start: int, end: int, found: string>>) AS out)")

    def step(so_far: Column, piece: Column) -> Column:
        begin = so_far["at"] + piece["gap"]
        end = begin + F.coalesce(F.length(piece["found"]), F.lit(0))
        found = F.struct(begin.alias("start"), end.alias("end"), piece["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(so_far["out"], F.array(found)).alias("out"))

    pieces = F.arrays_zip(gaps.alias("gap"), matches.alias("found"))
    every = F.aggregate(pieces, start, step, lambda x: F.filter(x["out"], lambda m: m["found"].isNotNull()))
    return F.when(F.size(matches) > 0, every)


def _spans(text: Column, number: int, pattern: str, group: int, least: int) -> Column:
    """Matches of one kind whose secret is long enough, with a hash of the secret."""

    def secret(m: Column) -> Column:
        return F.regexp_extract(m["found"], pattern, group) if group else m["found"]

    long_enough = F.filter(located(text, pattern), lambda m: F.length(secret(m)) >= least)
    spans = F.transform(
        long_enough,
        lambda m: F.struct(m["start"], m["end"], F.lit(number).alias("kind"), F.xxhash64(secret(m)).alias("value")),
    )
    return F.coalesce(spans, F.expr("array()")).cast(f"array<{SPAN}>")


def base_spans(text: Column) -> Column:
    """Spans of the three shapes that are always reported, by start and kind."""
    # runs too short to count are skipped in the search itself, which changes no longer run
    patterns = {"access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
    kinds = [_spans(text, k, patterns.get(name, p), group, n) for k, (name, p, group, n) in enumerate(BASE_KINDS)]
    return F.array_sort(F.concat(*kinds))


def candidate_spans(text: Column, base: Column) -> Column:
    """Opaque strings outside the ``base`` spans."""
    opaque = F.filter(
        located(text, OPAQUE),
        lambda m: m["found"].rlike("[a-z]")
        & m["found"].rlike("[A-Z]")
        & m["found"].rlike("[0-9]")
        & (F.regexp_count(m["found"], F.lit(CHANGE)) * CHARACTERS_PER_CHANGE >= F.length(m["found"]))
        & ~F.exists(base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])),
    )
    spans = F.transform(
        opaque,
        lambda m: F.struct(m["start"], m["end"], F.lit(len(BASE_KINDS)).alias("kind"), F.xxhash64(m["found"]).alias("value")),
    )
    return F.coalesce(spans, F.expr("array()")).cast(f"array<{SPAN}>")


def find_secrets(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", repository: str | None = None, owner: str = "source"
) -> DataFrame:
    """Secrets of every text, and how many owners and repositories hold each.

    Returns one row per document: ``doc_id``, ``text_key`` (tells apart texts under
    one id), ``base`` (spans of the three fixed shapes) and ``spans`` (those and the
    live-looking candidates), both arrays of (start, end, kind, value hash, owners,
    repositories) ordered by start and kind, end exclusive, in characters.

    Without a ``repository`` column each document counts as one, and owners alone decide
    what is live: one owner's key may stand in any number of documents.

    Null and empty texts hold no secret.  Null owners and repositories are not
    counted.  Repeated rows get the same result and count once.  Other columns are
    ignored.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(text).alias("text_key"),
        F.col(owner).alias("owner"),
        F.col(repository or doc_id).alias("repository"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    rows = rows.withColumn("base", base_spans(F.col("text")))
    found = stored(
        rows.select(
            "doc_id", "text_key", "owner", "repository", "base", candidate_spans(F.col("text"), F.col("base")).alias("more")
        ),
        "secret-candidates",
    )
    each = found.where("size(base) + size(more) > 0").select(
        "doc_id", "text_key", "owner", "repository", F.explode(F.concat("base", "more")).alias("span")
    )
    held = each.groupBy(F.col("span.value").alias("value")).agg(
        F.count_distinct("owner").cast("int").alias("owners"),
        F.count_distinct("repository").cast("int").alias("repositories"),
    )
    # stored, so that the join can split the rows of a string that very many documents hold
    judged = each.withColumn("value", F.col("span.value")).join(stored(held, "secret-owners"), "value")
    live = F.col("owners") <= LIVE_OWNERS
    if repository:
        live &= F.col("repositories") <= LIVE_REPOSITORIES
    per_text = (
        judged.where((F.col("span.kind") < len(BASE_KINDS)) | live)
        .select("doc_id", "text_key", F.struct("span.start", "span.end", "span.kind", "value", "owners", "repositories").alias("span"))
        .groupBy("doc_id", "text_key")
        .agg(F.array_sort(F.collect_set("span")).alias("spans"))
    )
    none = F.expr("array()").cast(per_text.schema["spans"].dataType)
    keys = found.select("doc_id", "text_key").alias("f")
    same = F.col("f.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("f.text_key") == F.col("p.text_key"))
    return (
        keys.join(per_text.alias("p"), same, "left")
        .select("f.doc_id", "f.text_key", F.coalesce("spans", none).alias("spans"))
        .select("doc_id", "text_key", F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS)).alias("base"), "spans")
    )


def masked(text: Column, spans: Column) -> Column:
    """The text with each run of overlapping spans replaced by ``MASK``."""

    def step(so_far: Column, span: Column) -> Column:
        between = F.concat(F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"]), F.lit(MASK))
        out = F.concat(so_far["out"], F.when(span["start"] >= so_far["at"], between).otherwise(F.lit("")))
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), out.alias("out"))

    def finish(so_far: Column) -> Column:
        return F.concat(so_far["out"], F.substring(text, so_far["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, F.expr("struct(0 AS at, '' AS out)"), step, finish)).otherwise(text)


def mask_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """The documents with all secrets in ``text`` masked and their other columns unchanged.

    ``n_chars``, if there is such a column, follows the new text.
    """
    found = find_secrets(docs, doc_id, text, owner=owner).where("size(spans) > 0")
    found = found.select(F.col("doc_id").alias("_secret_doc"), F.col("text_key").alias("_secret_text"), "spans")
    found = found.dropDuplicates(["_secret_doc", "_secret_text"]).withColumnRenamed("spans", "_secret_spans")
    same = F.col(doc_id).eqNullSafe(F.col("_secret_doc")) & (F.xxhash64(text) == F.col("_secret_text"))
    new = F.when(F.col("_secret_spans").isNotNull(), masked(F.col(text), F.col("_secret_spans"))).otherwise(F.col(text))
    out = docs.join(found, same, "left").withColumn(text, new)
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("_secret_spans").isNotNull(), length).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def listing(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(name) for name, *_ in BASE_KINDS], F.lit("owned"))
    one = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return F.concat_ws(",", one)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest and list of spans, and how many are copied examples."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, (name, *_) in enumerate(BASE_KINDS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listing(F.col("base")), 256).alias("base_sha256"),
        listing(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["owners"] > LIVE_OWNERS)).cast("long").alias("n_copied"),
    )
