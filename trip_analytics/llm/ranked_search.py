"""Ranked search of documents for the terms of items, by branch and bound over tries.

Each document becomes the list of the terms that any item asks for, most frequent
first, so that documents with the same common terms share a path of a trie.  Every
subtree keeps the highest count of each term and the smallest length factor below
it.  These bound the score that an item can reach there, and whole subtrees are left
out once an item has enough better documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trip_analytics.llm.blocks import Best, Search, lists, ranges, search_in_blocks
from trip_analytics.llm.links import stored
from trip_analytics.llm.words import LOWER_ALNUM, Words, text_chunks

#: Documents returned for each item.
RESULTS = 10
#: Share in percent that a document's length has in its length factor.
LENGTH_WEIGHT = 75
#: A term's part of the score is below its weight times this.
SCALE = 1_000_000
#: Bits of the table that tells which terms any item may ask for (2 MB).  A term let
#: through by mistake has no weight in any item.
ASKED_BITS = 1 << 24
#: Terms of documents that one task searches.
TERMS_PER_BLOCK = 1 << 20
#: Documents that are scored together at the end of a path.
LEAF_DOCUMENTS = 64
#: Weights of items by term that are held at once.
WEIGHTS_AT_ONCE = 1 << 22

TERM_COUNTS = "id {id_type}, n_terms long, terms array<long>, counts array<long>"


def _grouped(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def term_counts(rows: DataFrame, asked: Callable[[], np.ndarray] | None = None) -> DataFrame:
    """``id``, ``n_terms`` (with repeats), ``terms`` (hashes) and their ``counts`` of each (id, text).

    Terms are runs of digits, letters and non-ASCII characters, with A to Z in lower
    case.  With ``asked``, a bit table, ``terms`` holds only those found in it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = asked() if asked else None
        for batch in batches:
            for first, texts in text_chunks(batch.column(1)):
                words = Words(texts, LOWER_ALNUM, lower=True)
                terms, row = words.hashes(), words.row_of_word()
                if table is not None:
                    place = terms & np.uint64(ASKED_BITS - 1)
                    held = table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1
                    terms, row = terms[held], row[held]
                order = np.lexsort((terms, row))
                terms, row = terms[order], row[order]
                new = np.flatnonzero(np.append(True, (np.diff(terms) != 0) | (np.diff(row) != 0))) if len(terms) else order
                ends = np.searchsorted(row[new], np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.array(words.counts()),
                        _grouped(terms[new].view(np.int64), ends),
                        _grouped(np.diff(np.append(new, len(terms))), ends),
                    ],
                    ["id", "n_terms", "terms", "counts"],
                )

    return rows.mapInArrow(count, TERM_COUNTS.format(id_type=rows.schema[0].dataType.simpleString()))


def asked_terms(items: DataFrame) -> np.ndarray:
    """A table of ``ASKED_BITS`` bits with those of the items' terms set."""
    place = F.pmod(F.col("term"), F.lit(ASKED_BITS))
    bit = F.expr(f"shiftleft(1L, CAST(pmod(term, {ASKED_BITS}) % 64 AS INT))")
    held = items.select(F.explode("terms").alias("term")).groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    table = np.zeros(ASKED_BITS // 64, np.int64)
    for row in held.toLocalIterator():
        table[row["word"]] = row["bits"]
    return table.view(np.uint64)


def _saturated(counts: np.ndarray, factor: np.ndarray | int) -> np.ndarray:
    return (1000 * SCALE * counts) // (1000 * counts + 8 * factor)


class _Node:
    """A subtree: its documents if it is a leaf, else its children; its terms' highest
    counts and its smallest length factor."""

    __slots__ = ("children", "factor", "most", "rows", "terms")

    def __init__(self, rows: np.ndarray | None):
        self.rows, self.children = rows, []


class Trie:
    """The documents of one block by their terms, most frequent first."""

    def __init__(self, docs: pa.Table):
        self.ids, self.factors = docs["doc_id"].to_numpy(), docs["factor"].to_numpy()
        terms, self.starts = lists(docs["terms"])
        self.vocabulary, place, frequency = np.unique(terms, return_inverse=True, return_counts=True)
        self.rank = np.empty(len(frequency), np.int64)
        self.rank[np.argsort(-frequency, kind="stable")] = np.arange(len(frequency))
        ranks = self.rank[place]
        order = np.lexsort((ranks, np.repeat(np.arange(len(self.ids)), np.diff(self.starts))))
        self.ranks, self.counts = ranks[order], lists(docs["counts"])[0][order]
        self.root = self._grow()

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.starts[rows + 1] - self.starts[rows]
        return ranges(self.starts[rows], sizes), np.repeat(np.arange(len(rows)), sizes)

    def _branches(self, rows: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, int]]:
        """Documents by their next term; neighbours with few documents stay together."""
        while True:
            place = self.starts[rows] + depth
            over = place >= self.starts[rows + 1]
            term = np.where(over, len(self.rank), self.ranks[np.minimum(place, len(self.ranks) - 1)])
            if over.all() or (term != term[0]).any():
                break
            depth += 1  # a path without branches
        order = np.argsort(term, kind="stable")
        rows, term = rows[order], term[order]
        if over.all():  # equal terms
            cuts = np.arange(LEAF_DOCUMENTS, len(rows), LEAF_DOCUMENTS)
        else:
            cuts = np.flatnonzero(np.diff(term)) + 1
        first = 0
        for last, end in zip([0, *cuts], [*cuts, len(rows)], strict=True):
            if end - first > LEAF_DOCUMENTS and last > first:
                yield rows[first:last], depth
                first = last
        yield rows[first:], depth + 1

    def _grow(self) -> _Node:
        root = _Node(np.arange(len(self.ids)))
        nodes, open_nodes = [root], [(root, 0)]
        while open_nodes:  # not by recursion, as a path may be as long as a document
            node, depth = open_nodes.pop()
            if len(node.rows) <= LEAF_DOCUMENTS:
                continue
            for rows, below in self._branches(node.rows, depth):
                child = _Node(rows)
                node.children.append(child)
                open_nodes.append((child, below))
            nodes += node.children
            node.rows = None
        for node in reversed(nodes):
            if node.rows is not None:
                entries, _ = self._entries(node.rows)
                terms, counts, node.factor = self.ranks[entries], self.counts[entries], int(self.factors[node.rows].min())
            else:
                terms = np.concatenate([c.terms for c in node.children])
                counts = np.concatenate([c.most for c in node.children])
                node.factor = min(c.factor for c in node.children)
            order = np.argsort(terms, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(terms[order]) != 0))
            node.terms, node.most = terms[order][first], np.maximum.reduceat(counts[order], first)
        return root

    def search(self, terms: np.ndarray, starts: np.ndarray, weights: np.ndarray, results: int) -> Best:
        """The best documents of each item, given as ragged arrays of terms and weights."""
        place = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == terms
        used, column = np.unique(self.rank[place[known]], return_inverse=True)
        exact = float if weights.sum() * SCALE < 2**53 else np.int64
        asked = np.zeros((len(starts) - 1, len(used)), exact)
        asked[np.repeat(np.arange(len(starts) - 1), np.diff(starts))[known], column] = weights[known]
        columns = np.full(len(self.rank), -1)
        columns[used] = np.arange(len(used))

        best = Best(len(asked), results)
        every = np.arange(len(asked))
        stack = [(self.root, every, np.full(len(every), np.iinfo(np.int64).max))]
        while stack:
            node, items, bound = stack.pop()
            items = items[bound >= np.maximum(best.least(items), 1)]
            if not len(items):
                continue
            if node.rows is not None:
                self._score(node.rows, items, asked, columns, best)
                continue
            branches = []
            for child in node.children:
                column = columns[child.terms]
                held = column >= 0
                reach = _saturated(child.most[held], child.factor).astype(exact)
                branches.append((child, items, asked[np.ix_(items, column[held])] @ reach))
            stack += sorted(branches, key=lambda b: b[2].sum())  # the most promising is next
        return best

    def _score(self, rows: np.ndarray, items: np.ndarray, asked: np.ndarray, columns: np.ndarray, best: Best) -> None:
        entries, row = self._entries(rows)
        column = columns[self.ranks[entries]]
        held = column >= 0
        entries, row = entries[held], row[held]
        used, column = np.unique(column[held], return_inverse=True)
        parts = np.zeros((len(used), len(rows)), asked.dtype)
        parts[column, row] = _saturated(self.counts[entries], self.factors[rows][row])
        scores = (asked[np.ix_(items, used)] @ parts).astype(np.int64)
        best.add(items, np.where(scores > 0, scores, Best.NONE), self.ids[rows])


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    results: int = RESULTS,
) -> DataFrame:
    """The ``results`` documents that match each item's text best.

    A rare term weighs more than a frequent one, repeats of a term in a document add
    less and less, and long documents need more of them.  All of it is integer
    arithmetic but the logarithm in a term's weight, so that equal documents tie:
    then the smaller id is first.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and
    ``score``, above 0; an item without a match has no row.

    Null and empty texts have no terms.  Items that repeat in id and text count once,
    and texts of one id are searched as one.  Repeated documents each have a row.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    asking = stored(term_counts(items.select(item_id, text).distinct()), "item-terms")
    asked = spark.sparkContext.broadcast(asked_terms(asking))
    texts = docs.select(F.col(doc_id).cast("long"), text)
    found = stored(term_counts(texts, lambda: asked.value), "document-terms")
    filled = F.count_if(F.col("n_terms") > 0)
    total = found.agg(filled.alias("n"), F.sum("n_terms").alias("terms"), F.sum(F.size("terms")).alias("asked")).first()
    n, all_terms, blocks = total["n"], max(1, total["terms"] or 0), 1 + (total["asked"] or 0) // TERMS_PER_BLOCK

    each = asking.select("id", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    each = each.groupBy("id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("repeats"))
    holding = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.col("df") + 1)))
    weighted = each.join(holding, "term").select("id", "term", (weight * F.col("repeats")).alias("weight")).where("weight > 0")
    wanted = (
        weighted.groupBy("id")
        .agg(F.collect_list(F.struct("term", "weight")).alias("t"))
        .select(F.col("id").alias("item_id"), F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    )
    length = F.expr(f"{100 - LENGTH_WEIGHT} + ({LENGTH_WEIGHT} * n_terms * {n}L) div {all_terms}L")
    records = found.where(F.size("terms") > 0).select(
        F.col("id").alias("doc_id"), length.alias("factor"), "terms", "counts",
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("long").alias("block"),
    )

    def index(documents: pa.Table) -> Search:
        trie = Trie(documents)
        at_once = max(1, WEIGHTS_AT_ONCE // len(trie.vocabulary))

        def search(queries: pa.Table) -> pa.RecordBatch:
            parts = []
            for k in range(0, len(queries), at_once):
                part = queries.slice(k, at_once)
                terms, starts = lists(part["terms"])
                query, ids, scores = trie.search(terms, starts, lists(part["weights"])[0], results).found()
                parts.append((query + k, ids, scores))
            query, ids, scores = (np.concatenate(p) for p in zip(*parts, strict=True))
            item = queries["item_id"].combine_chunks().take(pa.array(query))
            return pa.RecordBatch.from_arrays([item, pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

        return search

    id_type = items.schema[item_id].dataType.simpleString()
    best = search_in_blocks(records, wanted, blocks, index, f"item_id {id_type}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    documents, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return best_documents(documents, benchmark)
