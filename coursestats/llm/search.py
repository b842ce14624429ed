"""Ranked search: the best documents for every item of a list, scored by shared terms.

The work is a hybrid of two classic orders of evaluation.  Within a window of documents,
an item's short posting lists are taken term by term and summed into accumulators.  The
summed accumulators then count as one more list with a known bound, next to the long
lists, and documents are visited with skipping: a list whose bound, together with all
smaller bounds, cannot reach the score of the worst document kept so far brings no
candidates of its own, and a candidate is dropped as soon as the lists still to be looked
up cannot lift it that far.  Numpy handles the documents of a window together.

Scores are integers.  A term's weight is floor(1000 * ln((2N + 2) / (2df + 1))); a
document adds weight * ((10^9 * tf) div (1000 * tf + 8 * m)) for it, where m grows from
25 by 75 times the document's length over the mean length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursestats.operators.aggregates import top_k_per_group
from coursestats.workspace import stored

# Documents visited together.
WINDOW_ROWS = 8192
# A list with postings in at most one document of this many is short.
SHORT_LIST_SHARE = 16
# Items are searched in blocks, so that what every task receives stays below this size.
ITEM_BLOCK_BYTES = 16_000_000
# The best documents of an item are gathered from this many slices first.
SLICES = 64

# Terms are runs of digits, letters and non-ASCII characters, with A-Z in lower case.
_AS_TERM_BYTE = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in order, as UTF-8 bytes; none for NULL."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_AS_TERM_BYTE).split()


def _item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[int | None, Counter]]]:
    """The items' ids and term counts, in blocks of a bounded size."""
    block, size = [], 0
    for row in items.toLocalIterator():
        terms = Counter(text_terms(row.text))
        block.append((row.item_id, terms))
        size += sum(map(len, terms)) + 64 * len(terms)
        if size > block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _count_terms(vocabulary):
    """A task function from documents to their length and their counts of known terms."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabulary.value
        for batch in batches:
            lengths, numbers, counts = [], [], []
            for text in batch["text"]:
                terms = text_terms(text)
                found = Counter(map(known.get, terms))
                found.pop(None, None)
                lengths.append(len(terms))
                numbers.append(np.fromiter(found.keys(), "int32", len(found)))
                counts.append(np.fromiter(found.values(), "int32", len(found)))
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "length": lengths, "terms": numbers, "counts": counts})

    return count


class Window:
    """The posting lists of one window of documents."""

    def __init__(self, docs: pd.DataFrame, n_docs: int, n_terms: int):
        self.ids = docs["doc_id"].to_numpy("int64")
        sizes = docs["terms"].map(len).to_numpy()
        spread = 25 + 75 * docs["length"].to_numpy("int64") * n_docs // n_terms
        rows = np.repeat(np.arange(len(docs)), sizes)
        terms = np.concatenate(docs["terms"].to_numpy())
        counts = np.concatenate(docs["counts"].to_numpy()).astype("int64")
        order = np.argsort(terms, kind="stable")
        self.rows = rows[order]
        self.impacts = (10**9 * counts // (1000 * counts + 8 * spread[rows]))[order]
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.bounds = np.maximum.reduceat(self.impacts, starts) if len(starts) else starts
        self.starts = np.append(starts, len(terms))

    def lists(self, terms: np.ndarray, weights: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """(bound, rows, scores) of each of ``terms`` that occurs in the window."""
        at = np.searchsorted(self.terms, terms)
        at[at == len(self.terms)] = 0
        found = np.flatnonzero(self.terms[at] == terms) if len(self.terms) else []
        return [
            (int(self.bounds[i] * w), self.rows[self.starts[i]:self.starts[i + 1]],
             self.impacts[self.starts[i]:self.starts[i + 1]] * w)
            for i, w in zip(at[found], weights[found])]

    def best(self, terms: np.ndarray, weights: np.ndarray, limit: int, least: int) -> list[tuple[int, int]]:
        """(-score, doc_id) of the window's best documents with at least the score ``least``."""
        lists = self.lists(terms, weights)
        short = [x for x in lists if len(x[1]) * SHORT_LIST_SHARE <= len(self.ids)]
        long = sorted((x for x in lists if len(x[1]) * SHORT_LIST_SHARE > len(self.ids)), key=lambda x: x[0])
        sums = np.zeros(len(self.ids), "int64")
        for _, rows, scores in short:
            sums[rows] += scores
        if len(sums) > limit:  # that many documents already have these scores
            least = max(least, int(np.partition(sums, -limit)[-limit]))
        reach = sum(bound for bound, _, _ in long)
        wanted = sums + reach >= least if short else np.zeros(len(sums), bool)
        wanted &= sums > 0
        below = int(sums.max(initial=0))
        for bound, rows, _ in long:
            below += bound
            if below >= least:
                wanted[rows] = True
        rows = np.flatnonzero(wanted)
        totals = sums[rows]
        for bound, places, scores in reversed(long):
            hopeful = totals + reach >= least
            rows, totals = rows[hopeful], totals[hopeful]
            at = np.searchsorted(places, rows)
            at[at == len(places)] = 0
            totals = totals + np.where(places[at] == rows, scores[at], 0)
            reach -= bound
        good = totals >= max(least, 1)
        ids, totals = self.ids[rows[good]], totals[good]
        top = np.lexsort((ids, -totals))[:limit]
        return list(zip((-totals[top]).tolist(), ids[top].tolist()))


def _rank(search, limit: int, n_docs: int, n_terms: int, window_rows: int) -> Callable:
    """A task function from counted documents to their best ones for every item."""

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = search.value
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        for batch in batches:
            for at in range(0, len(batch), window_rows):
                window = Window(batch.iloc[at:at + window_rows], n_docs, n_terms)
                for i, (_, terms, weights) in enumerate(items):
                    least = -best[i][-1][0] if len(best[i]) == limit else 1
                    found = window.best(terms, weights, limit, least)
                    if found:
                        best[i] = sorted(best[i] + found)[:limit]
        yield pd.DataFrame(
            [(i, items[i][0], doc_id, -score) for i, kept in enumerate(best) for score, doc_id in kept],
            columns=["item", "item_id", "doc_id", "score"]).astype({"item_id": "Int64"})

    return rank


def search_documents(
    documents: DataFrame,
    items: DataFrame,
    limit: int = 10,
    window_rows: int = WINDOW_ROWS,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """item_id, rank, doc_id and score of the ``limit`` best ``documents`` for each of ``items``.

    Documents are (doc_id, text), items (item_id, text); other columns are ignored.
    Every document is searched whole.  Equal scores rank by ascending doc_id, and a
    document without a common term is never returned, so an item may have fewer rows
    or none.  A NULL or empty text has no terms.  Documents without an id are left out;
    repeated documents rank each for itself; repeated item rows count once, and
    different texts under one item_id are searched each for itself.
    """
    spark = documents.sparkSession
    docs = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    found = None
    for block in _item_blocks(items, block_bytes):
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(t for _, t in block))))}
        counted = stored(docs.mapInPandas(
            _count_terms(spark.sparkContext.broadcast(vocabulary)),
            "doc_id long, length long, terms array<int>, counts array<int>"))
        n_docs, n_terms = counted.agg(
            F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        weights = np.zeros(len(vocabulary), "int64")
        for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
        search = []
        for item_id, terms in block:
            numbers = np.array([vocabulary[t] for t in terms], "int64")
            repeats = np.array(list(terms.values()), "int64")
            search.append((item_id, numbers, weights[numbers] * repeats))
        ranked = counted.where("length > 0").mapInPandas(
            _rank(spark.sparkContext.broadcast(search), limit, n_docs, n_terms, window_rows),
            "item long, item_id long, doc_id long, score long")
        order = [F.desc("score"), F.asc("doc_id")]
        sliced = ranked.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)))
        best = top_k_per_group(
            top_k_per_group(sliced, ["item", "slice"], order, limit).drop("rank"), ["item"], order, limit)
        best = best.select("item_id", "rank", "doc_id", "score")
        found = best if found is None else found.unionByName(best)
    if found is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found
