"""Near copies among documents, by a forest of sorted MinHash signatures.

A document is the set of its five-word shingles.  Documents with equal sets are
gathered first, and one of each stands for the rest.  The signature of a set is a
string of small hashes, and reading it from different places gives several sorted
orders.  In an order, documents that share a prefix are neighbours.  Neighbours are
confirmed on their full sets.

The first few orders find nearly all links; where many rows share a prefix, they ask
for a longer one.  All orders are then searched where neighbours still belong to
different groups, and there every such pair is compared.

Where very many rows share a prefix, mostly because they quote the same long passage,
comparing all of them would take time with the square of their number.  Their
candidates are instead those that share one of each document's rarest shingles, which
two sets of the wanted similarity always do.  So a common passage costs little and no
link that an order offers is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursestats.llm.rows import whole_row
from coursestats.llm.regions import block_pairs, shared_regions
from coursestats.llm.words import ascii_words
from coursestats.operators.components import connected_components
from coursestats.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from coursestats.workspace import stored

SHINGLE_WORDS = 5
SIGNATURE_BYTES = 128
ORDERS = 32
FIRST_ORDERS = 4
# Bytes of the signature that neighbours share: one order's own, and the steps by which the
# first orders narrow crowded regions.
PREFIX_BYTES = (4, 5, 6, 7)
# A region of more different sets than this is searched by rare shingles.
CROWDED_ROWS = 4096
BLOCK_ROWS = 512
# Regions of up to this many rows are compared many at a time, which saves most of their cost.
SMALL_ROWS = 64

_RANDOM = np.random.default_rng(5)
_WORD_FACTORS = _RANDOM.integers(0, 2**63, SHINGLE_WORDS, dtype="uint64") | np.uint64(1)
_SIGNATURE_FACTORS = _RANDOM.integers(0, 2**32, SIGNATURE_BYTES, dtype="uint32") | np.uint32(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles.

    A text of one to four words has one shingle, the whole sequence; a text without
    words has none.
    """
    words = ascii_words(text or "")
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], dtype="uint64")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "uint64", len(words))
    count = len(words) - SHINGLE_WORDS + 1
    shingles = hashes[:count] * _WORD_FACTORS[0]
    for i in range(1, SHINGLE_WORDS):
        shingles ^= shingles >> np.uint64(31)
        shingles += hashes[i:i + count]
        shingles *= _WORD_FACTORS[i]
    shingles ^= shingles >> np.uint64(32)
    shingles.sort()
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def signature(shingles: np.ndarray) -> bytes:
    """One byte for each hash function: the lowest bits of the smallest product."""
    low = shingles.astype("uint32")
    smallest = np.full(SIGNATURE_BYTES, 2**32 - 1, dtype="uint32")
    for at in range(0, len(low), 1024):
        np.minimum(smallest, (low[at:at + 1024, None] * _SIGNATURE_FACTORS).min(axis=0), out=smallest)
    return ((smallest * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype("uint8").tobytes()


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            shingles = shingle_set(text)
            rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                         signature(shingles) if len(shingles) else b""))
        out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "signature"])
        out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
        yield out


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(text).tobytes() for text in batch["text"]]
        same = [xxhash.xxh3_128_digest(s) == key for s, key in zip(sets, batch["set_key"])]
        yield pd.DataFrame({"first_id": batch["first_id"], "signature": batch["signature"],
                            "shingles": sets})[same]


def _sharing_prefix(rows: DataFrame, depth: int) -> DataFrame:
    """(order, prefix, first_id, region_rows) where at least two share ``depth`` bytes in that order."""
    width = SIGNATURE_BYTES // ORDERS
    prefix = F.substring(F.concat("signature", "signature"), F.col("order") * width + 1, F.lit(depth))
    return stored(shared_regions(
        rows.select("first_id", "order", prefix.alias("prefix")), ["order", "prefix"]))


def _neighbour_regions(representatives: DataFrame) -> DataFrame:
    """The regions of every order at the shortest prefix, of any size."""
    return _sharing_prefix(representatives.withColumn("order", F.explode(F.sequence(
        F.lit(0), F.lit(ORDERS - 1)))), PREFIX_BYTES[0])


def _narrowed(regions: DataFrame, representatives: DataFrame) -> DataFrame:
    """``regions``, with those of more than ``CROWDED_ROWS`` at the next longer prefix, up to the longest.

    Neighbours in a crowded region can be parted by this, so it only suits a first search.
    """
    found = regions
    for depth in PREFIX_BYTES[1:]:
        crowded = found.where(F.col("region_rows") > CROWDED_ROWS)
        if crowded.isEmpty():
            break
        regions = regions.where((F.col("region_rows") <= CROWDED_ROWS)
                                | (F.octet_length("prefix") >= depth))
        found = _sharing_prefix(crowded.select("first_id", "order").join(
            representatives.select("first_id", "signature"), "first_id"), depth)
        regions = regions.union(found.select(*regions.columns))
    return regions


def _shingle_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 64):
            part = batch[at:at + 64]
            sizes = part["shingles"].map(len).to_numpy() // 8
            yield pd.DataFrame({
                "first_id": part["first_id"].to_numpy().repeat(sizes),
                "component": part["component"].to_numpy().repeat(sizes),
                "n_shingles": sizes.repeat(sizes),
                "shingle": np.frombuffer(b"".join(part["shingles"]), "int64")})


def _rare_shingle_regions(sets: DataFrame, min_percent: int) -> DataFrame:
    """Regions of ``sets`` (first_id, component, shingles) that share one of their rarest shingles.

    With the shingles of all sets in one order, rarest first, two similar sets have their
    first common shingle early in both: the larger set among those it can spare at
    ``min_percent`` of its own size, the smaller one even sooner, as the union is larger
    than itself.  A row is ``early`` if its shingle comes that soon for a smaller set; two
    rows of which neither is early need no comparing.
    """
    held = stored(sets.select("first_id", "component", "shingles").mapInPandas(
        _shingle_rows, "first_id long, component long, n_shingles long, shingle long"))
    holders = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    rarest_first = Window.partitionBy("first_id").orderBy(F.asc_nulls_first("holders"), "shingle")
    size = F.col("n_shingles")
    spare = size - F.ceil(size * min_percent / 100) + 1
    spare_if_smaller = size - F.ceil(size * 2 * min_percent / (100 + min_percent)) + 1
    rows = stored(
        held.join(holders, "shingle", "left").withColumn("place", F.row_number().over(rarest_first))
        .where(F.col("holders").isNotNull() & (F.col("place") <= spare))
        .select("shingle", "first_id", "component", (F.col("place") <= spare_if_smaller).alias("early")))
    # Many shingles are shared by just the same rows; one of them is enough.
    members = [F.bit_xor(F.xxhash64("first_id", "early", F.lit(seed))).alias(f"members_{seed}") for seed in (0, 1)]
    regions = (
        rows.groupBy("shingle").agg(
            F.count(F.lit(1)).alias("region_rows"), F.count_if(~F.col("early")).alias("late_rows"),
            (F.min("component") != F.max("component")).alias("mixed"), *members)
        .where("mixed AND late_rows < region_rows")
        .groupBy("region_rows", "late_rows", "members_0", "members_1").agg(F.min("shingle").alias("shingle"))
        .select("shingle", "region_rows", "late_rows"))
    rows = stored(rows.join(regions, "shingle"))
    largest = (rows.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("rows"))
               .groupBy("shingle").agg(F.max(F.struct("rows", "component")).alias("largest")))
    by_group = F.col("largest.rows") >= F.col("late_rows")
    wide = F.col("region_rows") > BLOCK_ROWS
    return rows.join(largest, "shingle").select(
        F.lit(ORDERS).alias("order"), F.col("shingle").alias("prefix"), "first_id", "region_rows", "component",
        (wide & F.when(by_group, F.col("component") == F.col("largest.component"))
         .otherwise(~F.col("early"))).alias("linked"),
        F.when(wide, F.greatest("largest.rows", "late_rows")).otherwise(0).alias("linked_rows"))


def _places_agreeing(signatures: np.ndarray, one: np.ndarray) -> np.ndarray:
    """In how many places each of ``signatures`` equals ``one``."""
    # Eight places are added at a time, each in its own byte of a word; no count exceeds 128.
    counts = (signatures == one).view("uint64").sum(axis=1, dtype="uint64")
    return (counts * np.uint64(0x0101010101010101)) >> np.uint64(56)


def _confirm(min_percent: int, once: bool):
    """A group function linking members of different groups whose full sets are similar enough.

    A group holds a pair of blocks or many small regions.  With ``once``, a pair that meets
    in several orders is compared in the first of them only.
    """

    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["first_id", "order"], ignore_index=True)
        ids, member = group["first_id"].to_numpy(), group["component"].to_numpy().copy()
        block, two_blocks = group["block"].to_numpy(), group["block_a"][0] != group["block_b"][0]
        signatures = np.frombuffer(b"".join(group["signature"]), "uint8").reshape(len(group), -1)
        sets = [np.frombuffer(s, "uint64") for s in group["shingles"]]
        sizes = np.array([len(s) for s in sets])
        prefixes = signatures.view("uint32")  # the shortest prefix in each order
        orders, links, numbered, in_set = group["order"].to_numpy(), [], None, None
        for i in range(1, len(ids)):
            # Sets at the wanted similarity have signatures that agree in fewer places
            # than this about once in ten million pairs.
            likely = _places_agreeing(signatures[:i], signatures[i]) >= 0.55 * SIGNATURE_BYTES
            likely &= 100 * np.minimum(sizes[:i], sizes[i]) >= min_percent * np.maximum(sizes[:i], sizes[i])
            if two_blocks:
                likely &= block[:i] != block[i]
            likely &= member[:i] != member[i]
            near = np.flatnonzero(likely)
            if once:
                near = near[orders[near] == orders[i]]
                meets = prefixes[near] == prefixes[i]
                near = near[meets[:, orders[i]] & (meets.argmax(axis=1) == orders[i])]
            if not len(near):
                continue
            if numbered is None:
                # Shingles numbered from 0, so that a set can be marked in one array.
                different, numbers = np.unique(np.concatenate(sets), return_inverse=True)
                numbered, in_set = np.split(numbers, sizes.cumsum()[:-1]), np.zeros(len(different), dtype=bool)
            in_set[numbered[i]] = True
            for j in near:
                if member[i] == member[j]:
                    continue
                both = np.count_nonzero(in_set[numbered[j]])
                if 100 * both >= min_percent * (sizes[i] + sizes[j] - both):
                    links.append((ids[i], ids[j]))
                    member[member == member[i]] = member[j]
            in_set[numbered[i]] = False
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return confirm


def near_duplicate_documents(documents: DataFrame, min_percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Two documents are linked when their shingle sets share at least ``min_percent`` of
    their union; component_id is the smallest doc_id reachable by links.  A NULL text
    or one without words has an empty set and links with nothing.  A document without
    an id links with nothing and is kept.  Rows that repeat an id are one document.
    An empty table gives an empty result.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    described = stored(rows.mapInPandas(
        _describe, "doc_id long, n_shingles long, set_key binary, signature binary"))
    filled = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    copies = stored(filled.groupBy("set_key").agg(
        F.min(F.struct("doc_id", "signature")).alias("first")).select(
        "set_key", F.col("first.doc_id").alias("first_id"), "first.signature"))
    regions = _neighbour_regions(copies)
    # With its signature a row takes about twice the bytes that the usual limit allows for.
    involved = bounded_broadcast(copies.join(regions.select("first_id").distinct(), "first_id"),
                                 BROADCAST_ROW_LIMIT // 2)
    sets = stored(rows.join(involved, F.col("doc_id") == F.col("first_id"))
                  .select("first_id", "set_key", "signature", "text")
                  .mapInPandas(_full_sets, "first_id long, signature binary, shingles binary"))

    def confirmed(rows: DataFrame, once: bool) -> DataFrame:
        small = F.col("region_rows") <= min(SMALL_ROWS, BLOCK_ROWS)
        together = rows.where(small).count() // BLOCK_ROWS + 1
        region = F.xxhash64("order", "prefix")
        return stored(
            block_pairs(rows, F.col("first_id"), BLOCK_ROWS, F.col("linked"), F.col("linked_rows"))
            .select("first_id", "order", "component", "block", "block_a", "block_b",
                    F.when(small, F.pmod(region, F.lit(together))).alias("together"),
                    F.when(~small, F.struct("order", "prefix")).alias("region"))
            .join(sets, "first_id")
            .groupBy("together", "region", "block_a", "block_b")
            .applyInPandas(_confirm(min_percent, once), "a long, b long"))

    first = _narrowed(regions.where(F.col("order") % (ORDERS // FIRST_ORDERS) == 0), copies)
    links = confirmed(first.select("*", F.col("first_id").alias("component"), F.lit(False).alias("linked"),
                                   F.lit(0).alias("linked_rows")), once=False)
    groups = connected_components(links, "a", "b")
    placed = stored(regions.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "order", "prefix", "first_id", "region_rows", F.coalesce("component", "first_id").alias("component")))
    # The largest group of a region that takes several blocks is not compared within itself.
    largest = F.max(F.struct("rows", "component"))
    mixed = (placed.groupBy("order", "prefix", "component").agg(F.count(F.lit(1)).alias("rows"))
             .groupBy("order", "prefix").agg(largest.alias("largest"), F.count(F.lit(1)).alias("groups"))
             .where("groups > 1").select("order", "prefix", "largest"))
    wide = F.col("region_rows") > BLOCK_ROWS
    apart = stored(placed.join(mixed, ["order", "prefix"]).select(
        *placed.columns, (wide & (F.col("component") == F.col("largest.component"))).alias("linked"),
        F.when(wide, F.col("largest.rows")).otherwise(0).alias("linked_rows")))
    links = links.union(confirmed(apart.where(F.col("region_rows") <= CROWDED_ROWS), once=True))
    crowded = apart.where(F.col("region_rows") > CROWDED_ROWS)
    if not crowded.isEmpty():
        crowded = crowded.select("first_id", "component").distinct()
        links = links.union(confirmed(stored(
            _rare_shingle_regions(sets.join(crowded, "first_id"), min_percent)), once=False))
    groups = connected_components(links, "a", "b")
    same_set = stored(
        copies.join(groups, F.col("first_id") == F.col("node"), "left")
        .select("set_key", F.coalesce("component", "first_id").alias("component")))
    return (
        described.join(same_set, "set_key", "left")
        .select("doc_id", "n_shingles",
                F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component"))
                .otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(documents: DataFrame, min_percent: int = 75) -> DataFrame:
    """``documents`` with one row left of each group of near copies, in the same columns.

    Rows without an id are all kept; of rows that repeat an id, one is kept.
    """
    kept = near_duplicate_documents(documents, min_percent).where("kept AND doc_id IS NOT NULL")
    keep_id = stored(kept.select(F.col("doc_id").alias("keep_id")).distinct())
    rows = documents.select(whole_row(documents), "doc_id")
    named = rows.join(keep_id, F.col("doc_id") == F.col("keep_id")).dropDuplicates(["doc_id"])
    return named.select("row.*").union(documents.where("doc_id IS NULL"))
