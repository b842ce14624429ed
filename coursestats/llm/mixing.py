"""Mixing sources to target weights, in blocks of equal numbers of words.

Sainte-Laguë apportionment gives the blocks of the mix to the sources: one with target t
has the quotients t/1, t/3, t/5, ..., one for each block it may place, and the highest
quotients win.  The mix is filled shard by shard, each with the same number of blocks, so
every shard has a whole quota from each source and the mix is balanced from start to end.
A source's documents are laid end to end in a seeded order, as a ring.  Its blocks are
stretches of that ring, taken in turn from a seeded starting point, so all of its words
are used before any is used again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursestats.llm.rows import whole_row
from coursestats.llm.words import WORD
from coursestats.workspace import stored

BLOCK_WORDS = 16
SHARDS = 16
MAX_REPEATS = 3
# Documents laid end to end within one task.
RUN_DOCUMENTS = 512


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size, weight) plus ``target``, the words each source should give.

    The targets share the total by weight.  A source that would exceed ``max_repeats``
    times its size stops there and the rest share what is left, again by weight.  In
    order of size per weight the stopped sources come first, so one pass of running
    sums finds them.  The table has one row per source.
    """
    by_reach = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    before = by_reach.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_reach.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    limit = max_repeats * F.col("source_size")
    share = (F.sum("source_size").over(Window.partitionBy())
             - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(onwards)
    stops = sizes.withColumn("_share", share).withColumn("_stops", F.col("_share") * F.col("weight") > limit)
    # The first source that does not stop has the share that holds for all of them;
    # the running sums of later ones only fall below it.
    fair = F.max(F.when(~F.col("_stops"), F.col("_share"))).over(Window.partitionBy())
    return (stops.withColumn("_fair", fair)
            .withColumn("target", F.when(F.col("_stops"), limit)
                        .otherwise(F.col("_fair") * F.col("weight")).cast("double"))
            .drop("_share", "_stops", "_fair"))


def block_quotas(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """``targets`` plus ``quotas``: the blocks that each source places in each shard.

    Up to the end of shard s, an equal share of all blocks has gone to the highest
    quotients.  A source's part of them is close to its share, so only its quotients
    around that place compete; all lower-numbered ones have won.
    """
    blocks = F.round(F.col("_total") / block_words)
    ends = (
        targets.withColumn("_total", F.sum("target").over(Window.partitionBy()))
        .withColumn("_part", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumn("_end", F.floor(blocks * F.col("_part") / shards))
        .withColumn("_sure", F.greatest(F.lit(0), F.floor(
            F.col("_end") * F.col("target") / F.greatest("_total", F.lit(1))) - 2)))
    open_blocks = F.col("_end") - F.sum("_sure").over(Window.partitionBy("_part"))
    rivals = ends.withColumn("_open", open_blocks).withColumn(
        "_number", F.explode(F.sequence(F.col("_sure"), F.col("_sure") + 5)))
    ranked = rivals.withColumn("_rank", F.row_number().over(Window.partitionBy("_part").orderBy(
        F.desc(F.col("target") / (2 * F.col("_number") + 1)), "source", "_number")))
    reached = ranked.groupBy(*targets.columns, "_part").agg(
        (F.first("_sure") + F.count_if(F.col("_rank") <= F.col("_open"))).alias("_reached"))
    ordered = F.array_sort(F.collect_list(F.struct("_part", "_reached")))["_reached"]
    return reached.groupBy(*targets.columns).agg(ordered.alias("_ends")).select(
        *targets.columns,
        F.transform("_ends", lambda end, i: end - F.coalesce(F.get("_ends", i - 1), F.lit(0))).alias("quotas"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    block_words: int = BLOCK_WORDS,
    max_repeats: int = MAX_REPEATS,
    shards: int = SHARDS,
    seed: int = 11,
) -> DataFrame:
    """doc_id, source, size, source_size, target, taken and shard of every document.

    ``weights`` has a source (possibly NULL) and its weight per row.  ``taken`` counts
    the words that the mix takes from the document, repeats included, and ``shard`` is
    the first shard that has some of them (NULL without any).  A document at the edge of
    a source's part may be taken in part.  Documents without words give none; a
    source of such documents only has the target 0.  An empty table gives no rows.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = stored(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order.alias("place")))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    named = weights.select(F.col("source").alias("_source"), "weight")
    targets = source_targets(totals.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"),
                             max_repeats)
    words = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, x: a + x) * block_words
    plans = stored(
        block_quotas(targets, block_words, shards)
        .select(
            F.col("source").alias("_source"), "source_size", "target",
            F.greatest(F.lit(1), F.ceil(F.col("n") / RUN_DOCUMENTS)).alias("runs"),
            F.least(words, max_repeats * F.col("source_size")).alias("words"),
            F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda part: block_words * F.aggregate(
                F.slice("quotas", 1, part), F.lit(0).cast("long"), lambda a, x: a + x)).alias("shard_ends"),
            F.pmod(F.xxhash64(F.lit(seed), "source"), F.greatest("source_size", F.lit(1))).alias("first_word")))
    placed = rows.join(plans, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "run", F.pmod("place", "runs"))
    runs = (placed.groupBy("_source", "run").agg(F.sum("size").alias("run_size"))
            .selectExpr("_source AS run_source", "run AS run_no",
                        "sum(run_size) OVER (PARTITION BY _source ORDER BY run) - run_size AS run_start"))
    laid = placed.withColumn("before", F.expr(
        "sum(size) OVER (PARTITION BY source, run ORDER BY place, doc_id "
        "ROWS UNBOUNDED PRECEDING) - size"))
    ring = F.greatest("source_size", F.lit(1))
    laid = (
        laid.join(runs, F.col("source").eqNullSafe(F.col("run_source")) & (F.col("run") == F.col("run_no")))
        # Places on the ring count from its starting point, which may lie inside a document.
        .withColumn("start", F.pmod(F.col("run_start") + F.col("before") - F.col("first_word"), ring))
        .withColumn("around", F.greatest(F.lit(0), F.col("start") + F.col("size") - F.col("source_size"))))
    rest = F.pmod("words", ring)
    taken = (
        F.floor(F.col("words") / ring) * F.col("size")
        + F.greatest(F.lit(0), F.least(F.col("start") + F.col("size") - F.col("around"), rest) - F.col("start"))
        + F.least("around", rest))
    first = F.when(F.col("around") > 0, 0).otherwise(F.col("start"))
    return laid.withColumn("taken", taken.cast("long")).select(
        "doc_id", "source", "size", "source_size", "target", "taken", "place",
        F.when(F.col("taken") > 0, F.size(F.filter("shard_ends", lambda end: end <= first))).alias("shard"))


def ranked_weights(documents: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights for the sources in code-point order, NULL last, taken from ``cycle`` in turn.

    The ranking sees one row per source, not per document.
    """
    sources = documents.select("source").distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(
        F.array(*map(F.lit, cycle)), (rank % len(cycle) + 1).cast("int")).alias("weight"))


def mixed_documents(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """``documents`` as often as the mix takes them, in the same columns.

    A document taken in part, at most two per source, counts as taken when more than
    half of it is.  Documents without words add nothing to a mix and are left out.
    """
    mix = mix_sources(documents, weights).select(
        "doc_id", "place",
        F.when(F.col("size") > 0, F.round(F.col("taken") / F.greatest("size", F.lit(1)))).otherwise(0)
        .cast("int").alias("copies"))
    # Rows that repeat both id and text share one count, the largest.
    copies = stored(mix.groupBy("doc_id", "place").agg(F.max("copies").alias("copies")).where("copies > 0"))
    rows = documents.select(
        whole_row(documents), F.col("doc_id").alias("row_id"), F.xxhash64(F.lit(11), "doc_id", "text").alias("row_place"))
    return (rows.join(copies, F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_place") == F.col("place")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))
