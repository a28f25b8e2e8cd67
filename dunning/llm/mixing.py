"""Mix the sources of a corpus to target shares by repeating documents.

Word counts per source give each source a repetition rate. A document is
taken floor(rate) times, and once more with a probability equal to the
fraction, decided by a hash of its id and a seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunning.llm.tables import small, stored
from dunning.llm.text import WORD

#: Seeds tried for each source; the one whose draws come nearest to the target is used.
SEEDS = 16


def word_count(text: str = "text") -> Column:
    """Words of a text column; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` (words) of every row, stored for repeated use."""
    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count().alias("size")), "document-sizes")


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Every source with a weight: ``weights`` repeat over the sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())  # over one short row per source
    place = (F.row_number().over(order) - 1) % len(weights) + 1
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place))


def source_targets(weighted: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``weighted`` with ``target``: the words that the mix should take of each source.

    The sources share ``share`` times all words by weight, but none gets more
    than ``most`` times its own; the excess goes to the others by weight. So a
    target is the lesser of that limit and weight times one common level. The
    level follows from running sums over the sources in the order in which
    they reach their limit. With ``share`` above ``most`` all are at the limit.
    """
    limit = F.col("source_size") * most
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    free = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    leveled = weighted.withColumn("_level", left / free)
    level = F.max(F.when(limit / F.col("weight") > F.col("_level"), F.col("_level"))).over(everything)
    return leveled.withColumn("target", F.coalesce(F.least(limit, level * F.col("weight")), limit)).drop("_level")


def _copies(rate: Column, seed: Column | int) -> Column:
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit(seed) if isinstance(seed, int) else seed), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def source_rates(sizes: DataFrame, targets: DataFrame, seeds: int = SEEDS) -> DataFrame:
    """``targets`` with the ``rate`` of each source and the ``seed`` of its draws.

    Few or long documents make a single draw miss its target, so several
    seeds are tried over all documents and the nearest is used. Sources
    without words have rate 0.
    """
    rated = stored(targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)), "source-rates")
    drawn = sizes.join(small(rated.select(F.col("source").alias("_source"), "rate")), F.col("source").eqNullSafe(F.col("_source")))
    taken = drawn.groupBy("_source").agg(*[F.sum(F.col("size") * _copies(F.col("rate"), k)).alias(f"_{k}") for k in range(seeds)])
    joined = rated.join(taken, F.col("source").eqNullSafe(F.col("_source")), "left")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{k}") - F.col("target")).alias("miss"), F.lit(k).alias("seed")) for k in range(seeds)]))
    return stored(joined.select(*rated.columns, best["seed"].alias("seed")), "source-seeds")


def with_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with how many ``copies`` of each row the mix takes, and its source's figures."""
    named = small(rates.select(F.col("source").alias("_source"), "source_size", "target", "rate", "seed"))
    joined = docs.join(named, F.col("source").cast("string").eqNullSafe(F.col("_source")), "left")
    return joined.withColumn("copies", F.coalesce(_copies(F.col("rate"), F.col("seed")), F.lit(0))).drop("_source", "rate", "seed")


def planned_rates(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and the rates that bring their sources to the weighted shares."""
    sizes = document_sizes(docs)
    return sizes, source_rates(sizes, source_targets(cycled_weights(sizes, weights), share, most))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with the columns of ``docs``.

    Null sources are one source. Rows that repeat a ``doc_id`` share its draw.
    The text is not shuffled unless there are more sources than can be
    broadcast. ``docs`` is read twice.
    """
    _, rates = planned_rates(docs, weights, share, most)
    columns = docs.columns
    held = with_copies(docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), "doc_id", "source"), rates)
    return held.filter("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")
