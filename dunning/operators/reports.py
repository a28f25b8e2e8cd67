"""Report operators over the receivables snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunning.functions.text import clean_name

RUN_KEYS = ["account_id", "run_id"]


def ordered_runs(runs: DataFrame) -> DataFrame:
    """Runs of each account ordered by earliest landing: adds ``run_no``
    (1, 2, ...), ``previous_run_id`` and ``is_latest``. One row per run, so the
    per-account window is small."""
    w = Window.partitionBy("account_id").orderBy("run_at", "run_id")
    wa = Window.partitionBy("account_id")
    return runs.select(
        *RUN_KEYS, "run_at",
        F.row_number().over(w).alias("run_no"),
        F.lag("run_id").over(w).alias("previous_run_id"),
        (F.row_number().over(w) == F.count("*").over(wa)).alias("is_latest"),
    )


def run_names(snapshot: DataFrame) -> DataFrame:
    """Distinct stripped, non-blank debtor names of each run."""
    return (snapshot.select(*RUN_KEYS, clean_name(F.col("Nome")).alias("name"))
            .filter(F.col("name").isNotNull()).distinct())


def reconcile(snapshot: DataFrame, runs: DataFrame) -> DataFrame:
    """Names of each run against the account's previous run: 'new',
    'absent' or 'recurring'. Each run's names are used twice (as current and
    as previous of the next run), never paired row by row."""
    order = ordered_runs(runs)
    names = run_names(snapshot)
    nxt = order.filter(F.col("previous_run_id").isNotNull()).select(
        "account_id", F.col("previous_run_id").alias("_prev"), F.col("run_id").alias("_next"))
    current = names.join(order.filter(F.col("previous_run_id").isNotNull()).select(*RUN_KEYS), RUN_KEYS).select(
        *RUN_KEYS, "name", F.lit(True).alias("cur"), F.lit(False).alias("prev"))
    previous = names.join(nxt, (names.account_id == nxt.account_id) & (names.run_id == nxt._prev)).select(
        names.account_id, F.col("_next").alias("run_id"), "name", F.lit(False).alias("cur"), F.lit(True).alias("prev"))
    both = current.unionByName(previous).groupBy(*RUN_KEYS, "name").agg(
        F.max("cur").alias("cur"), F.max("prev").alias("prev"))
    return both.join(order.select(*RUN_KEYS, "previous_run_id"), RUN_KEYS).select(
        *RUN_KEYS, "previous_run_id", "name",
        F.when(F.col("cur") & F.col("prev"), F.lit("recurring")).when(F.col("cur"), F.lit("new"))
        .otherwise(F.lit("absent")).alias("status"))


AGE_BUCKETS = [(0, "not_due"), (30, "1-30"), (60, "31-60"), (90, "61-90"), (180, "91-180"), (365, "181-365")]


def age_bucket(days: F.Column) -> F.Column:
    """Age bucket of a days-past-due count; upper bounds are inclusive."""
    expr = F.when(days.isNull(), F.lit("unknown"))
    for bound, label in AGE_BUCKETS:
        expr = expr.when(days <= bound, F.lit(label))
    return expr.otherwise(F.lit(">365"))
