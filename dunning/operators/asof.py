"""As-of join: match each row to the latest row of another table at or
before its time, within a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(left: DataFrame, right: DataFrame, by: list[str], left_ts: str, right_ts: str,
                right_cols: list[str]) -> DataFrame:
    """For every ``left`` row, the ``right_cols`` of the ``right`` row with the
    greatest ``right_ts`` not after ``left_ts`` (same ``by`` values); null when
    there is none.

    Both sides are unioned and one running ``last(..., ignorenulls)`` window
    carries the latest right row forward, so no pair of rows is ever formed.
    A right row at the same instant as a left row counts as not after it.
    The window is keyed by ``by`` and meant for run- or sync-level tables,
    which hold one row per run, not per item.
    """
    left_type = left.select(F.struct(*left.columns).alias("s")).schema["s"].dataType
    right_type = right.select(F.struct(*right_cols).alias("s")).schema["s"].dataType
    lhs = left.select(*by, F.struct(*left.columns).alias("_left"), F.col(left_ts).alias("_t"),
                      F.lit(1).alias("_side"), F.lit(None).cast(right_type).alias("_right"))
    rhs = right.select(*by, F.lit(None).cast(left_type).alias("_left"), F.col(right_ts).alias("_t"),
                       F.lit(0).alias("_side"), F.struct(*right_cols).alias("_right"))
    w = Window.partitionBy(*by).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = lhs.unionByName(rhs).withColumn("_match", F.last("_right", ignorenulls=True).over(w))
    return carried.filter(F.col("_side") == 1).select(
        "_left.*", *[F.col("_match").getField(c).alias(c) for c in right_cols])
