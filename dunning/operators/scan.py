"""Ordered scans per key that stay parallel when one key is huge.

Questions like "the last readable hash before this row" or "how many
readable rows so far" need every row of a key in order. A plain window over
the key would send a hot key (say a third of all rows) to one task. Here the
key's rows are cut into time buckets: a window runs inside each bucket, a
small per-bucket summary (one row per key and bucket) carries the state of
all earlier buckets, and a join adds that carry back. Every step is a
built-in Spark operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def time_bucket(ts: Column, seconds: int) -> Column:
    """Bucket number of an instant: whole ``seconds`` periods since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], ts: str,
                 last_of: list[str] = (), count_of: dict[str, Column] | None = None,
                 bucket_seconds: int = DAY_SECONDS, keep_bucket: bool = False,
                 summary_from: DataFrame | None = None, id_col: str | None = None) -> DataFrame:
    """Adds, for rows ordered by ``order`` within ``keys`` (``order`` must
    start with the instant ``ts``; a ``_bucket`` column already present, as
    made by :func:`time_bucket`, is reused so an earlier shuffle on the key
    and bucket serves the windows):

    - ``_first``: the row is the key's first row;
    - ``_prev_<c>`` for each column ``c`` in ``last_of``: the last non-null
      value of ``c`` among earlier rows of the key (null when none);
    - ``_cnt_<name>`` for each ``count_of`` condition: how many rows up to and
      including this one satisfy it.

    ``summary_from`` may give the rows before de-duplication (copies being
    identical rows with the same ``id_col``): the per-bucket summary then comes
    from them. If they are dealt by key and bucket, their shuffle serves it too.
    """
    count_of = count_of or {}
    b = "_bucket"
    data = df if b in df.columns else df.withColumn(b, time_bucket(F.col(ts), bucket_seconds))
    part = [*keys, b]
    w_before = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    w_upto = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = data.withColumn("_rn", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    for c in last_of:
        local = local.withColumn(f"_lp_{c}", F.last(c, ignorenulls=True).over(w_before))
    for name, cond in count_of.items():
        local = local.withColumn(f"_lc_{name}", F.count(F.when(cond, 1)).over(w_upto))

    # One summary row per key and bucket, then carries across buckets. The
    # summary is taken from the windowed rows, which are already partitioned
    # by key and bucket, so it needs no further shuffle or scan.
    aggs = [F.max(F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(c).alias("_v"))))
            .getField("_v").alias(f"_bl_{c}") for c in last_of]
    if summary_from is None:
        aggs += [F.count(F.when(cond, 1)).alias(f"_bc_{name}") for name, cond in count_of.items()]
        summary = local.groupBy(*part).agg(F.count("*").alias("_rows"), *aggs)
    else:
        src = summary_from if b in summary_from.columns else summary_from.withColumn(
            b, time_bucket(F.col(ts), bucket_seconds))
        aggs += [F.count_distinct(F.when(cond, F.col(id_col))).alias(f"_bc_{name}") for name, cond in count_of.items()]
        summary = src.groupBy(*part).agg(F.count("*").alias("_rows"), *aggs)
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *part, F.coalesce(F.sum("_rows").over(wb), F.lit(0)).alias("_earlier_rows"),
        *[F.last(f"_bl_{c}", ignorenulls=True).over(wb).alias(f"_cl_{c}") for c in last_of],
        *[F.coalesce(F.sum(f"_bc_{n}").over(wb), F.lit(0)).alias(f"_cc_{n}") for n in count_of],
    )
    out = local.join(carry, part)
    cols = {"_first": (F.col("_rn") == 1) & (F.col("_earlier_rows") == 0)}
    for c in last_of:
        cols[f"_prev_{c}"] = F.coalesce(F.col(f"_lp_{c}"), F.col(f"_cl_{c}"))
    for n in count_of:
        cols[f"_cnt_{n}"] = F.col(f"_lc_{n}") + F.col(f"_cc_{n}")
    out = out.withColumns(cols)
    drop = ["_rn", "_earlier_rows"] + ([] if keep_bucket else [b])
    drop += [f"_lp_{c}" for c in last_of] + [f"_cl_{c}" for c in last_of]
    drop += [f"_lc_{n}" for n in count_of] + [f"_cc_{n}" for n in count_of]
    return out.drop(*drop)


def sessions(df: DataFrame, keys: list[str], order: list[str], ts: str, gap_seconds: float,
             bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Adds ``_session``: the instant of the first row of the row's session,
    where a new session starts at a key's first row and wherever a row comes
    more than ``gap_seconds`` after the previous row (exactly the gap stays in
    the session)."""
    gap = F.lit(int(gap_seconds * 1_000_000))
    with_prev = ordered_scan(df.withColumn("_t", F.col(ts)), keys, order, ts, last_of=["_t"],
                             bucket_seconds=bucket_seconds, keep_bucket=True)
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_first") | ((F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_prev__t"))) > gap),
                         F.col(ts)))
    # The session start is the last start at or before the row: a scan over
    # the start marks, counting the row itself.
    marked = starts.drop("_first", "_prev__t", "_t").withColumn("_s", F.col("_start"))
    scanned = ordered_scan(marked, keys, order, ts, last_of=["_s"], bucket_seconds=bucket_seconds)
    return scanned.withColumn("_session", F.coalesce(F.col("_start"), F.col("_prev__s"))).drop(
        "_start", "_s", "_prev__s", "_first", "_bucket")
