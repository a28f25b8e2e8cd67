"""Change-feed operators: de-duplication, content changes, digests,
debounce and cooldown schedules, unreadable spans and lateness."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunning.functions.text import base_name
from dunning.operators.scan import DAY_SECONDS, ordered_scan, sessions, time_bucket
from dunning.session import dealt, materialize

# The cooldown fold runs in Python workers; ship this module's functions by
# value so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATH_KEYS = ["watch_group", "path"]
ORDER = ["ts", "obs_id"]
# Debounce delay and cooldown between refresh starts, in seconds.
DEBOUNCE_SECONDS = 10
COOLDOWN_SECONDS = 60
# Notice text of a change digest, followed by the changed base names.
DIGEST_PREFIX = "Mudança detectada:"
DIGEST_SEPARATOR = ", "


def by_bucket(obs: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Rows with their time ``_bucket``, dealt by watch group, path and bucket:
    one shuffle for the de-duplication, the ordered scan and its summary."""
    return dealt(obs.withColumn("_bucket", time_bucket(F.col("ts"), bucket_seconds)), *PATH_KEYS, "_bucket")


def dedupe(dealt_rows: DataFrame) -> DataFrame:
    """One row per ``obs_id`` of what :func:`by_bucket` gives. Copies are
    identical rows, so they share the path and bucket."""
    return dealt_rows.dropDuplicates([*PATH_KEYS, "_bucket", "obs_id"])


def with_previous_hash(obs: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """De-duplicated rows with ``_first`` (the path's baseline row) and
    ``previous_hash`` (last readable hash among earlier rows)."""
    rows = by_bucket(obs, bucket_seconds)
    scanned = ordered_scan(dedupe(rows), PATH_KEYS, ORDER, "ts", last_of=["hash"],
                           bucket_seconds=bucket_seconds, summary_from=rows, id_col="obs_id")
    return scanned.withColumnRenamed("_prev_hash", "previous_hash")


def is_change() -> F.Column:
    return (~F.col("_first") & F.col("hash").isNotNull()
            & (F.col("previous_hash").isNull() | (F.col("hash") != F.col("previous_hash"))))


def detect_changes(obs: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Rows whose readable hash differs from the path's last readable hash;
    each path's first row is a silent baseline and unreadable rows change
    nothing."""
    return with_previous_hash(obs, bucket_seconds).filter(is_change()).select(
        "obs_id", "watch_group", "scan_id", "path", "ts", "hash", "previous_hash")


def watch_positions(watch_list: DataFrame) -> DataFrame:
    """Lowest watch-list position of each path in its group."""
    return watch_list.groupBy(*PATH_KEYS).agg(F.min("position").alias("position"))


def change_digest(changes: DataFrame, watch_list: DataFrame) -> DataFrame:
    """One notice per scan with changes: latest change time, changed file
    count and the base names in watch-list order."""
    pos = watch_positions(watch_list)
    ranked = changes.join(pos, PATH_KEYS, "left").select(
        "watch_group", "scan_id", "ts", "path",
        F.struct(F.coalesce(F.col("position"), F.lit(2**31 - 1)).alias("p"), F.col("path").alias("path"),
                 base_name(F.col("path")).alias("name")).alias("entry"))
    grouped = ranked.groupBy("watch_group", "scan_id").agg(
        F.max("ts").alias("noticed_at"), F.count_distinct("path").alias("files"),
        F.array_sort(F.collect_set("entry")).alias("entries"))
    return grouped.select(
        "watch_group", "scan_id", "noticed_at", "files",
        F.concat(F.lit(DIGEST_PREFIX), F.array_join(F.transform("entries", lambda e: e.getField("name")),
                                                    DIGEST_SEPARATOR)).alias("message"))


def debounce(triggers: DataFrame, debounce_seconds: float = DEBOUNCE_SECONDS) -> DataFrame:
    """Trailing debounce per watch group: a burst of triggers, each within
    the delay of the previous one, fires once, the delay after its last
    trigger. Bursts are sessions, found with the bucketed scan."""
    s = sessions(triggers.withColumnRenamed("noticed_at", "ts"), ["watch_group"], ["ts", "scan_id"], "ts",
                 debounce_seconds)
    return s.groupBy("watch_group", "_session").agg(
        F.max("ts").alias("_last"), F.min("ts").alias("first_trigger_at"), F.count("*").alias("triggers"),
    ).select("watch_group", (F.col("_last") + F.expr(f"make_dt_interval(0, 0, 0, {debounce_seconds})")).alias("fire_at"),
             "first_trigger_at", "triggers")


def island_gap(debounce_seconds: float, cooldown_seconds: float) -> float:
    """A quiet gap longer than this erases all cooldown history: the next
    trigger is due exactly its debounce delay later, as if nothing had fired."""
    return max(debounce_seconds, cooldown_seconds) + max(cooldown_seconds - debounce_seconds, 0)


# The state of the recurrence between two triggers: the previous fire, the time
# the waiting one is due, its first trigger, and how many triggers it has.
_STATE = ["last", "due", "first", "n"]
_NEVER = -(1 << 62)
_BLOCK_KEYS = ["watch_group", "_session", "_block"]
_FOLDED = "watch_group long, _session timestamp, _block long, fired boolean, last long, due long, first long, n long"


def _fold_blocks(batches: Iterator[pd.DataFrame], debounce_us: int, cooldown_us: int) -> Iterator[pd.DataFrame]:
    """Debounce-and-cooldown recurrence over triggers sorted by block, time and scan.

    Each block starts from the state in its rows. It gives a row for every
    fire, and one that didn't fire with the state in which it ends. State is
    four numbers, carried across Arrow batches, so memory stays bounded
    however long a block is."""
    key, last, due, first, n = None, _NEVER, _NEVER, _NEVER, 0
    for pdf in batches:
        out = []
        columns = [pdf[c].tolist() for c in (*_BLOCK_KEYS, "_t", *_STATE)]
        for *block, t, start_last, start_due, start_first, start_n in zip(*columns):
            if key != block:
                if key is not None:
                    out.append((*key, False, last, due, first, n))
                key, last, due, first, n = block, start_last, start_due, start_first, start_n
            if n and t > due:
                out.append((*key, True, last, due, first, n))
                last, n = due, 0
            first = first if n else t
            n += 1
            due = max(t + debounce_us, last + cooldown_us)
        if out:
            yield _folded_frame(out)
    if key is not None:
        yield _folded_frame([(*key, False, last, due, first, n)])


def _folded_frame(out: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(out, columns=[*_BLOCK_KEYS, "fired", *_STATE])


def throttle(triggers: DataFrame, debounce_seconds: float = DEBOUNCE_SECONDS, cooldown_seconds: float = COOLDOWN_SECONDS,
             block_seconds: int = DAY_SECONDS, repairs: int = 4) -> DataFrame:
    """Refresh schedule with debounce and cooldown: trigger t is due at
    max(t + D, L + C), L the previous fire; it fires when no trigger comes by
    then, else the next trigger replaces it. Deferred, never dropped.

    The recurrence is sequential within an island of triggers separated by
    less than ``island_gap``, and a watcher that never goes quiet is a single
    island. So islands are cut into blocks of time that are folded in
    parallel, each as if nothing came before it. Blocks whose true start, the
    end of the block before, turns out to differ are folded again. Two
    schedules mostly fall in step after a few fires, so the ends rarely change
    and this settles at once. Islands that still haven't after ``repairs``
    rounds, as strictly regular triggers may not, are folded in one piece."""
    gap = island_gap(debounce_seconds, cooldown_seconds)
    d_us, c_us = int(debounce_seconds * 1_000_000), int(cooldown_seconds * 1_000_000)
    s = sessions(triggers.withColumnRenamed("noticed_at", "ts"), ["watch_group"], ["ts", "scan_id"], "ts", gap)
    placed = materialize(s.select("watch_group", "_session", time_bucket(F.col("ts"), block_seconds).alias("_block"), "scan_id", F.unix_micros("ts").alias("_t")))
    fresh = [F.lit(0 if c == "n" else _NEVER).cast("long").alias(c) for c in _STATE]

    def fold(rows: DataFrame) -> DataFrame:
        ordered = rows.repartition(*_BLOCK_KEYS).sortWithinPartitions(*_BLOCK_KEYS, "_t", "scan_id")
        return materialize(ordered.mapInPandas(lambda it: _fold_blocks(it, d_us, c_us), _FOLDED))

    folded = fold(placed.select("*", *fresh))
    w = Window.partitionBy("watch_group", "_session").orderBy("_block")  # one short row for each block
    assumed = None
    for _ in range(repairs):
        ends = folded.filter(~F.col("fired")).select(*_BLOCK_KEYS, F.lag(F.struct(*_STATE)).over(w).alias("start")).filter("start is not null")
        if assumed is None:
            wrong = ends
        else:
            wrong = ends.join(assumed.withColumnRenamed("start", "_was"), _BLOCK_KEYS).filter("start <> _was").drop("_was")
        assumed, wrong = materialize(ends), materialize(wrong)
        if wrong.isEmpty():
            break
        again = fold(placed.join(wrong, _BLOCK_KEYS).select(*placed.columns, "start.*"))
        folded = folded.join(wrong.select(*_BLOCK_KEYS), _BLOCK_KEYS, "left_anti").unionByName(again)
    else:
        island = ["watch_group", "_session"]
        ends = folded.filter(~F.col("fired")).select(*_BLOCK_KEYS, F.lag(F.struct(*_STATE)).over(w).alias("start"))
        unsettled = materialize(ends.join(assumed.withColumnRenamed("start", "_was"), _BLOCK_KEYS).filter("start <> _was").select(*island).distinct())
        if not unsettled.isEmpty():
            whole = fold(placed.join(unsettled, island).withColumn("_block", F.lit(0).cast("long")).select(*placed.columns, *fresh))
            folded = folded.join(unsettled, island, "left_anti").unionByName(whole)
    # What waits at the end of an island fires; at the end of another block it was handed on.
    final = folded.withColumn("_later", F.lead("_block").over(w.orderBy("_block", F.desc("fired")))).filter(F.col("fired") | F.col("_later").isNull())
    return final.select("watch_group", F.timestamp_micros("due").alias("fire_at"), F.timestamp_micros("first").alias("first_trigger_at"), F.col("n").alias("triggers"))


def unreadable_spans(obs: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Maximal runs of unreadable rows per path, and when reading recovered.

    Rows of one span share the count of readable rows before them; the row
    that ends a span is the readable row with the next count."""
    rows = by_bucket(obs, bucket_seconds)
    scanned = ordered_scan(dedupe(rows), PATH_KEYS, ORDER, "ts",
                           count_of={"ok": F.col("hash").isNotNull()}, bucket_seconds=bucket_seconds,
                           summary_from=rows, id_col="obs_id")
    spans = scanned.filter(F.col("hash").isNull()).groupBy(*PATH_KEYS, "_cnt_ok").agg(
        F.min(F.struct("ts", "obs_id")).alias("_start"), F.max("ts").alias("ended_at"), F.count("*").alias("rows"))
    recover = scanned.filter(F.col("hash").isNotNull()).select(
        *PATH_KEYS, (F.col("_cnt_ok") - 1).alias("_cnt_ok"), F.col("ts").alias("recovered_at"))
    return spans.join(recover, [*PATH_KEYS, "_cnt_ok"], "left").select(
        *PATH_KEYS, F.col("_start.obs_id").alias("start_obs_id"), F.col("_start.ts").alias("started_at"),
        "ended_at", "rows", "recovered_at")


def lateness(obs: DataFrame, block_rows: int = 1_000_000) -> DataFrame:
    """For each row, ``ahead``: the greatest ts among rows with a smaller
    obs_id. Rows are cut into obs_id blocks; a window runs inside each block
    and the running maximum of earlier blocks (one row per block) is carried
    in, so no single task sees the whole feed."""
    blk = F.floor(F.col("obs_id") / block_rows)
    # Copies share their obs_id, hence their block: one shuffle serves both
    # the de-duplication and the window.
    o = obs.withColumn("_blk", blk).repartition("_blk").dropDuplicates(["_blk", "obs_id"])
    w = Window.partitionBy("_blk").orderBy("obs_id").rowsBetween(Window.unboundedPreceding, -1)
    local = o.withColumn("_lm", F.max("ts").over(w))
    blocks = o.groupBy("_blk").agg(F.max("ts").alias("_bm"))
    wb = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("_blk", F.max("_bm").over(wb).alias("_cm"))
    return local.join(carry, "_blk").withColumn("ahead", F.greatest("_lm", "_cm")).drop("_blk", "_lm", "_cm")
