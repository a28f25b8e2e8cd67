"""Change detection, debounce and cooldown schedules against brute force."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from dunning import session
from dunning.operators import changes as C
from dunning.plans import files
from dunning.sources.tables import OBSERVATION_SCHEMA
from tests.conftest import data_dir, rows

T0 = dt.datetime(2025, 1, 6, 7, 0, tzinfo=dt.timezone.utc)


def observations(spark, hashes, path="p", group=1, spacing=1.0):
    rows = [(i + 1, group, i + 1, path, "poll", T0 + dt.timedelta(seconds=i * spacing), h) for i, h in enumerate(hashes)]
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


@pytest.mark.parametrize("hashes,positions", [
    (["A", "A", "B", "B", "A"], [2, 4]), (["A", None, "A"], []), (["A", None, "B"], [2]), ([None, "A"], [1]),
])
def test_change_examples(spark, hashes, positions):
    got = sorted(r["obs_id"] - 1 for r in C.detect_changes(observations(spark, hashes)).collect())
    assert got == positions


def brute_changes(rows):
    """Brute force: per path in (ts, obs_id) order, copies counted once."""
    seen, out = {}, set()
    for obs_id, group, _, path, _, ts, h in sorted(set(rows), key=lambda r: (r[1], r[3], r[5], r[0])):
        key = (group, path)
        if key not in seen:
            seen[key] = h
            continue
        if h is not None and h != seen[key]:
            out.add(obs_id)
        if h is not None:
            seen[key] = h
    return out


def test_changes_match_brute_force_across_buckets(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        path = rng.choice(["a", "b", "c"])
        ts = T0 + dt.timedelta(seconds=rng.randint(0, 30_000))
        rows.append((i, 1, i, path, "poll", ts, rng.choice(["h1", "h2", "h3", None])))
    rows += rows[:25]  # repeated deliveries of the same observations
    df = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    want = brute_changes(rows)
    for bucket in (86_400, 600, 7):  # one bucket, many, and nearly one row per bucket
        got = {r["obs_id"] for r in C.detect_changes(df, bucket_seconds=bucket).collect()}
        assert got == want, bucket


def triggers(spark, seconds, group=1):
    rows = [(group, i, T0 + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "watch_group long, scan_id long, noticed_at timestamp")


def offsets(df, col="fire_at"):
    return sorted((r[col] - T0.replace(tzinfo=None)).total_seconds() for r in df.collect())


@pytest.mark.parametrize("seconds,debounced,throttled", [
    ([0, 9, 18, 27], [37], [37]), ([0, 10], [20], [20]), ([0, 30], [10, 40], [10, 70]),
    ([0, 30, 65], [10, 40, 75], [10, 75]), ([0, 4, 8, 30, 75, 200], [18, 40, 85, 210], [18, 85, 210]),
])
def test_schedules(spark, seconds, debounced, throttled):
    trig = triggers(spark, seconds)
    assert offsets(C.debounce(trig)) == debounced
    assert offsets(C.throttle(trig)) == throttled


def brute_throttle(ts, d, c):
    fires, last, pending, first, n = [], None, None, None, 0
    for t in sorted(ts):
        if pending is not None and t > pending:
            fires.append((pending, first, n))
            last, first, n = pending, None, 0
        n += 1
        first = t if first is None else first
        pending = t + d if last is None else max(t + d, last + c)
    if pending is not None:
        fires.append((pending, first, n))
    return fires


def test_throttle_matches_brute_force_and_cooldown_law(spark):
    rng = random.Random(3)
    seconds, t = [], 0
    for _ in range(300):
        t += rng.choice([1, 3, 9, 10, 11, 30, 59, 60, 61, 115, 400])
        seconds.append(t)
    fires = C.throttle(triggers(spark, seconds)).collect()
    got = sorted(((r["fire_at"] - T0.replace(tzinfo=None)).total_seconds(),
                  (r["first_trigger_at"] - T0.replace(tzinfo=None)).total_seconds(), r["triggers"]) for r in fires)
    assert got == [(float(f), float(a), n) for f, a, n in brute_throttle(seconds, 10, 60)]
    times = [g[0] for g in got]
    assert all(b - a >= 60 for a, b in zip(times, times[1:]))
    debounced = sorted(offsets(C.debounce(triggers(spark, seconds))))
    assert debounced == [float(f) for f, _, _ in brute_throttle(seconds, 10, 0)]


@pytest.mark.parametrize("steps", [[1, 7, 12, 31, 45, 61, 100], [30], [9, 11], [59, 60]])
@pytest.mark.parametrize("block", [600, 7])
def test_a_watcher_that_never_goes_quiet_is_folded_in_blocks(spark, steps, block, monkeypatch):
    rng, seconds, t = random.Random(len(steps)), [], 0
    for _ in range(500):
        t += rng.choice(steps)
        seconds.append(t)
    sizes = []
    plain = C.materialize
    monkeypatch.setattr(C, "materialize", lambda df: sizes.append(plain(df)) or sizes[-1])
    fires = C.throttle(triggers(spark, seconds), block_seconds=block).collect()
    got = sorted(((r["fire_at"] - T0.replace(tzinfo=None)).total_seconds(), (r["first_trigger_at"] - T0.replace(tzinfo=None)).total_seconds(), r["triggers"]) for r in fires)
    assert got == [(float(f), float(a), n) for f, a, n in brute_throttle(seconds, 10, 60)]
    assert sizes[0].select("_session").distinct().count() == 1 < sizes[0].select("_block").distinct().count()


def test_unreadable_spans(spark):
    df = observations(spark, ["A", None, None, "A", None, "B", None])
    got = sorted((r["start_obs_id"], r["rows"], r["recovered_at"] is not None) for r in C.unreadable_spans(df).collect())
    assert got == [(2, 2, True), (5, 1, True), (7, 1, False)]


def test_lateness(spark):
    rows = [(1, 1, 1, "p", "poll", T0, "a"), (2, 1, 2, "p", "poll", T0 + dt.timedelta(hours=2), "a"),
            (3, 1, 3, "p", "poll", T0 + dt.timedelta(minutes=30), "b"), (3, 1, 3, "p", "poll", T0 + dt.timedelta(minutes=30), "b")]
    df = C.lateness(spark.createDataFrame(rows, OBSERVATION_SCHEMA), block_rows=2)
    got = {r["obs_id"]: r["ahead"] for r in df.collect()}
    assert got[1] is None and got[3] == (T0 + dt.timedelta(hours=2)).replace(tzinfo=None)
    assert df.filter(F.col("obs_id") == 3).count() == 1


@pytest.mark.parametrize("job", ["watch_group_activity", "approx_top_changed_paths", "stale_watch_files"])
def test_tasks_stay_small_however_long_the_feed(spark, monkeypatch, job):
    tables = data_dir("sf0.001")
    want = rows(getattr(files, job)(spark, tables))
    monkeypatch.setattr(session, "TASK_ROWS", 50)
    found = getattr(files, job)(spark, tables)
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(watch_group#\d+L?, path#\d+, _bucket#\d+L?, (\d+)\), REPARTITION_BY_NUM", found._jdf.queryExecution().toString())]
    assert tasks and min(tasks) * 50 >= files._obs(spark, tables).count() and rows(found) == want
