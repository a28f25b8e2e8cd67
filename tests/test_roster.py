"""Delinquency flags, record lookup and the roster upsert."""

from __future__ import annotations

from dunning.operators import roster as RO
from tests.conftest import rows

# Roster records and debtor names below are made up for the tests.
PAIR = [("db1", 7, 1, 100)]
TEXTS_DDL = "database_id string, sync_id long, seq int, record_id string, raw_title string, title string, " \
            "flag string, note string"


def frames(spark, snapshot_names, records):
    pairs = spark.createDataFrame(PAIR, "database_id string, sync_id long, account_id long, run_id long")
    snap = spark.createDataFrame([(1, 100, n) for n in snapshot_names], "account_id long, run_id long, Nome string")
    texts = spark.createDataFrame(
        [("db1", 7, seq, rid, raw, (raw.strip() or None) if raw is not None else None, flag, note)
         for seq, rid, raw, flag, note in records], TEXTS_DDL)
    return pairs, snap, texts


def run_upsert(spark, snapshot_names, records):
    pairs, snap, texts = frames(spark, snapshot_names, records)
    flagged = RO.flags(RO.flag_names(pairs, snap, texts))
    return flagged, RO.upsert(RO.lookup(flagged, texts), texts, pairs)


def test_flag_and_upsert_cases(spark):
    snapshot = ["Ana", "Ana", "Caio ", "davi", "Eva", None, "   "]
    records = [(1, "p-bia", "Bia", "Sim", "called"), (2, "p-caio", "Caio", "Não", None),
               (3, "p-davi", "Davi", "Não", None), (4, "p-eva1", "Eva", "Não", "n1"),
               (5, "p-eva2", "Eva", "Não", None), (6, "p-blank", "  ", None, "x")]
    flagged, up = run_upsert(spark, snapshot, records)
    assert rows(flagged.select("name", "flag")) == [
        ("Ana", "Sim"), ("Bia", "Não"), ("Caio", "Sim"), ("Davi", "Não"), ("Eva", "Sim"), ("davi", "Sim")]
    got = {(r["record_id"], r["title"]): (r["flag"], r["note"], r["action"]) for r in up.collect()}
    assert got == {
        ("p-bia", "Bia"): ("Não", "called", "updated"),
        ("p-caio", "Caio"): ("Sim", None, "updated"),
        ("p-davi", "Davi"): ("Não", None, "unchanged"),
        ("p-eva1", "Eva"): ("Sim", "n1", "updated"),
        ("p-eva2", "Eva"): ("Não", None, "untouched"),
        ("p-blank", None): (None, "x", "untouched"),
        (None, "Ana"): ("Sim", None, "created"),
        (None, "davi"): ("Sim", None, "created"),
    }


def test_upsert_applied_twice_changes_nothing(spark):
    snapshot = ["Ana", "Caio", "Eva"]
    records = [(1, "p-bia", "Bia", "Sim", None), (2, "p-caio", " Caio", "Não", None), (3, "p-eva", "Eva", None, None)]
    _, first = run_upsert(spark, snapshot, records)
    new_records = []
    for i, r in enumerate(sorted(first.collect(), key=lambda r: (r["seq"] is None, r["seq"] or 0, r["title"]))):
        new_records.append((i + 1, r["record_id"] or f"new-{i}", r["title"], r["flag"], r["note"]))
    _, second = run_upsert(spark, snapshot, new_records)
    actions = {r["title"]: r["action"] for r in second.collect()}
    assert set(actions.values()) <= {"unchanged", "untouched"}
    assert "created" not in actions.values() and len(actions) == 4


def test_payload_shape(spark):
    import json

    from pyspark.sql import functions as F

    df = spark.createDataFrame([("Razão social", "Ana \"A\"", "Sim", "db-1", True)],
                               "tp string, t string, f string, d string, c boolean")
    text = df.select(RO.payload(F.col("tp"), F.col("t"), F.col("f"), F.col("d"), F.col("c")).alias("p")).collect()[0]["p"]
    assert json.loads(text) == {
        "Razão social": {"title": [{"text": {"content": "Ana \"A\""}}]},
        "Inadimplente?": {"rich_text": [{"text": {"content": "Sim"}}]},
        "parent": {"database_id": "db-1"},
    }
