"""Merges into stored tables, refreshes per fire, and the collectors' reports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from dunning.operators.reports import ordered_runs
from dunning.plans import debtors, reports
from tests.conftest import data_dir, rows


def folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="upkeep-"), "table")


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_aging_accounts_for_every_receivable(spark, tables):
    moved = debtors.aging_migration(spark, data_dir(tables)).collect()
    shares: dict = {}
    before: dict = {}
    for r in moved:
        pair = (r["account_id"], r["run_id"], r["previous_run_id"])
        shares[*pair, r["from_bucket"]] = shares.get((*pair, r["from_bucket"]), 0) + r["share"]
        if r["from_bucket"] != "new":
            before[pair] = before.get(pair, 0) + r["receivables"]
    assert all(abs(s - 1) < 1e-9 for s in shares.values())
    snap, _ = reports._snapshot_and_runs(spark, data_dir(tables))
    ids = {(r["account_id"], r["run_id"]): r["n"] for r in snap.groupBy("account_id", "run_id").agg(F.count_distinct("ID").alias("n")).collect()}
    assert all(ids[account, previous] == n for (account, _, previous), n in before.items())


def test_debtor_panel_agrees_with_the_reconciliation(spark):
    panel = debtors.debtor_panel(spark, data_dir("sf0.001"))
    latest = panel.select("account_id", "run_id").distinct()
    known = reports.reconcile_snapshots(spark, data_dir("sf0.001")).join(latest, ["account_id", "run_id"], "left_semi").filter("status <> 'absent'")
    columns = ["account_id", "run_id", "name", "status"]
    assert rows(panel.join(known.select("account_id").distinct(), "account_id", "left_semi").select(*columns)) == rows(known.select(*columns))
    assert panel.filter("size(notes) > 0 and status = 'new'").isEmpty()
    assert not panel.filter("size(notes) > 0").isEmpty()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_refund_sums_equal_the_reference_sql(spark, tables):
    got = debtors.refund_profit(spark, data_dir(tables))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW refunds AS SELECT * FROM '{data_dir(tables)}/refunds.parquet'")
    want = con.execute(debtors.REFUND_SUMS_SQL).fetchall()
    names = ["account_id", "customer_uuid", "month", "refunds", "received", "costs", "unreadable"]
    assert rows(got.select(*names)) == sorted(want, key=repr)
    assert got.filter("profit <> received - costs or (received > 0) <> (margin is not null)").isEmpty()
