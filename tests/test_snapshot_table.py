"""The stored snapshot: reloads, rejected runs, failed loads, and loading page by page. Pages and names are made up."""

from __future__ import annotations

import pytest
from dunning.sources import pages as P
from dunning.sources.tables import table_path
from tests.test_pages import item, landed, page

CUSTOMERS = [p for run in (1, 2, 3) for p in (page(run, 1, [{"uuid": "c1", "nome": "Ana", "tipo_perfil": "CLIENTE"}]), page(run, 2, []))]
RECEIVABLES = [page(1, 1, [item(1), item(2)]), page(1, 2, []), page(2, 1, [item(3)]), page(2, 2, []), page(3, 1, [item(4)]), page(3, 2, [])]


def runs(df) -> dict[int, int]:
    return {r["run_id"]: r["count"] for r in df.groupBy("run_id").count().collect()}


def test_bodies_are_read_once_for_a_verdict(spark):
    pages = spark.read.parquet(table_path(landed(spark, RECEIVABLES), "receivable_pages"))
    plan = P.validate_runs(pages)._jdf.queryExecution().executedPlan().toString()
    assert "body" not in plan and "FileScan" not in plan
