"""Run validation and item scans on hand-built landed pages."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from dunning.plans import extraction as X
from dunning.sources.tables import PAGE_SCHEMA, table_path

T0 = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


# Pages, customers, names and tax ids below are made up for the tests.
def item(i: int, **extra) -> dict:
    return {"id": f"r{i}", "status": "ATRASADO", "valor_total": 10.5 + i, "data_vencimento": "2024-01-10",
            "nao_pago": "R$ 1.000,50", "pago": 0, "cliente": {"id": "c1", "nome": "Ana"}, **extra}


def body(items) -> str:
    return json.dumps({"itens": items, "totalItens": len(items or [])})


def page(run: int, no: int, items, status: int = 200, minutes: int = 0, raw: str | None = None):
    return (1, run, no, status, T0 + dt.timedelta(minutes=minutes + no), raw if raw is not None else body(items))


RUNS = [
    page(1, 1, [item(1), item(2)]), page(1, 2, []),                      # accepted, 2 items
    page(2, 1, [item(3)]), page(2, 3, []),                               # gap at 2
    page(3, 1, [], 429), page(3, 1, [item(4)], minutes=1), page(3, 2, []),  # retry heals
    page(4, 1, [], 500), page(4, 2, []),                                 # failed page 1
    page(5, 1, [item(5)]),                                               # no final page
    page(6, 1, [item(6)]), page(6, 1, [item(7)]), page(6, 2, []),        # conflict
    page(7, 1, [item(8)]), page(7, 2, []), page(7, 3, [item(9)]),        # stray page ignored
    page(8, 1, [item(10)]), page(8, 1, [item(10)]), page(8, 2, []),      # identical copy
    page(9, 1, None, raw='{"totalItens": 0}'),                           # no itens key: empty stop page
    page(10, 2, [item(11)]), page(10, 3, [], 502), page(10, 4, []),      # gap at 1 before failed 3
]


def landed(spark, rows, customers=None) -> str:
    folder = tempfile.mkdtemp(prefix="pages-")
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(table_path(folder, "receivable_pages"))
    spark.createDataFrame(customers or rows[:0], PAGE_SCHEMA).write.parquet(table_path(folder, "customer_pages"))
    return folder


def test_run_validation_statuses(spark):
    folder = landed(spark, RUNS)
    got = {r["run_id"]: r for r in X.run_validation(spark, folder).filter("source = 'receivables'").collect()}
    expect = {1: ("accepted", None, 2), 2: ("gap", 2, None), 3: ("accepted", None, 1), 4: ("failed_page", 1, None),
              5: ("no_final_page", None, None), 6: ("conflict", None, None), 7: ("accepted", None, 1),
              8: ("accepted", None, 1), 9: ("accepted", None, 0), 10: ("gap", 1, None)}
    for run, (status, bad, items) in expect.items():
        r = got[run]
        assert (r["status"], r["first_bad_page"], r["items"]) == (status, bad, items), run
    assert got[7]["pages"] == 3 and got[3]["pages"] == 2


def test_quarantine_holds_rejected_runs(spark):
    folder = landed(spark, RUNS)
    q = os.path.join(tempfile.mkdtemp(prefix="quarantine-"), "q")
    X.run_validation(spark, folder, quarantine_path=q)
    rejected = {(r["run_id"], r["status"]) for r in spark.read.parquet(q).filter("source = 'receivables'").collect()}
    assert rejected == {(2, "gap"), (4, "failed_page"), (5, "no_final_page"), (6, "conflict"), (10, "gap")}


def test_scan_items_as_text(spark):
    folder = landed(spark, RUNS)
    items = X.scan_receivable_pages(spark, folder)
    got = {(r["run_id"], r["item_pos"]): r for r in items.collect()}
    assert sorted(got) == [(1, 0), (1, 1), (3, 0), (7, 0), (8, 0)]
    r = got[(1, 1)]
    assert r["id"] == "r2" and float(r["valor_total"]) == 12.5 and r["nao_pago"] == "R$ 1.000,50"
    assert json.loads(r["cliente"]) == {"id": "c1", "nome": "Ana"}
    assert r["total"] is None


def test_flatten_customer_ref_shapes(spark):
    rows = [page(1, 1, [item(1), item(2, cliente="c9"), item(3, cliente=None), item(4, cliente={"nome": "x"}),
                        item(5, cliente=17)]), page(1, 2, [])]
    got = {r["id"]: (r["cliente_id"], r["cliente_nome"]) for r in X.flatten_customer_ref(spark, landed(spark, rows)).collect()}
    assert got == {"r1": ("c1", "Ana"), "r2": ("c9", "c9"), "r3": (None, None), "r4": (None, "x"), "r5": ("17", "17")}


def test_snapshot_joins_customers_and_keeps_orphans(spark):
    customers = [
        (1, 1, 1, 200, T0, json.dumps({"itens": [
            {"uuid": "c1", "nome": " Ana ", "documento": "00012345678", "ativo": True, "tipo_perfil": "CLIENTE"},
            {"uuid": "c1", "nome": " Ana ", "documento": "00012345678", "ativo": True, "tipo_perfil": "CLIENTE"},
            {"uuid": "c2", "nome": "Bia", "documento": None, "ativo": "yes", "tipo_perfil": "FORNECEDOR"}]})),
        (1, 1, 2, 200, T0, body([])),
    ]
    rows = [page(1, 1, [item(1), item(2, cliente={"id": "c2", "nome": "Bia"}),
                        item(3, status="RECEBIDO"), item(4, data_vencimento="2017-12-31"),
                        item(5, data_vencimento="2099-01-01"), item(6, data_vencimento="31/12/2024")]),
            page(1, 2, [])]
    snap = X.receivables_snapshot(spark, landed(spark, rows, customers))
    got = sorted((r["ID"], r["Nome"], r["Documento"], r["Ativo"]) for r in snap.collect())
    # c1 is listed twice, so its receivables double; c2 is no CLIENTE, so r2 is
    # an orphan; r3 is not overdue, r4 and r5 fall outside the window, and r6
    # (no valid due date) is kept.
    ana = ("00012345678", "true")
    assert got == [("r1", " Ana ", *ana), ("r1", " Ana ", *ana), ("r2", None, None, None),
                   ("r6", " Ana ", *ana), ("r6", " Ana ", *ana)]
