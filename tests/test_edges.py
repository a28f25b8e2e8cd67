"""Inputs at the edges of the rules: line terminators, cut bodies, late rows, shared ids. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json

from dunning.functions.dates import parse_due_date, parse_instant
from dunning.functions.text import base_name, folder_name
from dunning.operators import roster as RO
from dunning.operators.graph import linked_components
from dunning.plans import roster as RP
from dunning.sources.pages import validate_runs
from dunning.sources.tables import PAGE_SCHEMA
from tests.conftest import data_dir, rows

NOON = dt.datetime(2025, 1, 6, 12)


def test_dates_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("2025-01-06\n",), ("2025-01-06",)], "t string")
    assert [tuple(r) for r in df.select(parse_due_date(df.t), parse_instant(df.t).isNotNull()).collect()] == [(None, False), (dt.date(2025, 1, 6), True)]


def test_folder_names_may_hold_newlines(spark):
    df = spark.createDataFrame([("a\nb/c\n",)], "p string")
    assert tuple(df.select(folder_name("p"), base_name("p")).first()) == ("a\nb", "c\n")


def test_a_body_cut_short_is_a_failed_page(spark):
    pages = [(1, 1, 1, 200, NOON, '{"itens": [{"id": "x"}], "totalItens": 2}'), (1, 1, 2, 200, NOON, '{"itens": [{"id": "y"'), (1, 1, 3, 200, NOON, '{"itens": []}'),
             (1, 2, 1, 200, NOON, '{"totalItens": 0}')]
    names = ["account_id", "run_id", "page_no", "http_status", "fetched_at", "body"]
    df = spark.createDataFrame(pages, ", ".join(f"{n} {PAGE_SCHEMA[n].dataType.simpleString()}" for n in names))
    assert {r["run_id"]: r["status"] for r in validate_runs(df).collect()} == {1: "failed_page", 2: "accepted"}


def test_a_sync_without_names_keeps_its_records(spark):
    texts = spark.createDataFrame([("d", 1, 0, "r", None, None, None, "n")], "database_id string, sync_id long, seq int, record_id string, raw_title string, title string, flag string, note string")
    pairs = spark.createDataFrame([("d", 1, 7, 3)], "database_id string, sync_id long, account_id long, run_id long")
    looked_up = spark.createDataFrame([], "database_id string, sync_id long, run_id long, name string, flag string, record_id string, seq int")
    assert [(r["record_id"], r["note"], r["action"]) for r in RO.upsert(looked_up, texts, pairs).collect()] == [("r", "n", "untouched")]


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1000)] + [(5000, 5001), (7000, 7000)], "a long, b long")
    assert {r["node"]: r["root"] for r in linked_components(links).collect()} == {i: 0 for i in range(1001)} | {5000: 5000, 5001: 5000, 7000: 7000}


def test_schema_patches_only_where_the_flag_is_missing(spark):
    meta = [("d1", 1, '{"properties": {"Nome": {"type": "title"}}}', None, None), ("d2", 1, '{"properties": {"Nome": {"type": "title"}, "Inadimplente?": {"type": "select"}}}', None, None),
            ("d3", 1, None, None, None), ("d4", 1, None, None, "Nome")]
    df = spark.createDataFrame(meta, "database_id string, account_id long, meta string, sample string, override string")
    change = {"properties": {"Inadimplente?": {"rich_text": {}}}}
    assert [(r["has_flag"], r["payload"] and json.loads(r["payload"])) for r in RO.schema_patches(df).collect()] == [(False, change), (True, None), (False, change)]


def test_a_sync_writes_its_patches(spark, tmp_path):
    RP.delinquency_sync(spark, data_dir("sf0.001"), out_dir=str(tmp_path))
    want = RP.roster_schema_patches(spark, data_dir("sf0.001")).filter("payload is not null").count()
    assert sum(len(p.read_text().splitlines()) for p in (tmp_path / "schema_patches").glob("part-*")) == want
