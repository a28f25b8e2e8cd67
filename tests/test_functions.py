"""Column functions: money, dates, instants, ids and names."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dunning.functions.dates import parse_due_date, parse_instant, utc_date
from dunning.functions.ids import normalize_id
from dunning.functions.money import parse_money
from dunning.functions.text import clean_name, fold_name, strip_space

MONEY = [
    ("R$ 1.234,56", Decimal("1234.56")), ("1234.56", Decimal("1234.56")), ("1.234", Decimal("1.23")),
    ("1,234.56", Decimal("1.23")), ("R$ -5,00", Decimal("-5.00")), ("-R$ 5,00", None),
    ("1,005", Decimal("1.01")), ("1e3", Decimal("1000.00")), ("1,2,3", None), ("n/d", None),
    ("99999999999999999,00", None), ("1.234560E+03", Decimal("1234.56")), ("", None), ("  ", None),
    (None, None), ("-0,005", Decimal("-0.01")), ("\u00a0R$\u00a012,50\t", Decimal("12.50")),
]


def _one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_money_examples(spark):
    df = _one_col(spark, [m for m, _ in MONEY]).select("s", parse_money(F.col("s")).alias("m"))
    got = {r["s"]: r["m"] for r in df.collect()}
    for raw, want in MONEY:
        assert got[raw] == want, raw


@settings(max_examples=25, deadline=None)
@given(st.decimals(min_value=Decimal("-9999999999.99"), max_value=Decimal("9999999999.99"), places=2))
def test_money_round_trip(spark, value):
    whole, frac = f"{abs(value):.2f}".split(".")
    groups = []
    while whole:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    brl = ("-" if value < 0 else "") + ".".join(groups) + "," + frac
    df = _one_col(spark, [f"R$ {brl}", f"{value:.2f}"]).select(parse_money(F.col("s")).alias("m"))
    assert [r["m"] for r in df.collect()] == [value, value]


def test_due_dates_and_instants(spark):
    cases = {
        "2024-02-29": (dt.date(2024, 2, 29), dt.datetime(2024, 2, 29)),
        "2024-03-01T23:30:00-03:00": (dt.date(2024, 3, 1), dt.datetime(2024, 3, 2, 2, 30)),
        "2024-03-01 00:00": (dt.date(2024, 3, 1), dt.datetime(2024, 3, 1)),
        "2024-03-01T10:00:00.1234567Z": (dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 10, 0, 0, 123456)),
        "2023-02-29": (None, None), "05/03/2024": (None, None), "12:30:00": (None, None),
        "2024-03-01 junk": (None, None), "2024-02-30": (None, None), "never": (None, None), "": (None, None),
    }
    df = _one_col(spark, list(cases)).select("s", parse_due_date(F.col("s")).alias("d"),
                                             parse_instant(F.col("s")).alias("t"))
    for r in df.collect():
        assert (r["d"], r["t"]) == cases[r["s"]], r["s"]


def test_instants_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = _one_col(spark, ["2024-03-01T12:00:00"]).select(
            F.unix_micros(parse_instant(F.col("s"))).alias("u"), utc_date(parse_instant(F.col("s"))).alias("d"))
        r = df.collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r["u"] == int(dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert r["d"] == dt.date(2024, 3, 1)


def test_normalize_ids(spark):
    cases = {
        "0123456789abcdef0123456789ABCDEF": "01234567-89ab-cdef-0123-456789ABCDEF",
        "{01234567-89ab-cdef-0123-456789abcdef}": "01234567-89ab-cdef-0123-456789abcdef",
        "id=0123456789abcdef0123456789abcdef": "id=0123456789abcdef0123456789abcdef",
        " 01234567-89ab-cdef-0123-456789abcdef\t": "01234567-89ab-cdef-0123-456789abcdef",
        None: "",
    }
    df = _one_col(spark, list(cases)).select("s", normalize_id(F.col("s")).alias("n"))
    for r in df.collect():
        assert r["n"] == cases[r["s"]]
    again = df.select(normalize_id(F.col("n")).alias("n2"), "n").collect()
    assert all(r["n"] == r["n2"] for r in again)


def test_names_strip_and_fold(spark):
    composed, decomposed = "Jos\u00e9", "Jose\u0301"
    values = [" Ana ", "\u00a0Bia\t", "Caio\n", "  ", None, composed, decomposed, "DAVI  Silva", "Stra\u00dfe"]
    df = _one_col(spark, values).select(
        "s", strip_space(F.col("s")).alias("stripped"), clean_name(F.col("s")).alias("name"),
        fold_name(clean_name(F.col("s"))).alias("folded"))
    got = {r["s"]: r for r in df.collect()}
    assert got[" Ana "]["name"] == "Ana"
    assert got["\u00a0Bia\t"]["name"] == "Bia"
    assert got["  "]["name"] is None and got[None]["name"] is None
    assert got[composed]["name"] != got[decomposed]["name"]
    assert got[composed]["folded"] == got[decomposed]["folded"] == "jos\u00e9"
    assert got["DAVI  Silva"]["folded"] == "davi silva"
    assert got["Stra\u00dfe"]["folded"] == "strasse"


@pytest.mark.parametrize("text", ["a b", "  x", "y\u00a0\u00a0", "\tz\n"])
def test_strip_is_idempotent(spark, text):
    df = _one_col(spark, [text]).select(strip_space(F.col("s")).alias("a"))
    once = df.collect()[0]["a"]
    twice = df.select(strip_space(F.col("a")).alias("b")).collect()[0]["b"]
    assert once == twice
