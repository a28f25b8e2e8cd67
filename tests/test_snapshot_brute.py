"""The snapshot against a plain-Python build of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from dunning.plans import extraction
from tests.conftest import data_dir

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?")
ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
                 r"(Z|[+-][0-9]{2}:[0-9]{2})?")


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, Decimal)):
        return str(v)
    return json.dumps(v)


def money(raw):
    if raw is None:
        return None
    s = raw.replace("R$", "").strip()
    if "," in s:
        s = s.replace(".", "").replace(",", ".")
    if not NUMBER.fullmatch(s):
        return None
    try:
        d = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 16 else None


def instant(raw):
    m = ISO.fullmatch(raw or "")
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                        int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def due(raw):
    m = ISO.fullmatch(raw or "")
    if not m or instant(raw) is None:
        return None
    return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))


def runs(table):
    pages = {}
    for r in table:
        pages.setdefault((r["account_id"], r["run_id"]), []).append(r)
    out = {}
    for key, rows in pages.items():
        by_page = {}
        for r in rows:
            by_page.setdefault(r["page_no"], []).append(r)
        good = {p: [r for r in rs if r["http_status"] == 200] for p, rs in by_page.items()}
        empty = sorted(p for p, rs in good.items() if any(not (json.loads(r["body"]).get("itens") or []) for r in rs))
        if not empty:
            continue
        stop = empty[0]
        if any(not good.get(p) for p in range(1, stop)):
            continue
        if any(len({r["body"] for r in rs}) > 1 for rs in good.values()):
            continue
        run_at = min(r["fetched_at"] for rs in good.values() for r in rs)
        items = []
        for p in range(1, stop):
            body = json.loads(good[p][0]["body"], parse_float=Decimal)
            items.extend(body.get("itens") or [])
        out[key] = (run_at, items)
    return out


def brute_snapshot(folder):
    rec = runs(pq.read_table(f"{folder}/receivable_pages.parquet").to_pylist())
    cus = runs(pq.read_table(f"{folder}/customer_pages.parquet").to_pylist())
    rows = []
    for key, (run_at, items) in rec.items():
        if key not in cus:
            continue
        run_date = run_at.astimezone(dt.timezone.utc).date()
        customers = [c for c in cus[key][1] if text(c.get("tipo_perfil")) == "CLIENTE"]
        for it in items:
            if text(it.get("status")) != "ATRASADO":
                continue
            d = due(text(it.get("data_vencimento")))
            if d is not None and not (dt.date(2018, 1, 1) <= d <= run_date):
                continue
            ref = it.get("cliente")
            cid = text(ref.get("id")) if isinstance(ref, dict) else text(ref)
            matches = [c for c in customers if cid is not None and text(c.get("uuid")) == cid] or [None]
            total = text(it.get("valor_total")) if it.get("valor_total") is not None else text(it.get("total"))
            for c in matches:
                ativo = c.get("ativo") if c else None
                rows.append((key[0], key[1], text(it.get("id")), money(total), d, money(text(it.get("nao_pago"))),
                             money(text(it.get("pago"))), instant(text(it.get("data_criacao"))),
                             instant(text(it.get("data_alteracao"))), cid, text(c.get("nome")) if c else None,
                             text(c.get("documento")) if c else None,
                             ("true" if ativo else "false") if isinstance(ativo, bool) else None))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshot_matches_python_build(spark, folder):
    snap = extraction.receivables_snapshot(spark, data_dir(folder)).select(
        "account_id", "run_id", "ID", "Total", "Data_Vencimento", "Nao_Pago", "Pago", "Data_Criacao",
        "Data_Alteracao", "Cliente_ID", "Nome", "Documento", "Ativo")
    got = sorted((tuple(r) for r in snap.collect()), key=repr)
    want = brute_snapshot(data_dir(folder))
    assert len(got) == len(want)
    assert got == want
