"""Fill-in-the-middle texts against a plain version over code points, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from dunning.llm import fill_in_middle as fim

UNITS = {"line": r"[^\n]*\n|[^\n]+", "character": r"(?s)."}


def plain(doc_id: int | None, text: str | None, unit: str, percent: int) -> tuple:
    text = text or ""
    units, h = re.findall(UNITS[unit], text), hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or re.search("<P>|<S>|<M>", text) or c % 100 >= percent:
        return doc_id, n, "plain", None, None, text
    i, k = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = "".join(units[:i]), "".join(units[i:k]), "".join(units[k:])
    form = "spm" if d % 100 < 50 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, form, len(prefix), len(middle), out


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    r = random.Random(5)
    made = ["".join(r.choice("ab\n\n é€😀\r<PS>") for _ in range(r.randint(0, 60))) for _ in range(300)]
    rows = list(enumerate([None, "", "\n", "\n\n", "no end", "end\n", "has <S> inside\nx", "<", "é\n" * 50_000, "😀" * 9, *made]))
    return [*rows, rows[8], (None, "a\nb\nc"), (-4, "a\nb\n")]


@pytest.mark.parametrize("unit,percent", [("line", 100), ("character", 60)])
def test_texts_are_cut_as_a_plain_version_does(spark, texts, unit, percent):
    docs = spark.createDataFrame([(*t, "e") for t in texts], "doc_id long, text string, output string").repartition(4)
    out = fim.fill_in_middle(docs, unit, percent=percent)
    key = repr
    assert sorted(map(tuple, out.collect()), key=key) == sorted((plain(i, t, unit, percent) for i, t in texts), key=key)
    back = out.select("doc_id", fim.original_text("form", "output").alias("text"))
    assert sorted(map(tuple, back.collect()), key=key) == sorted(((i, t or "") for i, t in texts), key=key)


def test_odd_inputs(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    for markers in (("", "<S>", "<M>"), ("<P>", "<P>x", "<M>"), ("aba", "<S>", "<M>"), ("ab", "bc", "<M>")):
        with pytest.raises(ValueError, match="overlap"):
            fim.fill_in_middle(spark.range(1).select(F.col("id").alias("doc_id"), F.lit("x").alias("text")), markers=markers)
