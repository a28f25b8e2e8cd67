"""Phrase statistics against a plain count, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from dunning.llm import phrases

LOWER = {i: i + 32 for i in range(65, 91)}


def plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f.update((lang, *w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inside = Counter()
    for (lang, *w), a in found.items():
        for m in range(2, len(w)):
            for i in range(len(w) - m + 1):
                key = (lang, *w[i:i + m])
                inside[key] = max(inside[key], a)
    out = {}
    for (lang, *w), a in found.items():
        if 100 * inside[(lang, *w)] >= 80 * a:
            continue
        cuts = [(2_000_000 * a // (f[(lang, *w[:k])] + f[(lang, *w[k:])]), k, f[(lang, *w[:k])], f[(lang, *w[k:])]) for k in range(1, len(w))]
        score, _, l, r = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), l, r))
    return sorted((lang, i, p.decode(), -a, l, r, n[lang], -s) for lang, all_ in out.items() for i, (s, a, p, l, r) in enumerate(sorted(all_)[:top], 1))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    r = random.Random(3)
    vocabulary = ["the", "The", "cat", "sat", "on", "é", "ß", " x", "-", "long" * 40, "\x1cy"]
    out = []
    for _ in range(220):
        words = [r.choice(vocabulary) for _ in range(r.randint(0, 40))]
        if r.random() < 0.7:
            words += ["new", "York", "city", "hall"][:r.choice([2, 4, 4, 4])]
        out.append((r.choice(["en", "de", None]), "".join(w + r.choice([" ", " ", "\t", "  ", ", ", ".\n"]) for w in words)))
    return [*out, out[0], out[1], ("en", None), ("fr", ""), ("und", "new york " * 40)]


@pytest.mark.parametrize("numbered_words", [phrases.NUMBERED_WORDS, 3, 0])
def test_phrases_equal_a_plain_count(spark, texts, numbered_words):
    docs = spark.createDataFrame([(x, t, "e") for x, t in texts], "lang string, text string, phrase string").repartition(5)
    got = phrases.collocations(docs, least=6, top=25, numbered_words=numbered_words)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain(texts, 6, 25)


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 20])
@pytest.mark.parametrize("shard_bits", [0, 3, 18])
def test_filters_are_lossless_and_merge(bits, shard_bits):
    r = np.random.default_rng(bits)
    for n in (2, 3, 4):
        order = phrases.Permutation(n, bits)
        table = phrases.QuotientFilter(order, shard_bits)
        numbers = [r.integers(0, min(1 << bits, 9), 3000).astype(np.uint64) + np.uint64(max(0, (1 << bits) - 9)) for _ in range(n)]
        slots = []
        for half in (slice(0, 1200), slice(1200, None)):
            for part in table.shards(*table.count(*order.pack([x[half] for x in numbers]))):
                slots.append(table.slots(*part))
        quotient, remainder, times = table.merge(*(np.concatenate([s[i] for s in slots]) for i in range(3)))
        back = order.unpack(*table.halves(quotient, remainder))
        assert Counter(dict(zip(zip(*(x.tolist() for x in back)), times.tolist(), strict=True))) == Counter(zip(*(x.tolist() for x in numbers)))
