"""Fingerprints and their groups against plain versions, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from dunning.llm import near_fingerprints as near

LOWER = {i: i + 32 for i in range(65, 91)}


def plain_print(text: str | None) -> int:
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(w[i:i + 4]) for i in range(len(w) - 3)] or ([" ".join(w)] if w else [])
    h = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_groups(prints: list[int]) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for k in range(i):
            if group[i] != group[k] and (a ^ prints[k]).bit_count() <= 4:
                old, new = group[i], group[k]
                group = [new if g == old else g for g in group]
    return group


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    r = random.Random(2)
    word = lambda: "".join(r.choice("abcdeéß") for _ in range(r.randint(1, 5)))
    base = [word() for _ in range(400)]
    out = [None, "", " \n", "one", "ONE ", "a b c", "a\tb  c", "\x1cq r s t u", " ".join(base), " ".join(base).upper()]
    for _ in range(120):
        copy = base[:r.choice([60, 400])]
        for _ in range(r.randint(1, 5)):
            copy[r.randrange(len(copy))] = word()
        out.append(" ".join(copy))
    out += [" ".join(word() for _ in range(r.randint(1, 30))) for _ in range(150)]
    rows = list(enumerate(out))
    return [*rows, rows[5], (None, "one"), (None, "only here and without an id")]


@pytest.mark.parametrize("block", [near.LIST_BLOCK, 8])
def test_groups_equal_those_of_all_pairs(spark, texts, block, monkeypatch):
    monkeypatch.setattr(near, "LIST_BLOCK", block)
    monkeypatch.setattr(near, "LIST_SAMPLE", 2 if block < 10 else near.LIST_SAMPLE)
    docs = spark.createDataFrame([(i, t, "e") for i, t in texts], "doc_id long, text string, size string").repartition(3)
    prints = [plain_print(t) for _, t in texts]
    group = plain_groups(prints)
    least = {g: min((i for (i, _), h in zip(texts, group, strict=True) if h == g and i is not None), default=None) for g in group}
    want = sorted(((i, f"{p:016x}", least[g]) for (i, _), p, g in zip(texts, prints, group, strict=True)), key=repr)
    assert sorted(map(tuple, near.fingerprint_groups(docs).collect()), key=repr) == want


def test_long_texts_are_hashed_in_stretches(monkeypatch):
    text = (" ".join(str(i * 7919 % 1000) for i in range(3000)) + " ").encode()
    whole = near.fingerprint(text)
    monkeypatch.setattr(near, "_STRETCH", 37)
    assert near.fingerprint(text) == whole and sum(map(len, near.shingle_hashes(text))) == 2997


def test_dense_lists_are_connected_without_all_pairs():
    r = np.random.default_rng(1)
    prints = np.unique(np.bitwise_or.reduce(np.uint64(1) << r.integers(0, 64, (900, 4)).astype(np.uint64), axis=1))
    found = np.concatenate(near.connections(prints), axis=1)
    assert len(found[0]) == len(prints) - len(set(plain_groups(prints.tolist())))


def test_an_empty_table_has_no_groups(spark):
    assert near.fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
