"""Corpus operators against plain versions, on made-up rows with nulls, repeats, ties and odd spaces."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import weakref
import zlib
from collections import Counter, defaultdict
from importlib.metadata import distribution
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from dunning.llm import byte_bpe, exact_copies, languages, licenses, mixing, quality_rules, repeated_passages, similar_sets, token_files, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, extra string"


def sentence(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choice("abcdeéßж") for _ in range(r.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    r = random.Random(7)
    base, passage = sentence(r, 300), sentence(r, 120)
    out = [base, base, base.upper(), base.replace(" ", "\n", 3), base + " end", "start " + base, passage + " " + sentence(r, 50), sentence(r, 90) + "\t" + passage,
           None, "", " \n ", "one", "ONE", "a b c", "a  b c ", "x " * 900, "\x1c   y", sentence(r, 20_000)]
    for _ in range(30):
        words = base.split()
        for _ in range(r.randint(1, 12)):
            words[r.randrange(len(words))] = "new"
        out.append(" ".join(words))
    rows = [(i, t, "xx", r.choice(["s1", "s2", None]), "e") for i, t in enumerate(out)]
    return [*rows, rows[0], rows[11], (None, "one", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_equal_texts(docs, texts, empty):
    groups = defaultdict(list)
    for i, t, *_ in texts:
        groups[(t or "").translate(LOWER)].append(-1 if i is None else i)
    want = Counter((i, max(g), len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for i in g)
    got = exact_copies.copy_groups(docs).collect()
    assert Counter((-1 if r["doc_id"] is None else r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups) == exact_copies.drop_copies(docs).count()
    assert exact_copies.drop_copies(docs).columns == docs.columns and exact_copies.copy_groups(empty).count() == 0


def shingles(text: str | None) -> frozenset:
    w = WORD.findall((text or "").translate(LOWER))
    return frozenset(tuple(w[i:i + 5]) for i in range(len(w) - 4)) if len(w) >= 5 else frozenset([tuple(w)] if w else [])


def test_similar_texts(docs, texts, empty):
    sets = [shingles(t) for _, t, *_ in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for k, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[k]:
                old, new = group[i], group[k]
                group = [new if g == old else g for g in group]
    least = {g: min((t[0] for t, h in zip(texts, group, strict=True) if h == g and t[0] is not None), default=None) for g in set(group)}
    want = Counter((t[0], len(s), least[g]) for t, s, g in zip(texts, sets, group, strict=True))
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in similar_sets.similar_groups(docs).collect()) == want
    assert similar_sets.similar_groups(empty).count() == 0


def test_similar_texts_dropped_by_text_not_id(spark):
    r = random.Random(11)
    one, two, three, four = (sentence(r, 60) for _ in range(4))
    rows = [(None, one), (None, two), (None, two + " end"), (5, three), (5, four), (6, four + " end"), (None, four), (None, ""), (None, None)]
    kept = similar_sets.drop_similar(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, one), (None, two), (5, three), (5, four), (None, ""), (None, None)])


def without_repeats(texts: list[tuple]) -> Counter:
    """What removing every 400-byte string that starts twice leaves, by trying each one."""
    data = [(i, (t or "").encode()) for i, t, *_ in texts]
    seen = Counter(b[k:k + 400] for _, b in data for k in range(len(b) - 399))
    want = Counter()
    for i, b in data:
        gone = np.zeros(len(b) + 2, bool)
        for k in range(len(b) - 399):
            if seen[b[k:k + 400]] > 1:
                gone[k + 1:k + 401] = True
        kept = bytes(x for x, g in zip(b, gone[1:], strict=False) if not g)
        want[i, len(b), int(gone.sum()), int((gone[1:] > gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()] += 1
    return want


def test_repeated_passages(docs, texts, empty):
    assert {(a - b) % repeated_passages.MODULUS for a in repeated_passages.COVER for b in repeated_passages.COVER} == set(range(repeated_passages.MODULUS))
    assert Counter(tuple(r) for r in repeated_passages.remove_repeated(docs).collect()) == without_repeats(texts)
    assert repeated_passages.remove_repeated(empty).count() == 0


def test_passage_across_two_parts_of_a_long_text(spark):
    r = random.Random(3)
    part = 1 << repeated_passages.POSITION_BITS
    before, passage, after = (r.randbytes(n // 2).hex() for n in (part - 900, 1000, part + 5000))
    rows = [(1, before + passage + after), (2, "short " + passage), (3, passage[:400]), (4, after[:399])]
    found = repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string"), with_text=True).collect()
    assert {f["doc_id"]: bytes(f["kept"]).decode() for f in found} == {1: before + after, 2: "short ", 3: "", 4: after[:399]}


def test_passages_in_most_texts(spark, monkeypatch):
    """A common line and a common passage, with other words around them in every text, crowd a few buckets."""
    r = random.Random(5)
    line, passage, around = sentence(r, 40), sentence(r, 130), sentence(r, 60)
    rows = [(i, " ".join([sentence(r, r.randint(0, 40)), line if i % 3 else passage, sentence(r, r.randint(0, 90))])) for i in range(1500)]
    rows += [(2000 + i, f"{around[i:]} {line} {around}") for i in range(5)]
    crowded = []
    count = repeated_passages.crowded_ranges
    monkeypatch.setattr(repeated_passages, "crowded_ranges", lambda texts, span: crowded.append(texts) or count(texts, span))
    found = repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert crowded
    assert Counter(map(tuple, found)) == without_repeats(rows)


def test_token_ids(docs, texts, empty):
    import tiktoken
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ranks, model = f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/byte_bpe_50k.json"
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    got = {r["doc_id"]: r for r in byte_bpe.encode_documents(docs, ranks, with_ids=True).collect()}
    for i, t, *_ in texts:
        assert got[i]["ids"] == plain.encode_ordinary(t or "") and got[i]["decoded_sha256"] == hashlib.sha256((t or "").encode()).hexdigest()
    whole = Tokenizer.from_file(model)
    whole.encode_special_tokens = True
    read, at = token_files.tokenized(docs, model, 2).collect(), 0
    by_start = sorted(read, key=lambda r: r["start"])
    assert [r["doc_id"] for r in by_start] == sorted((t[0] for t in texts), key=lambda i: -1 if i is None else i)
    known = {t[0]: t[1] for t in texts}
    for r in by_start:
        ids = np.array([*whole.encode(known[r["doc_id"]] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert token_files.tokenized(empty, model, 2).count() == 0


def test_idle_process_gives_back_the_memory_of_its_codec(monkeypatch):
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    monkeypatch.setattr(byte_bpe, "IDLE_SECONDS", 0.2)
    with byte_bpe.codec(ranks) as first:
        whole = [ids.tolist() for ids in first(["some words of a text", "", "more words"])]
    monkeypatch.setattr(byte_bpe, "AT_ONCE", 2)
    with byte_bpe.codec(ranks) as again:
        assert again is first
    held = weakref.ref(first)
    del first, again
    time.sleep(2)
    assert held() is None
    with byte_bpe.codec(ranks) as fresh:
        assert [ids.tolist() for ids in fresh(["some words of a text", "", "more words"])] == whole


def test_new_pieces_are_encoded_as_one_text():
    encoder = token_files.PieceEncoder(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    pieces, given = [" one", " two,\n", "no", " \u0120x", " a ", " ½-y", "", " three"], []
    whole = encoder._encode
    want = [whole([p])[0] for p in pieces]
    encoder._encode = lambda texts: given.append(texts) or whole(texts)
    assert encoder(pieces) == want
    assert given == [[" one two,\n \u0120x ½-y three"], ["no", " a ", ""]]


def test_packed_blocks():
    r = np.random.default_rng(3)
    for n, top in ((1, 1), (5000, 50_000), (8192, 2**32 - 1), (100, 7)):
        ids = r.integers(0, top, n).astype(np.uint32)
        ids[: n // 200] = top
        data, low, width, exceptions = token_files.pack_block(ids)
        assert (token_files.unpack_block(data, n, low, width, exceptions) == ids).all()


def test_mix(docs, empty):
    sizes, rates = mixing.planned_rates(docs)
    plan = mixing.with_copies(sizes, rates).collect()
    assert sum({r["source"]: r["target"] for r in plan}.values()) == pytest.approx(1.5 * sum(r["size"] for r in plan))
    assert all(r["copies"] <= 2 and r["target"] <= 2 * r["source_size"] + 1e-6 for r in plan)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in plan) and mixing.mix_documents(empty).count() == 0


def test_archives(spark, tmp_path, empty):
    pages = [(i, f"http://a.test/{i}\n", f"<p>{'same' if i % 3 else i}</p>" * 40) for i in range(60)] + [(60, None, None), (61, "u", ""), (61, "u", ""), (None, "u", "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    got = warc.read_archives(warc.write_archives(df, f"file://{tmp_path}/archives")).collect()
    assert Counter((r["page_id"], r["payload_bytes"], r["payload_digest"]) for r in got) == Counter((p, len((h or "").encode()), warc.payload_digest((h or "").encode())) for p, _, h in pages)
    top: dict = {}
    for p, _, h in pages:
        top[warc.payload_digest((h or "").encode())] = max(top.get(warc.payload_digest((h or "").encode()), -1), -1 if p is None else p)
    assert sum(r["record_type"] == "response" for r in got) == len(top)
    assert all(r["refers_to"] == top[r["payload_digest"]] for r in got if r["record_type"] == "revisit")
    assert warc.archived(empty.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.col("lang").alias("html"))).count() == 0


def test_quality_rules(spark, docs, texts, empty):
    got = {r["doc_id"]: r for r in quality_rules.with_statistics(docs).collect()}
    for i, t, *_ in texts:
        words, places = WORD.findall(t or ""), defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k:k + 8])].append(k)
        covered = {k + j for p in places.values() if len(p) > 1 for k in p for j in range(8)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    r = random.Random(1)
    made = [(i, sentence(r, 60).replace(" ", " # ") if i % 4 == 0 else sentence(r, 60)) for i in range(400)]
    labelled = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)], "doc_id long, quality int")
    kept = quality_rules.keep_good(spark.createDataFrame(made, "doc_id long, text string"), labelled)
    assert {x["doc_id"] for x in kept.collect()} == {i for i in range(400) if i % 4}
    assert quality_rules.keep_good(empty, labelled.limit(0)).count() == 0


def test_languages(spark):
    words = {"aa": "the thing and that", "bb": "der die und nicht", "cc": "это слово и текст"}
    r = random.Random(5)
    rows = [(i, " ".join(r.choices(words[lang].split(), k=30)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(df.filter("doc_id < 90"))
    held = languages.identify(df.filter("doc_id >= 90"), model).join(df, "doc_id").collect()
    assert all(x["lang_pred"] == x["lang"] and 0 <= x["score"] <= 1 for x in held)
    mixed = " ".join([words["aa"]] * 5) + " " + " ".join([words["bb"]] * 5)
    assert [s[2] for s in model.spans(mixed)] == ["aa", "bb"]
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {x["lang_pred"] for x in languages.identify(odd, model).collect()} == {"und"}
    assert languages.identify(df, languages.train(df.limit(0))).first()["lang_pred"] == "und"


def test_language_path_is_the_best_of_all():
    r = np.random.default_rng(2)
    every = np.array(list(product(range(3), repeat=6)))
    changes = (np.diff(every, axis=1) != 0).sum(axis=1)
    for _ in range(300):
        scores = r.normal(-9, r.choice([1, 4]), (6, 3)) + np.repeat([[3, -5, 0], [-5, 3, 0]], 3, axis=0)  # the third language suits both halves a little
        model = languages.LanguageModel(["aa", "bb", "cc"], {f"^{w}$": s for w, s in zip("abcdef", scores, strict=True)}, np.zeros(3), {"Latin": np.ones(3, bool)})
        model.learn_all([list("abcdef")])
        totals = scores[range(6), every].sum(axis=1) - languages.SWITCH_PENALTY * changes
        assert model.path(list("abcdef"))[0].tolist() == every[totals.argmax()].tolist()


def test_languages_of_many_mixed_texts():
    """Texts that change language take their steps together, and get the paths that each has alone."""
    r = np.random.default_rng(4)
    letters = "abcdef"
    model = languages.LanguageModel(["aa", "bb", "cc"], {f"^{w}$": s for w, s in zip(letters, r.normal(-9, 4, (6, 3)), strict=True)}, np.zeros(3), {"Latin": np.ones(3, bool)})
    texts = [" ".join(w for part in r.integers(0, 6, (4, 2)) for w in r.choice([letters[k] for k in part], r.integers(0, 30))) for _ in range(60)] + [None, "", "12 ½"]
    changing = model._changing_together(sorted((model.learn_all([t.split()]) for t in texts[:60] if t), key=len, reverse=True))
    assert sum(len(set(path.tolist())) > 1 for path in changing) > 20
    want = []
    for t in texts[:60]:
        path, sizes = model.path(t.split()) if t else (np.zeros(0, np.int64), np.zeros(0))
        sums = np.bincount(path, sizes, 3)
        want.append((model.languages[int(sums.argmax())], sums.max() / sums.sum()) if t else ("und", 0.0))
    assert list(model.documents(texts)) == [*want, *[("und", 0.0)] * 3]


def test_letters_are_found_without_long_comparisons():
    """A set is searched item by item for characters past U+FFFF, so it must hold few."""
    assert len(languages.LETTERS.pattern) < 1000
    assert languages.words_of("½ ² x² ½y é_ж 字5") == ["x", "y", "é", "ж", "字"] and languages.words_of("é_ж 字5") == ["é", "ж", "字"]


def test_licenses(spark):
    files = [("a/LICENSE", "Released under the MIT License.\nmore"), ("a/b/x.py", "plain words"), ("a/b/LICENSE.txt", "Licensed under CC BY-NC 4.0."),
             ("a/b/c/y.py", None), ("a/z.py", "# Licensed under the Apache License, Version 2.0"), ("q/n.py", "nothing"), (None, ""), ("top.py", "the work is free")]
    got = {r["path"]: (r["license"], r["license_path"]) for r in licenses.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/x.py": ("CC-BY-NC-4.0", "a/b/LICENSE.txt"), "a/b/LICENSE.txt": ("CC-BY-NC-4.0", "a/b/LICENSE.txt"),
                   "a/b/c/y.py": ("CC-BY-NC-4.0", "a/b/LICENSE.txt"), "a/z.py": ("Apache-2.0", "a/z.py"), "q/n.py": (None, None), None: (None, None), "top.py": (None, None)}


GPL_HEADER = """# Copyright (C) 2020 A. Name
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.

import os
"""
BSD_HEADER = """/* Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 1. Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
{} */
"""
CC_OPENING = """{0} 4.0 International

Creative Commons {0} 4.0 International Public License

By exercising the Licensed Rights (defined below), You accept and agree
to be bound by the terms and conditions of this Creative Commons
{0} 4.0 International Public License ("Public License").
"""


def test_license_headers_and_files(spark):
    def installed(package: str, name: str) -> str:
        return next(f for f in distribution(package).files if f.name == name and "dist-info" in str(f)).read_text()

    full = dict(licenses.license_texts())
    third = " * 3. Neither the name of the holder nor the names of its contributors may be\n *    used to endorse or promote products derived from this software.\n"
    files = [("GPL-3.0", "a.py", GPL_HEADER.format(3)), ("GPL-2.0", "b.py", GPL_HEADER.format(2)), ("LGPL-2.1", "c.py", GPL_HEADER.replace("GNU General", "GNU Lesser General").format("2.1")),
             ("AGPL-3.0", "d.py", GPL_HEADER.replace("GNU General", "GNU Affero General").format(3)), ("BSD-2-Clause", "e.c", BSD_HEADER.format("")), ("BSD-3-Clause", "f.c", BSD_HEADER.format(third)),
             ("CC-BY-4.0", "g/LICENSE", CC_OPENING.format("Attribution")), ("CC-BY-NC-4.0", "h/LICENSE", CC_OPENING.format("Attribution-NonCommercial")),
             ("CC-BY-4.0", "i/LICENSE", full["CC-BY-SA-4.0"].replace("-ShareAlike", "")), ("CC-BY-3.0", "j.md", "Licensed under CC BY 3.0."),
             ("CC0-1.0", "k/LICENSE", "\n".join(full["CC0-1.0"].split("\n")[:40])),
             ("BSD-2-Clause", "l/LICENSE.BSD", installed("packaging", "LICENSE.BSD")), ("Apache-2.0", "m/LICENSE", installed("packaging", "LICENSE.APACHE")),
             ("MIT", "n/LICENSE", installed("pytest", "LICENSE")), ("BSD-3-Clause", "o/LICENSE", installed("psutil", "LICENSE")),
             (None, "p/NOTICE", "The people of the town and the work of their hands are the pride of the land. " * 40),
             *((name, f"{name}/COPYING", text) for name, text in full.items()), *((name, f"{name}/src/x.py", "plain words") for name in full)]
    got = {r["path"]: r["license"] for r in licenses.file_licenses(spark.createDataFrame([f[1:] for f in files], "path string, text string")).collect()}
    assert got == {path: name for name, path, _ in files}


def test_prepared_documents_have_their_ids(spark, docs, texts):
    import corpus_pipeline

    known, tokens = {t[0]: t[1] or "" for t in texts}, {i: t for t, i in byte_bpe.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken").items()}
    for r in corpus_pipeline.STAGES[-1][1](spark, docs, "").collect():
        assert b"".join(tokens[i] for i in r["ids"]).decode() == known[r["doc_id"]] and len(r["ids"]) == r["n_tokens"]
