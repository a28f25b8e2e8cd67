"""Language of text spans: script ranges, per-word scores, and a Viterbi path with a switching penalty.

A word's score for a language is the mean log probability of its letter
trigrams there. The script of a word's letters leaves only the languages that
are written in it. The best path over a text's words pays a penalty for every
change of language, so single odd words don't break a span.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.llm.text import row_slices

#: First and last code points of scripts that tell languages apart; other letters are "Other".
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)], "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)], "Hebrew": [(0x590, 0x5FF)], "Arabic": [(0x600, 0x77F)], "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)], "Tamil": [(0xB80, 0xBFF)], "Thai": [(0xE00, 0xE7F)], "Georgian": [(0x10A0, 0x10FF)],
    "Kana": [(0x3040, 0x30FF)], "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)], "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}
UNKNOWN = "und"


def _signs() -> str:
    """Numbers and signs that count as word characters but aren't letters, such as ½ and ², as few ranges without a letter.

    Characters past U+FFFF are compared one range after the other, for every letter of a text.
    """
    runs: list[list[str]] = [[]]
    for c in map(chr, range(0x80, 0x20000)):
        if c.isalpha():
            runs += [[]] * bool(runs[-1])
        elif c.isalnum():
            runs[-1] = [*runs[-1][:1], c]
    return "".join(f"{r[0]}-{r[-1]}" for r in runs if r)


LETTERS = re.compile(rf"[^\W\d_{_signs()}]+")
_RUNS = re.compile(r"[^\W\d_]+")
#: Log probability that a change of language costs.
SWITCH_PENALTY = 12.0
_KEPT_WORDS = 400_000
#: Texts that must take a step together for it to be worth an array.
_TOGETHER = 8


def script_of(letter: str) -> str:
    """The script whose range holds a letter."""
    code = ord(letter)
    return next((name for name, ranges in SCRIPTS.items() if any(a <= code <= b for a, b in ranges)), "Other")


def words_of(text: str) -> list[str]:
    """The runs of `LETTERS` in a text, found faster if it has no signs among its letters."""
    runs = _RUNS.findall(text)
    return runs if all(map(str.isalpha, runs)) else LETTERS.findall(text)


def trigrams(word: str) -> list[str]:
    """Overlapping letter trigrams of a word with its ends marked."""
    marked = f"^{word}$"
    return [marked[i:i + 3] for i in range(len(marked) - 2)]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)


def _trigram_keys(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One number for each trigram of code points that starts at ``places``."""
    return codes[places] << np.uint64(42) | codes[places + 1] << np.uint64(21) | codes[places + 2]


class LanguageModel:
    """Trigram log probabilities for each language, and the scripts that each is written in."""

    def __init__(self, languages: list[str], grams: dict[str, np.ndarray], unseen: np.ndarray, scripts: dict[str, np.ndarray], penalty: float = SWITCH_PENALTY):
        self.languages, self.scripts, self.penalty = languages, scripts, penalty
        keys = _trigram_keys(_code_points("".join(grams)), np.arange(0, 3 * len(grams), 3))
        order = np.argsort(keys)
        self._grams = np.append(keys[order], np.uint64(2**64 - 1))  # the last one is that of no trigram
        self._log = np.array([*map(list(grams.values()).__getitem__, order), unseen])
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = defaultdict(count().__next__)  # a new word gets the next number
        self._scores = np.zeros((0, len(self.languages)))
        self._letters = np.zeros(0, np.int64)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_place", "_scores", "_letters")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _learn(self, words: list[str]) -> None:
        """Score words and remember them.

        A word gets the sum of its trigrams' log probabilities. Languages that
        aren't written in its script fall far behind; a script of no known
        language says nothing.
        """
        plain = [unicodedata.normalize("NFC", w).lower() for w in words]
        sizes = np.array([len(w) for w in plain])  # as many trigrams, since both ends are marked
        places = np.arange(sizes.sum()) + 2 * np.repeat(np.arange(len(plain)), sizes)
        keys = _trigram_keys(_code_points("".join([f"^{w}$" for w in plain])), places)
        at = np.searchsorted(self._grams, keys)
        at[self._grams[at] != keys] = len(self._grams) - 1
        found = np.add.reduceat(self._log[at], np.cumsum(sizes) - sizes, axis=0)
        script = {letter: script_of(letter) for letter in {w[0] for w in plain}}
        scripts = np.array([script[w[0]] for w in plain])
        for name in set(script.values()):
            allowed = self.scripts.get(name, np.zeros(len(self.languages), bool))
            if not allowed.all():
                here = scripts == name
                found[here] = np.where(allowed, found[here], found[here].min(axis=1, keepdims=True) - 4 * self.penalty) if allowed.any() else 0.0
        self._scores = np.vstack([self._scores, found])
        self._letters = np.append(self._letters, [len(w) for w in words])

    def learn_all(self, texts: list[list[str]]) -> np.ndarray:
        """Make sure that the words of all texts are scored, within a bounded memory; returns their numbers in order."""
        if len(self._place) > _KEPT_WORDS:
            self._forget()
        rows = np.fromiter(map(self._place.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))
        if missing := len(self._place) - len(self._scores):
            self._learn(list(islice(reversed(self._place), missing))[::-1])
        return rows

    def path(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The best language of every word, with the penalty for each change, and the words' lengths.

        The words must have been given to `learn_all`.
        """
        rows = np.fromiter(map(self._place.__getitem__, words), np.int64, len(words))
        best = self._single(rows)
        return (self._changing(rows) if best is None else np.full(len(rows), best)), self._letters[rows]

    def _single(self, rows: np.ndarray) -> int | None:
        """The language of the whole path, or None if one with changes may be better."""
        scores = self._scores[rows]
        best = int(scores.sum(axis=0).argmax())
        # A path with m changes has m + 1 stretches. If none gains more than half the penalty, no path pays for its changes.
        gains = np.cumsum(scores - scores[:, [best]], axis=0)
        lowest = np.minimum.accumulate(np.vstack([np.zeros(scores.shape[1]), gains[:-1]]), axis=0)
        return best if 2 * (gains - lowest).max() <= self.penalty else None

    def _changing(self, rows: np.ndarray) -> np.ndarray:
        """The best path of one text."""
        steps, came = self._scores[rows].tolist(), []
        state, each = steps[0], range(len(self.languages))
        for step in steps[1:]:
            top = max(each, key=state.__getitem__)
            edge = state[top] - self.penalty
            came.append([k if state[k] >= edge else top for k in each])
            state = [max(state[k], edge) + step[k] for k in each]
        at = max(each, key=state.__getitem__)
        out = [at]
        for back in reversed(came):
            at = back[at]
            out.append(at)
        return np.array(out[::-1])

    def _changing_together(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """The best path of each text, as `_changing` gives it; the texts come longest first and take each step at once."""
        sizes, rows = np.array([len(t) for t in texts]), np.concatenate(texts)
        firsts, each = np.cumsum(sizes) - sizes, np.arange(len(self.languages))
        running = np.searchsorted(-sizes, -np.arange(sizes[0])).tolist()  # texts that have a word at each step
        state, came = self._scores[rows[firsts]], []
        for t, n in enumerate(running[1:], 1):
            top = state[:n].argmax(axis=1)[:, None]
            edge = state[:n].max(axis=1, keepdims=True) - self.penalty
            came.append(np.where(state[:n] >= edge, each, top).astype(np.int32))
            state[:n] = np.maximum(state[:n], edge) + self._scores[rows[firsts[:n] + t]]
        at, out, every = state.argmax(axis=1), np.empty(len(rows), np.int64), np.arange(len(texts))
        for t in range(len(running) - 1, -1, -1):
            n = running[t]
            out[firsts[:n] + t] = at[:n]
            if t:
                at[:n] = came[t - 1][every[:n], at[:n]]
        return np.split(out, firsts[1:])

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """Start, end and language of every span of a text, in characters; none without letters."""
        found = [(m.start(), m.end(), m[0]) for m in LETTERS.finditer(text)]
        if not found or not self.languages:
            return []
        self.learn_all([[w for _, _, w in found]])
        path, _ = self.path([w for _, _, w in found])
        firsts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(found)]
        return [(found[a][0], found[b - 1][1], self.languages[path[a]]) for a, b in zip(firsts, firsts[1:], strict=False)]

    def documents(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """For each whole text the language with most letters over its spans, and its share of them."""
        found = [words_of(t or "") if self.languages else [] for t in texts]
        rows = np.split(self.learn_all(found), np.cumsum([len(w) for w in found])[:-1])
        single = [self._single(r) if len(r) else None for r in rows]
        mixed = sorted((i for i, r in enumerate(rows) if len(r) and single[i] is None), key=lambda i: -len(rows[i]))
        long, rest = mixed[:_TOGETHER - 1], mixed[_TOGETHER - 1:]
        paths = {i: self._changing(rows[i]) for i in long}
        if rest:
            paths.update(zip(rest, self._changing_together([rows[i] for i in rest]), strict=True))
        for i, words in enumerate(rows):
            if i in paths:
                sums = np.bincount(paths[i], self._letters[words], len(self.languages))
                yield self.languages[int(sums.argmax())], float(sums.max() / sums.sum())
            else:
                yield (self.languages[single[i]], 1.0) if len(words) else (UNKNOWN, 0.0)


def train(labelled: DataFrame, most: int = 20_000, smoothing: float = 0.5, penalty: float = SWITCH_PENALTY) -> LanguageModel:
    """Learn from rows with ``text`` and ``lang``, of which about ``most`` are used, chosen by a hash of the text.

    Executors count trigrams; the driver gets one number for each trigram and
    language of at least two occurrences. Rows with a null are left out.
    Without rows the model knows no language and answers `UNKNOWN`.
    """
    rows = labelled.select("text", "lang").filter("text is not null and lang is not null")
    share = min(1.0, most / max(1, rows.count()))
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str, str], int] = Counter()
        for batch in batches:
            words: dict[str, Counter] = defaultdict(Counter)
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                words[lang].update(words_of(text))
            for lang, counted in words.items():
                for word, n in counted.items():
                    plain = unicodedata.normalize("NFC", word).lower()
                    found[lang, "script", script_of(plain[0])] += n
                    for gram in trigrams(plain):
                        found[lang, "gram", gram] += n
        yield pa.RecordBatch.from_arrays([*(pa.array([k[i] for k in found], pa.string()) for i in range(3)), pa.array(list(found.values()), pa.int64())], ["lang", "kind", "value", "n"])

    totals = chosen.mapInArrow(count, "lang string, kind string, value string, n long").groupBy("lang", "kind", "value").agg(F.sum("n").alias("n")).filter("n > 1")
    counts = totals.collect()  # the trigrams of a bounded sample
    languages = sorted({r["lang"] for r in counts})
    place = {lang: i for i, lang in enumerate(languages)}
    grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    scripts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for r in counts:
        (grams if r["kind"] == "gram" else scripts)[r["value"]][place[r["lang"]]] += r["n"]
    sums = np.sum(list(grams.values()), axis=0) + smoothing * (len(grams) + 1) if grams else np.ones(len(languages))
    written = np.sum(list(scripts.values()), axis=0) if scripts else np.ones(len(languages))
    return LanguageModel(languages, {g: np.log((c + smoothing) / sums) for g, c in grams.items()}, np.log(smoothing / sums),
                         {s: c >= 0.01 * written for s, c in scripts.items()}, penalty)


def identify(docs: DataFrame, model: LanguageModel, with_spans: bool = False) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, from its whole text alone.

    ``lang_pred`` is the language of most letters and ``score`` its share of
    them; a text without letters, or null, is `UNKNOWN` with score 0. With
    ``with_spans`` the spans follow as an array of start, end and lang.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample
    schema = "doc_id long, lang_pred string, score double" + ", spans array<struct<start: int, end: int, lang: string>>" * with_spans

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = shared.value
        for batch in batches:
            for part in row_slices(batch, "text"):
                texts = part.column("text").to_pylist()
                found = list(judge.documents(texts))
                columns = [part.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
                names = ["doc_id", "lang_pred", "score"]
                if with_spans:
                    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
                    columns.append(pa.array([[dict(zip(("start", "end", "lang"), s, strict=True)) for s in judge.spans(t or "")] for t in texts], kind))
                    names.append("spans")
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(label, schema)
