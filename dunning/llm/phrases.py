"""Phrases whose words occur together more often than their parts suggest, by exact counts.

Words that are frequent enough to open a phrase get short numbers, and a
phrase is the packed numbers of its words. An invertible permutation spreads
these evenly. Its high bits are the quotient, under which a counting quotient
filter keeps the remainder and a counter, so a filter holds every phrase
losslessly in a few bytes. Tasks count their texts into such filters, and
filters of the same part of the permutation are merged in order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunning.llm.tables import small, stored
from dunning.llm.text import mix, row_slices, span_hashes, text_bytes, word_bounds

LONGEST = 4
LEAST_COUNT = 30
TOP = 2000
#: A candidate gives way to a longer one that has at least this share of its occurrences, in per cent.
CONTAINED_PERCENT = 80
UNKNOWN_LANGUAGE = "und"
#: Most words that get a number, and the most bytes of such a word: what is broadcast stays below 100 MB.
NUMBERED_WORDS = (1 << 20) - 1
NUMBERED_BYTES = 90
#: Phrases that a task counts before it hands on filters, and those that one merge is planned to hold.
FILTER_PHRASES = 2_000_000
MERGED_PHRASES = 4_000_000
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True


@dataclass
class Spelling:
    """The numbered words: ascending hashes, and the word of each; a word's number is its place from 1."""

    hashes: np.ndarray
    words: pa.Array

    @property
    def bits(self) -> int:
        """Bits that hold any number."""
        return max(1, len(self.hashes).bit_length())

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or 0."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.uint64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at + 1, 0).astype(np.uint64)


class Permutation:
    """An invertible shuffle of packed phrases of ``n`` words, as two halves of whole words."""

    def __init__(self, n: int, bits: int):
        self.n, self.bits = n, bits
        self.high_bits, self.low_bits = n // 2 * bits, (n - n // 2) * bits
        self._masks = [np.uint64((1 << b) - 1) for b in (self.high_bits, self.low_bits)]

    def _turn(self, halves: list[np.ndarray], rounds: tuple[int, ...]) -> list[np.ndarray]:
        for r in rounds:
            side = r % 2
            halves[side] = halves[side] ^ (mix(halves[1 - side] + np.uint64(0x9E3779B97F4A7C15 * (r + 1) % (1 << 64))) & self._masks[side])
        return halves

    def pack(self, numbers: list[np.ndarray]) -> list[np.ndarray]:
        """Permuted high and low halves of phrases, given the numbers of their first, second... words."""
        halves = [np.zeros(len(numbers[0]), np.uint64) for _ in range(2)]
        for k, x in enumerate(numbers):
            side = int(k >= self.n // 2)
            halves[side] = halves[side] << np.uint64(self.bits) | x
        return self._turn(halves, (1, 0, 3, 2))

    def unpack(self, high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
        """The numbers that `pack` packed."""
        halves, one = self._turn([high, low], (2, 3, 0, 1)), np.uint64((1 << self.bits) - 1)
        places = [(0, self.n // 2 - 1 - k) for k in range(self.n // 2)] + [(1, self.n - self.n // 2 - 1 - k) for k in range(self.n - self.n // 2)]
        return [halves[side] >> np.uint64(self.bits * k) & one for side, k in places]


class QuotientFilter:
    """Sorted counters of permuted phrases, with their quotients told by two bits a slot.

    ``occupied`` has a bit for every quotient, and ``ends`` marks the last
    remainder of each. The low half of a phrase fits its remainder together
    with those bits of the high half that aren't in the quotient.
    """

    def __init__(self, order: Permutation, shard_bits: int):
        self.quotient_bits = min(order.high_bits, max(16, shard_bits))
        self.shard_bits = min(shard_bits, self.quotient_bits)
        self._rest = np.uint64(order.high_bits - self.quotient_bits)
        self._low = np.uint64(order.low_bits)
        self._width = max(1, -(-(order.high_bits - self.quotient_bits + order.low_bits) // 8))

    def count(self, high: np.ndarray, low: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ascending distinct quotients and remainders, with the sums of ``times``, by default 1 each."""
        quotient = high >> self._rest
        return self.merge(quotient, (high & ((np.uint64(1) << self._rest) - np.uint64(1))) << self._low | low, times)

    @staticmethod
    def merge(quotient: np.ndarray, remainder: np.ndarray, times: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As `count`, for slots of one or more filters."""
        order = np.argsort(remainder, kind="stable")
        order = order[np.argsort(quotient[order].astype(np.uint16 if not len(quotient) or quotient.max() < 1 << 16 else np.uint64), kind="stable")]
        quotient, remainder = quotient[order], remainder[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (quotient[1:] != quotient[:-1]) | (remainder[1:] != remainder[:-1])
        at = np.flatnonzero(fresh)
        sums = np.diff(np.append(at, len(order))) if times is None else np.add.reduceat(times[order], at) if len(at) else np.zeros(0, np.int64)
        return quotient[at], remainder[at], sums

    def shards(self, quotient: np.ndarray, remainder: np.ndarray, times: np.ndarray) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
        """The filter in parts of the permutation, as bytes: part, occupied, ends, remainders and counters."""
        inner = self.quotient_bits - self.shard_bits
        shard = (quotient >> np.uint64(inner)).astype(np.int64)
        edges = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])), len(shard)) if len(shard) else [0]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            local = (quotient[a:b] & np.uint64((1 << inner) - 1)).astype(np.int64)
            occupied = np.zeros(1 << inner, bool)
            occupied[local] = True
            counters = times[a:b].astype(np.min_scalar_type(int(times[a:b].max())))
            yield (int(shard[a]), np.packbits(occupied).tobytes(), np.packbits(np.append(local[1:] != local[:-1], True)).tobytes(),
                   np.ascontiguousarray(remainder[a:b].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :self._width]).tobytes(), counters.tobytes())

    def slots(self, shard: int, occupied: bytes, ends: bytes, remainders: bytes, counters: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Quotients, remainders and counters of one part."""
        n = len(remainders) // self._width
        whole = np.zeros((n, 8), np.uint8)
        whole[:, :self._width] = np.frombuffer(remainders, np.uint8).reshape(n, self._width)
        last = np.unpackbits(np.frombuffer(ends, np.uint8), count=n).astype(bool)
        used = np.flatnonzero(np.unpackbits(np.frombuffer(occupied, np.uint8)))
        quotient = used[np.cumsum(last) - last].astype(np.uint64) | np.uint64(shard << (self.quotient_bits - self.shard_bits))
        return quotient, whole.view("<u8")[:, 0], np.frombuffer(counters, f"<u{len(counters) // n}").astype(np.int64)

    def halves(self, quotient: np.ndarray, remainder: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The permuted halves that `count` took."""
        return quotient << self._rest | remainder >> self._low, remainder & ((np.uint64(1) << self._low) - np.uint64(1))


def _words(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Bytes, first and last bytes of the words, their hashes, the piece of each and the row of each.

    A piece is what punctuation or a line end parts; phrases stay within one.
    """
    data, offsets = text_bytes(rows.column("text"), lower=True)
    starts, ends = word_bounds(data, offsets, _GAP)
    parts = _BREAK[data]
    parts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return data, starts, ends, span_hashes(data, starts, ends), np.cumsum(parts, dtype=np.int64)[starts], np.searchsorted(offsets, starts, "right") - 1


def _by_language(rows: pa.RecordBatch, row: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
    """The words of every language in a slice."""
    coded = rows.column("lang").dictionary_encode()
    language = coded.indices.to_numpy(zero_copy_only=False)[row]
    for k, name in enumerate(coded.dictionary.to_pylist()):
        yield name, np.flatnonzero(language == k)


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, its 64-bit ``hash`` and ``f``, how often it occurs; a null word stands for all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                data, starts, ends, hashes, _, row = _words(rows)
                whole, out = data.tobytes(), [[], [], [], []]
                for name, mine in _by_language(rows, row):
                    distinct, first, times = np.unique(hashes[mine], return_index=True, return_counts=True)
                    at = mine[first]
                    out[0] += [name] * (len(at) + 1)
                    out[1] += [whole[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)] + [None]
                    out[2] += distinct.view(np.int64).tolist() + [None]
                    out[3] += times.tolist() + [len(mine)]
                yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.string()), pa.array(out[1], pa.binary()).view(pa.string()), pa.array(out[2], pa.int64()), pa.array(out[3], pa.int64())],
                                                 ["lang", "word", "hash", "f"])

    found = docs.mapInArrow(count, "lang string, word string, hash long, f long")
    return found.groupBy("lang", "word").agg(F.min("hash").alias("hash"), F.sum("f").alias("f"))


def numbered_phrases(docs: DataFrame, spelling: Spelling, occurrences: int, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of the phrases of numbered words that occur at least ``least`` times."""
    shared = docs.sparkSession.sparkContext.broadcast(spelling)  # at most NUMBERED_WORDS
    shard_bits = (occurrences // MERGED_PHRASES).bit_length()
    orders = {n: Permutation(n, spelling.bits) for n in range(2, longest + 1)}
    filters = {n: QuotientFilter(orders[n], shard_bits) for n in orders}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, int], list] = {}
        size = 0

        def hand_on() -> pa.RecordBatch:
            out = []
            for (name, n), halves in held.items():
                slots = filters[n].count(*(np.concatenate([h[i] for h in halves]) for i in (0, 1)))
                out += [(name, n, *part) for part in filters[n].shards(*slots)]
            kinds = [pa.string(), pa.int32(), pa.int64(), *[pa.binary()] * 4]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], ["lang", "words", "shard", "occupied", "ends", "remainders", "counters"])

        for batch in batches:
            for rows in row_slices(batch, "text"):
                *_, hashes, piece, row = _words(rows)
                numbers = shared.value.numbers(hashes)
                for name, mine in _by_language(rows, row):
                    own, parts = numbers[mine], piece[mine]
                    for n in orders:
                        inside = len(own) - n + 1
                        if inside <= 0:
                            continue
                        good = parts[:inside] == parts[n - 1:]
                        for k in range(n):
                            good &= own[k:inside + k] > 0
                        at = np.flatnonzero(good)
                        if len(at):
                            held.setdefault((name, n), []).append(orders[n].pack([own[at + k] for k in range(n)]))
                            size += len(at)
                if size >= FILTER_PHRASES:
                    yield hand_on()
                    held, size = {}, 0
        if held:
            yield hand_on()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve() -> pa.RecordBatch:
            name, n = key[:2]
            quotient, remainder, times = filters[n].merge(*(np.concatenate([s[i] for s in slots]) for i in range(3)))
            often = times >= least
            numbers = orders[n].unpack(*filters[n].halves(quotient[often], remainder[often]))
            spelled = [shared.value.words.take(pa.array(x.astype(np.int64) - 1)) for x in numbers]
            return pa.RecordBatch.from_arrays([pa.array([name] * int(often.sum()), pa.string()), pc.binary_join_element_wise(*spelled, " "), pa.array(times[often], pa.int64())], ["lang", "phrase", "f"])

        key, slots = None, []
        for batch in batches:
            for name, n, shard, *parts in zip(*(batch.column(c).to_pylist() for c in batch.schema.names), strict=True):
                if slots and key != (name, n, shard):
                    yield solve()
                    slots = []
                key = name, n, shard
                slots.append(filters[n].slots(shard, *parts))
        if slots:
            yield solve()

    counted = docs.mapInArrow(count, "lang string, words int, shard long, occupied binary, ends binary, remainders binary, counters binary")
    return counted.repartition("lang", "words", "shard").sortWithinPartitions("lang", "words", "shard").mapInArrow(merge, "lang string, phrase string, f long")


def other_phrases(docs: DataFrame, spelling: Spelling, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """As `numbered_phrases`, for phrases that hold a word without a number; these travel as text."""
    shared = docs.sparkSession.sparkContext.broadcast(spelling)  # at most NUMBERED_WORDS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                data, starts, ends, hashes, piece, row = _words(rows)
                unnumbered = np.append(0, np.cumsum(shared.value.numbers(hashes) == 0))
                whole, times = data.tobytes(), Counter()
                names = rows.column("lang").to_pylist()
                for n in range(2, longest + 1):
                    inside = max(0, len(starts) - n + 1)
                    at = np.flatnonzero((piece[:inside] == piece[n - 1:]) & (unnumbered[n:] > unnumbered[:inside])) if inside else []
                    for k in at:
                        times[names[row[k]], b" ".join(whole[a:b] for a, b in zip(starts[k:k + n], ends[k:k + n], strict=True))] += 1
                yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in times], pa.string()), pa.array([x for _, x in times], pa.binary()).view(pa.string()), pa.array(list(times.values()), pa.int64())],
                                                 ["lang", "phrase", "f"])

    return docs.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f")).filter(F.col("f") >= least)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP, numbered_words: int = NUMBERED_WORDS) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their words belong together.

    Texts are read with A-Z as a-z and parted by punctuation and line ends
    into pieces, and those by spaces and tabs into words. A phrase of 2 to
    ``longest`` words that occurs ``a >= least`` times is a candidate. Cut in
    two, its parts occur ``l`` and ``r`` times; ``score`` is
    ``2,000,000 * a / (l + r)``, rounded down, at the cut where that is least.
    Candidates that mostly occur inside one longer candidate give way to it.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``. A null ``lang`` counts as
    UNKNOWN_LANGUAGE and a null text as empty; repeated rows count again. All
    counts are exact and cover every whole text.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    words = stored(word_counts(texts).filter(F.col("word").isNull() | (F.col("f") >= least)), "frequent-words")
    totals = words.filter("word is null").select("lang", F.col("f").alias("n"))
    frequent = words.filter("word is not null")
    each = frequent.groupBy("word", "hash").agg(F.max("f").alias("most"))
    chosen = each.filter(F.octet_length("word") <= NUMBERED_BYTES).orderBy(F.desc("most"), "word").limit(numbered_words).select("hash", "word").toArrow()
    hashes = chosen.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    spelling = Spelling(hashes[order], chosen.column("word").combine_chunks().take(pa.array(order)))
    occurrences = totals.agg(F.max("n")).first()[0] or 0

    found = numbered_phrases(texts, spelling, occurrences, least, longest)
    if each.count() > len(hashes):
        found = found.unionByName(other_phrases(texts, spelling, least, longest))
    phrases = stored(found, "frequent-phrases")
    counted = frequent.select("lang", F.col("word").alias("phrase"), "f").unionByName(phrases)

    words_of = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), words_of.alias("w"), F.explode(F.sequence(F.lit(1), F.size(words_of) - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("w", 1, F.col("k")), " ").alias("first"), F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("rest"))
    parted = cuts.join(counted.toDF("lang", "first", "l"), ["lang", "first"]).join(counted.toDF("lang", "rest", "r"), ["lang", "rest"])
    exact = "decimal(25,0)"
    score = F.expr(f"cast(a as {exact}) * 2000000 div (cast(l as {exact}) + r)")
    scored = parted.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.withColumn("w", words_of).filter("size(w) > 2").select("lang", "f", "w", F.explode(F.sequence(F.lit(2), F.size("w") - 1)).alias("m")).select(
        "lang", "f", "m", "w", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("m") + 1)).alias("i")).select("lang", "f", F.array_join(F.slice("w", F.col("i"), F.col("m")), " ").alias("phrase"))
    holders = inner.groupBy("lang", "phrase").agg(F.max("f").alias("inside"))
    kept = scored.join(holders, ["lang", "phrase"], "left").filter(
        F.expr(f"inside is null or cast(inside as {exact}) * 100 < cast(a as {exact}) * {CONTAINED_PERCENT}"))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    listed = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("part"))
    ahead = listed.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).filter(F.col("rank") <= top)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(small(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
