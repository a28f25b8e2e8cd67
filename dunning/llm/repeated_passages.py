"""Remove passages that occur more than once anywhere in a corpus, byte for byte.

Every string of ``span`` bytes is the start of a suffix. Suffixes can only
agree for ``span`` bytes if the least of the short grams within them is the
same, so that gram names a suffix's bucket. Neighbouring suffixes mostly share
a bucket and travel as one stretch of text:

1. Stretches that occur twice as a whole are settled by their hash. A bucket
   with a single stretch holds nothing repeated.
2. The rest is sorted one bucket at a time. Suffixes are ordered by their first
   bytes; ties, which are long here, are resolved by the names of a few sample
   positions that form a difference cover: for any two positions there is a
   common small distance at which both meet a sample. So a suffix is compared
   by a few numbers, never by copies of its text.
3. A common line or passage can fill a bucket with the texts around it. The
   suffixes of such a crowded bucket are named by a hash of all their bytes and
   counted by name over all tasks, so no task needs the bucket as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.llm.tables import BROADCAST_ROWS, join_groups, numbered, small, stored
from dunning.llm.text import mix, power_tables, row_slices, text_bytes

SPAN = 400
GRAM = 64
#: Every number below MODULUS is the difference of two of these, modulo MODULUS.
COVER = (1, 5, 11, 24, 25, 27)
MODULUS = 31
#: Text bytes whose buckets are sorted together, and suffixes sorted at once.
BLOCK_BYTES = 1 << 20
BLOCK_SUFFIXES = 1_000_000
#: Texts are cut into stretches in parts of under 2**POSITION_BITS bytes.
POSITION_BITS = 20
#: Different stretches of a bucket that one task may sort.
BUCKET_STRETCHES = 500


class Prints:
    """Hashes of any substrings of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        _, self._down = power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power_tables(len(data) + 1)[0][:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each start to before its end."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(data: np.ndarray, offsets: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, ...]:
    """Bucket, hash, row, first suffix in the row and number of suffixes of every stretch.

    ``data`` must be shorter than 2**POSITION_BITS.
    """
    if len(data) < span:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    prints = Prints(data)
    grams = np.arange(len(data) - gram + 1)
    names = prints(grams, grams + gram)
    low = np.uint64((1 << POSITION_BITS) - 1)
    least = (sliding_least((names & ~low) | grams.astype(np.uint64), span - gram + 1) & low).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    inside = np.arange(len(least)) + span <= offsets[1:][row]
    starts = np.flatnonzero(inside)
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    opens = np.ones(len(starts), bool)
    opens[1:] = (least[starts[1:]] != least[starts[:-1]]) | (np.diff(starts) > 1)
    first = starts[opens]
    count = np.diff(np.append(np.flatnonzero(opens), len(starts)))
    content = mix(prints(first, first + count + span - 1) + (least[first] - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + count.astype(np.uint64))
    return names[least[first]].view(np.int64), content.view(np.int64), row[first], first - offsets[:-1][row[first]], count


def text_parts(rows: pa.RecordBatch, span: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, first byte in it, bytes and offsets of parts that `stretches` can take.

    Longer texts are cut into parts that overlap by ``span - 1`` bytes, so
    every suffix is in exactly one.
    """
    data, offsets = text_bytes(rows.column("text"))
    step = (1 << POSITION_BITS) - span
    if len(data) <= step:
        yield 0, 0, data, offsets
    else:  # one long text
        for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            for at in range(a, max(b - span + 1, a + 1), step):
                part = data[at:min(b, at + step + span - 1)]
                yield k, at - a, part, np.array([0, len(part)])


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, bucket: np.ndarray, span: int) -> np.ndarray:
    """Which suffixes agree with another one of their bucket for ``span`` bytes."""
    prints, repeated = Prints(data), np.zeros(len(starts), bool)
    reach = span - MODULUS + 1
    samples = np.arange(max(0, len(data) - reach + 1))
    samples = samples[np.isin(samples % MODULUS, COVER)]
    names = np.zeros(len(data) + MODULUS, np.uint64)
    names[samples] = prints(samples, samples + reach)
    opening = mix(prints(starts, starts + MODULUS) ^ bucket.view(np.uint64)) + prints(starts + span - MODULUS, starts + span)
    rounds = len(starts) // BLOCK_SUFFIXES + 1
    for part in range(rounds):  # suffixes that agree have the same opening
        chosen = np.flatnonzero(opening % np.uint64(rounds) == part) if rounds > 1 else np.arange(len(starts))
        keys = []
        for c in COVER:
            distance = (c - starts[chosen]) % MODULUS
            keys.append(mix(opening[chosen] + names[starts[chosen] + distance] * np.uint64(0xD6E8FEB86659FD93) + distance.astype(np.uint64)))
        ranked = np.concatenate(keys)
        order = np.argsort(ranked)
        same = ranked[order][1:] == ranked[order][:-1]
        tied = np.unique(np.concatenate([order[1:][same], order[:-1][same]]) % max(1, len(chosen)))
        repeated[chosen[tied]] = True
    return repeated


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last places of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return [(a, b - 1) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)]


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join ranges that touch or overlap; a row's ranges are ascending."""
    for batch in batches:
        merged = []
        for ranges in batch.column("ranges").to_pylist():
            out = [ranges[0]]
            for r in ranges[1:]:
                if r["start"] <= out[-1]["end"]:
                    out[-1]["end"] = max(out[-1]["end"], r["end"])
                else:
                    out.append(r)
            merged.append(out)
        yield pa.RecordBatch.from_arrays([batch.column("row_no"), pa.array(merged, batch.schema.field("ranges").type)], ["row_no", "ranges"])


def _stretch_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``row_no``, ``text`` and ``s``, the list of wanted stretches of a row; ``wanted`` has ``row_no`` and ``s``."""
    listed = wanted.groupBy("row_no").agg(F.collect_list("s").alias("s"))
    return docs.select("row_no", "text").join(F.broadcast(listed) if wanted.count() <= BROADCAST_ROWS else listed, "row_no").select("row_no", "text", "s")


def crowded_ranges(texts: DataFrame, span: int) -> DataFrame:
    """Strings of ``span`` bytes that start in two or more places of the given stretches, as ``row_no``, ``start`` and ``end``.

    ``texts`` is as `_stretch_texts` gives it.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                data, offsets = text_bytes(rows.column("text"))
                for row, at, found in zip(rows.column("row_no").to_pylist(), offsets.tolist(), rows.column("s").to_pylist(), strict=False):
                    for i in range(0, len(found), BUCKET_STRETCHES):
                        some = found[i:i + BUCKET_STRETCHES]
                        first, n = (np.array([s[c] for s in some]) for c in ("start", "n"))
                        joined = np.concatenate([data[at + a:at + a + k + span - 1] for a, k in zip(first.tolist(), n.tolist(), strict=True)])
                        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                        places = inside + np.repeat(np.cumsum(n + span - 1) - (n + span - 1), n)
                        yield pa.RecordBatch.from_arrays([pa.array(Prints(joined)(places, places + span).view(np.int64)), pa.array(np.full(len(places), row)), pa.array(np.repeat(first, n) + inside)], ["name", "row_no", "start"])

    names = stored(texts.mapInArrow(name, "name long, row_no long, start long"), "suffix-names")
    again = stored(names.groupBy("name").agg(F.count("*").alias("times")).filter("times > 1"), "repeated-names")
    found = join_groups(names, again, "name", "times").select("row_no", "start", (F.col("start") + span).alias("end"))
    near = found.groupBy("row_no", F.floor(F.col("start") / 4096)).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges")).select("row_no", "ranges")
    return near.mapInArrow(_merge_ranges, near.schema).select("row_no", F.explode("ranges").alias("r")).select("row_no", "r.start", "r.end")


def repeated_ranges(docs: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """Byte ranges of ``docs`` (``row_no``, ``text``) covered by strings of ``span`` bytes that start twice or more.

    Returns ``row_no`` and ``ranges``, an ascending array of first byte and
    byte after the last. Rows without any are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text", (1 << POSITION_BITS) - span):
                ids = rows.column("row_no").to_numpy()
                for first, skipped, data, offsets in text_parts(rows, span):
                    bucket, content, row, start, count = stretches(data, offsets, span, gram)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (bucket, content, ids[first + row], start + skipped, count)], ["bucket", "content", "row_no", "start", "n"])

    parts = stored(docs.select("row_no", "text").mapInArrow(cut, "bucket long, content long, row_no long, start long, n long"), "text-stretches")
    each = parts.groupBy("bucket", "content").agg(F.count("*").alias("times"), F.min(F.struct("row_no", "start", "n")).alias("one"))
    shared = parts.groupBy("bucket").agg(F.count("*").alias("c"), F.min("content").alias("lo"), F.max("content").alias("hi")).filter("c > 1")
    shared = stored(shared.select("bucket", (F.col("lo") != F.col("hi")).alias("several")), "shared-buckets")
    each = stored(each.join(small(shared), "bucket"), "shared-stretches")
    twice = parts.join(small(each.filter("times > 1").select("bucket", "content")), ["bucket", "content"]).select("row_no", "start", (F.col("start") + F.col("n") - 1 + span).alias("end"))

    # Text of one stretch of each kind, to the tasks that sort the buckets.
    mixed = each.filter("several")
    crowded = stored(mixed.groupBy("bucket").count().filter(F.col("count") > BUCKET_STRETCHES).select("bucket"), "crowded-buckets")
    stretch = ["one.row_no", F.struct("bucket", "times", "one.start", "one.n").alias("s")]
    texts = _stretch_texts(docs, mixed.join(small(crowded), "bucket", "left_anti").select(*stretch))
    if not crowded.isEmpty():
        twice = twice.unionByName(crowded_ranges(_stretch_texts(docs, mixed.join(small(crowded), "bucket").select(*stretch)), span))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                data, offsets = text_bytes(rows.column("text"))
                out = [(s["bucket"], row, s["start"], s["n"], s["times"], data[at + s["start"]:at + s["start"] + s["n"] + span - 1].tobytes())
                       for row, at, found in zip(rows.column("row_no").to_pylist(), offsets.tolist(), rows.column("s").to_pylist(), strict=False) for s in found]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kind) for i, kind in enumerate([pa.int64()] * 5 + [pa.binary()])], ["bucket", "row_no", "start", "n", "times", "bytes"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve() -> pa.RecordBatch:
            lengths = np.array([len(r["bytes"]) for r in held])
            counts = np.array([r["n"] for r in held])
            data = np.frombuffer(b"".join([r["bytes"] for r in held]), np.uint8)
            base = np.cumsum(counts) - counts
            starts = np.arange(counts.sum()) + np.repeat(np.cumsum(lengths) - lengths - base, counts)
            flags = repeated_suffixes(data, starts, np.repeat(np.array([r["bucket"] for r in held], np.int64), counts), span)
            out = [(r["row_no"], r["start"] + a, r["start"] + b + span) for r, at in zip(held, base.tolist(), strict=True) if r["times"] == 1 for a, b in _runs(flags[at:at + r["n"]])]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(3)], ["row_no", "start", "end"])

        held, size = [], 0
        for batch in batches:
            for r in batch.to_pylist():
                if size >= BLOCK_BYTES and r["bucket"] != held[-1]["bucket"]:
                    yield solve()
                    held, size = [], 0
                held.append(r)
                size += len(r["bytes"])
        if held:
            yield solve()

    taken = texts.mapInArrow(take, "bucket long, row_no long, start long, n long, times long, bytes binary")
    sorted_buckets = taken.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(sort, "row_no long, start long, end long")
    found = twice.unionByName(sorted_buckets).groupBy("row_no").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))
    return found.mapInArrow(_merge_ranges, found.schema)


def remove_repeated(docs: DataFrame, span: int = SPAN, with_text: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``span`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes, null is empty, and strings don't cross documents.
    All occurrences go, also those that overlap. Returns for every row
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept_sha256`` of the remaining bytes; with ``with_text`` also those,
    as ``kept``. Equality is that of 64-bit hashes. A task sorts at most
    `BUCKET_STRETCHES` stretches of one bucket at a time, each held once.
    """
    named = numbered(docs.select("doc_id", "text")).select("row_no", F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranges = stored(repeated_ranges(named, span), "ranges-by-row")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                data, offsets = text_bytes(rows.column("text"))
                out = []
                for a, b, found in zip(offsets[:-1].tolist(), offsets[1:].tolist(), rows.column("ranges").to_pylist(), strict=True):
                    kept, last, removed, found = [], 0, 0, found or []
                    for r in found:
                        kept.append(data[a + last:a + r["start"]])
                        removed += r["end"] - r["start"]
                        last = r["end"]
                    rest = b"".join([*kept, data[a + last:b]])
                    out.append((b - a, removed, len(found), hashlib.sha256(rest).hexdigest(), rest))
                kinds = [pa.int64()] * 3 + [pa.string()] + [pa.binary()] * with_text
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array([r[i] for r in out], k) for i, k in enumerate(kinds))],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * with_text)

    size = ranges.agg(F.sum(F.size("ranges"))).first()[0] or 0
    return named.join(F.broadcast(ranges) if size <= BROADCAST_ROWS else ranges, "row_no", "left").select("doc_id", "text", "ranges").mapInArrow(remove, schema)
