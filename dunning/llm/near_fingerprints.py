"""Groups of documents whose SimHash fingerprints differ in few bits.

A 64-bit fingerprint has eight bytes. Two that differ in at most four bits
share at least four bytes at the same positions. The index therefore lists
fingerprints under every choice of four positional bytes: all pairs in a list
have reached that count, and only they are verified. Lists of single
positional bytes would each hold a 256th of the corpus.

A list is searched for what it connects, not for all its pairs: whatever is
joined to a group is compared only with what is still outside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.llm.tables import join_groups, small, stored
from dunning.llm.text import row_slices
from dunning.operators.graph import linked_components

WIDTH = 4
HASH_SEED = 42
BITS_APART = 4
#: Choices of positional bytes that name lists: as many as two linked fingerprints must share.
LISTED = list(combinations(range(8), 8 - BITS_APART))
#: Fingerprints that one task is planned to search together, and the share of them that finds longer lists.
LIST_BLOCK = 50_000
LIST_SAMPLE = 64
_STRETCH = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: bytes, width: int = WIDTH, seed: int = HASH_SEED) -> Iterator[np.ndarray]:
    """XXH64 of all shingles of ``width`` words, repeats included, a stretch of the text at a time.

    Words are parted by space and the controls tab to carriage return, A-Z
    count as a-z, and single spaces join a shingle. Fewer words are one
    shingle; no words are none.
    """
    held, at, found = [], 0, False
    while at < len(text):
        gap = _SPACE.search(text, at + _STRETCH)
        end = gap.start() if gap else len(text)
        words = held + text[at:end].lower().split()
        at = end
        if len(words) >= width:
            found = True
            joined = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))
            yield np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(seed)), np.uint64, len(words) - width + 1)
            words = words[len(words) - width + 1:]
        held = words
    if held and not found:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(held), seed)], np.uint64)


def fingerprint(text: bytes, width: int = WIDTH, seed: int = HASH_SEED) -> np.uint64:
    """The bits that are set in over half of a text's hashed shingles."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, width, seed):
        for k in range(0, len(hashes), 1 << 16):
            part = hashes[k:k + (1 << 16)].astype("<u8", copy=False)
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
        total += len(hashes)
    return np.packbits(2 * ones > total, bitorder="little").view("<u8")[0]


def document_fingerprints(docs: DataFrame, width: int = WIDTH, seed: int = HASH_SEED) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed number, of every row; zero without words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                found = np.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", width, seed) for t in rows.column("text").cast(pa.large_binary())], np.uint64)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "print"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(measure, "doc_id long, print long")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lists of every fingerprint, each named by a choice of positions and the bytes there."""
    for batch in batches:
        for at in range(0, len(batch), 1 << 14):
            prints = batch.column("print").slice(at, 1 << 14).to_numpy()
            each = prints.astype("<i8").view(np.uint8).reshape(-1, 8)
            names = [np.ascontiguousarray(each[:, places]).view("<u4")[:, 0].astype(np.int64) | (k << 32) for k, places in enumerate(LISTED)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(names)), pa.array(np.tile(prints, len(LISTED)))], ["list", "print"])


def connections(prints: np.ndarray, apart: int = BITS_APART) -> list[np.ndarray]:
    """Pairs that connect whatever links of at most ``apart`` bits connect: one pair for each fingerprint beyond a group's first."""
    outside, out = prints, []
    while len(outside) > 1:
        first, frontier, outside = outside[0], outside[:1], outside[1:]
        while len(frontier) and len(outside):
            step, joined = max(1, 4_000_000 // len(outside)), []
            for k in range(0, len(frontier), step):
                near = (np.bitwise_count(frontier[k:k + step, None] ^ outside[None]) <= apart).any(axis=0)
                joined.append(outside[near])
                outside = outside[~near]
            frontier = np.concatenate(joined)
            out.append(np.stack([np.full(len(frontier), first), frontier]))
    return out


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connections within each list; the rows of a list follow each other."""

    def solve(names: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.append(True, (names[1:] != names[:-1]).any(axis=1)))
        sizes = np.diff(np.append(edges, len(names)))
        twos = edges[sizes == 2]
        near = twos[np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= BITS_APART]
        found = [np.stack([prints[near], prints[near + 1]])]
        for at, n in zip(edges[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            found += connections(prints[at:at + n])
        pairs = np.unique(np.concatenate(found, axis=1), axis=1).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    names, prints = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        if not len(batch):
            continue
        part = np.stack([batch.column("list").to_numpy(), batch.column("block").to_numpy()], axis=1), batch.column("print").to_numpy().view(np.uint64)
        waiting.append(part)
        if (part[0][0] == part[0][-1]).all() and (waiting[0][0][-1] == part[0][-1]).all():
            continue  # one list goes on
        names, prints = (np.concatenate([w[i] for w in waiting]) for i in (0, 1))
        last = len(names) - int(np.argmax((names[::-1] != names[-1]).any(axis=1)))
        yield solve(names[:last], prints[:last])
        waiting = [(names[last:], prints[last:])]
    if waiting:
        yield solve(*(np.concatenate([w[i] for w in waiting]) for i in (0, 1)))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct fingerprints ``print`` linked by few differing bits.

    Lists longer than LIST_BLOCK are cut into blocks, and every two blocks meet
    in a task of their own. Which lists are long is told by a fixed share of
    the fingerprints; that choice moves work, never results.
    """
    lists = "list long, print long"
    sampled = prints.filter(F.pmod(F.xxhash64("print"), F.lit(LIST_SAMPLE)) == 0).mapInArrow(_listed, lists)
    long_lists = sampled.groupBy("list").agg((F.floor(F.count("*") * LIST_SAMPLE / LIST_BLOCK) + 1).cast("int").alias("blocks")).filter("blocks > 1")
    entries = prints.mapInArrow(_listed, lists).join(small(stored(long_lists, "long-lists")), "list", "left")
    own = F.pmod(F.xxhash64("print", F.lit(1)), F.col("blocks")).cast("long")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.least(own, k.cast("long")) * (1 << 31) + F.greatest(own, k.cast("long")))
    placed = entries.select("list", "print", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)).alias("block"))
    return placed.repartition("list", "block").sortWithinPartitions("list", "block").mapInArrow(_search, "a long, b long")


def fingerprint_groups(docs: DataFrame, width: int = WIDTH, seed: int = HASH_SEED) -> DataFrame:
    """The connected group of every row under fingerprints that differ in at most BITS_APART bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the least ``doc_id`` of the group, or null if no row of
    it has one. Texts without words, null ones included, have fingerprint
    zero, which is linked like any other. Rows with equal fingerprints, and so
    repeated rows, are always in one group. Other columns are not read. Exact
    for all sizes of groups.
    """
    rows = stored(document_fingerprints(docs, width, seed), "fingerprints")
    distinct = stored(rows.groupBy("print").agg(F.min("doc_id").alias("least"), F.count("*").alias("size")), "distinct-fingerprints")
    roots = linked_components(fingerprint_links(distinct.select("print")))
    rooted = stored(distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print")), "rooted-fingerprints")
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = stored(rooted.join(named, "root").select("print", "component_id", "size"), "fingerprint-groups")
    return join_groups(rows, groups, "print", "size").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
