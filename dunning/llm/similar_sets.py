"""Documents whose sets of word shingles are similar, joined exactly.

Two sets with Jaccard similarity of at least t must share one of their first
(1 - t) n + 1 shingles in any common order, so only those are indexed; an
order that puts frequent shingles last keeps the lists short.

Relations between sets save most comparisons. Every list of the index is
first compared with one leading set. Lists whose sets are then all connected
are skipped. The others are cut into blocks by size and position, and blocks
that can't reach the needed overlap are skipped whole. What remains is decided
from the answers of the leading set where the distances to it suffice, and
compared only otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.llm.tables import drop_rows, numbered, small, stored
from dunning.llm.text import mix, row_slices, shingle_sets, text_bytes, word_hashes
from dunning.operators.graph import linked_components

WIDTH = 5
PERCENT = 75
#: Frequent shingles whose counts order the index. The order affects speed, never the result.
ORDERED_SHINGLES = 1_000_000
#: Index entries that one task is planned to sort, and entries in a block of a list.
BUCKET_ENTRIES = 750_000
BLOCK_ENTRIES = 256
#: Members of one leading set that a task compares with it.
STAR_MEMBERS = 2000


def _sets(rows: pa.RecordBatch, width: int) -> list[np.ndarray]:
    return list(shingle_sets(*word_hashes(*text_bytes(rows.column("text"), lower=True)), width))


def set_key(values: np.ndarray) -> int | None:
    """One number for equal sets; null for an empty one."""
    if not len(values):
        return None
    return int((mix(values ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(values))).astype(np.int64))


def document_sets(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``row_no``, ``doc_id``, ``n`` (distinct shingles) and ``set_id`` of every row of ``docs``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                found = _sets(rows, width)
                yield pa.RecordBatch.from_arrays([rows.column("row_no"), rows.column("doc_id"), pa.array([len(v) for v in found], pa.int64()),
                                                  pa.array([set_key(v) for v in found], pa.int64())], ["row_no", "doc_id", "n", "set_id"])

    return docs.select("row_no", "doc_id", "text").mapInArrow(measure, "row_no long, doc_id long, n long, set_id long")


def frequent_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of all documents, ascending by hash, and their counts.

    Tasks report shingles that recur among their own documents, so counts are
    slightly low; they only order the index.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= 2
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often], pa.int64())], ["shingle", "n"])

        held, size = [], 0
        for batch in batches:
            for rows in row_slices(batch, "text"):
                found = _sets(rows, width)
                held += found
                size += sum(map(len, found))
                if size > 2_000_000:
                    yield report()
                    held, size = [], 0
        if held:
            yield report()

    total = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).filter("n >= 4")
    top = total.orderBy(F.desc("n"), "shingle").limit(ORDERED_SHINGLES).toPandas()
    values, counts = top["shingle"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.argsort(values)
    return values[order], counts[order]


def prefix_length(n: int, percent: int = PERCENT) -> int:
    """How many of a set's first shingles must be indexed."""
    return n - -(-n * percent // 100) + 1


def index_lists(docs: DataFrame, entries: int, width: int, percent: int) -> DataFrame:
    """The index: ``token``, ``set_id``, ``n`` and ``pos`` of shingles that open two or more sets.

    Entries travel packed, in buckets of tokens that a task sorts one at a time.
    """
    values, counts = frequent_shingles(docs, width)
    shared = docs.sparkSession.sparkContext.broadcast((values, counts))  # at most ORDERED_SHINGLES
    bits = max(4, (entries // BUCKET_ENTRIES).bit_length())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, times = shared.value
        for batch in batches:
            for rows in row_slices(batch, "text"):
                opening, ids, sizes = [], [], []
                seen: set[int] = set()
                for found in _sets(rows, width):
                    key = set_key(found)
                    if key is None or key in seen:
                        continue
                    seen.add(key)
                    ids.append(key)
                    sizes.append(len(found))
                    if len(often):
                        at = np.minimum(np.searchsorted(often, found), len(often) - 1)
                        weight = np.where(often[at] == found, times[at], 0)
                        if weight.any():
                            found = found[np.argsort(weight, kind="stable")]
                    opening.append(found[:prefix_length(sizes[-1], percent)])
                if not ids:
                    continue
                lengths = np.array([len(x) for x in opening])
                tokens = np.concatenate(opening)
                owner = np.repeat(np.arange(len(ids)), lengths)
                place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                bucket = (tokens >> np.uint64(64 - bits)).astype(np.int64)
                key, size = np.array(ids, np.int64), np.array(sizes, np.uint32)
                order = np.argsort(bucket, kind="stable")
                present, firsts = np.unique(bucket[order], return_index=True)
                out: list[list] = [[] for _ in range(6)]
                for b, part in zip(present.tolist(), np.split(order, firsts[1:]), strict=True):
                    used, local = np.unique(owner[part], return_inverse=True)
                    short = ((tokens[part] << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
                    for column, value in zip(out, (b, short, local.astype(np.uint32), place[part].astype(np.uint32), key[used], size[used]), strict=True):
                        column.append(value if isinstance(value, int) else value.tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.int32()), *(pa.array(c, pa.binary()) for c in out[1:])], ["bucket", "token", "owner", "pos", "ids", "sizes"])

    def lists_of(bucket: int, held: list[dict]) -> pa.RecordBatch:
        token = np.concatenate([np.frombuffer(r["token"], np.uint32) for r in held])
        owner = [np.frombuffer(r["owner"], np.uint32) for r in held]
        ids = np.concatenate([np.frombuffer(r["ids"], np.int64)[o] for r, o in zip(held, owner, strict=True)])
        sizes = np.concatenate([np.frombuffer(r["sizes"], np.uint32)[o] for r, o in zip(held, owner, strict=True)])
        pos = np.concatenate([np.frombuffer(r["pos"], np.uint32) for r in held])
        order = np.argsort(token, kind="stable")
        order = order[_repeated(token[order])]
        order = order[np.lexsort((ids[order], token[order]))]
        fresh = np.ones(len(order), bool)  # equal sets of several slices count once
        fresh[1:] = (token[order][1:] != token[order][:-1]) | (ids[order][1:] != ids[order][:-1])
        order = order[fresh]
        order = order[_repeated(token[order])]
        return pa.RecordBatch.from_arrays([pa.array((np.int64(bucket) << 32) | token[order].astype(np.int64)), pa.array(ids[order]), pa.array(sizes[order].astype(np.int32)), pa.array(pos[order].astype(np.int32))],
                                          ["token", "set_id", "n", "pos"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            for r in batch.to_pylist():
                if held and r["bucket"] != current:
                    yield lists_of(current, held)
                    held = []
                current = r["bucket"]
                held.append(r)
        if held:
            yield lists_of(current, held)

    packed = docs.select("text").mapInArrow(pack, "bucket int, token binary, owner binary, pos binary, ids binary, sizes binary")
    return stored(packed.repartition(1 << bits, "bucket").sortWithinPartitions("bucket").mapInArrow(sort, "token long, set_id long, n int, pos int"), "shingle-index")


def _repeated(ordered: np.ndarray) -> np.ndarray:
    """Which of some ordered values have an equal neighbour."""
    same = np.zeros(len(ordered) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    return same[1:] | same[:-1]


def compare(docs: DataFrame, members: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Distinct ``pairs`` (``a``, ``b``: ids of sets) with the sizes ``na`` and ``nb``, and ``common`` of the whole sets.

    All pairs are first compared by 16 bits of each shingle. What sets have in
    common there is at least what they have in common in full, so it rules
    out most pairs below ``percent`` at a quarter of the bytes; those keep it as
    their ``common``, and aren't ``exact``. The others are compared in full.
    """
    bounds = overlaps(docs, members, pairs, width, np.dtype("<u2"))
    near = F.expr(f"100 * common >= {percent} * (na + nb - common)")
    exact = overlaps(docs, members, bounds.filter(near).select("a", "b"), width, np.dtype("<u8"))
    return exact.withColumn("exact", F.lit(True)).unionByName(bounds.filter(~near).withColumn("exact", F.lit(False)))


def shared(one: np.ndarray, two: np.ndarray) -> int:
    """How many values two ascending arrays have in common, repeats matched one to one."""
    both = np.concatenate([one, two])
    owner = np.repeat(np.array([0, 1], np.int8), [len(one), len(two)])
    order = np.argsort(both, kind="stable")
    edges = np.flatnonzero(np.diff(both[order], prepend=~both[order[:1]]))
    of_two = np.add.reduceat(owner[order], edges, dtype=np.int64)
    return int(np.minimum(of_two, np.diff(np.append(edges, len(both))) - of_two).sum())


def overlaps(docs: DataFrame, members: DataFrame, pairs: DataFrame, width: int, kind: np.dtype) -> DataFrame:
    """``pairs`` with ``na``, ``nb`` and ``common``, counted over the low bits of shingles that ``kind`` holds.

    The pairs of one ``a`` are a star. Its set travels once for the whole
    star, and those of its members once each. Large stars are cut into parts
    for several tasks.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                stars, sizes = rows.column("stars").flatten(), pc.list_value_length(rows.column("stars")).to_numpy()
                shingles = pa.array([np.sort(v.astype(kind)).tobytes() for v in _sets(rows, width)], pa.binary())
                owner = pa.array(np.repeat(np.arange(len(rows)), sizes))
                for at in range(0, len(owner), 1000):  # a set may be in many stars
                    some, of = stars.slice(at, 1000), owner.slice(at, 1000)
                    yield pa.RecordBatch.from_arrays([*some.flatten(), rows.column("set_id").take(of), shingles.take(of)], ["a", "part", "member", "set_id", "shingles"])

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead = np.zeros(0, kind)
        for batch in batches:
            out = []
            for a, member, b, data in zip(*(batch.column(c) for c in ("a", "member", "set_id", "shingles")), strict=True):
                found = np.frombuffer(data.as_buffer(), kind)
                if member.as_py():
                    out.append((a.as_py(), b.as_py(), len(lead), len(found), shared(lead, found)))
                else:  # opens its star
                    lead = found.copy()
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(5)], ["a", "b", "na", "nb", "common"])

    large = stored(pairs.groupBy("a").agg(F.ceil(F.count("*") / STAR_MEMBERS).cast("int").alias("parts")).filter("parts > 1"), "large-stars")
    placed = pairs.join(small(large), "a", "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("b"), F.col("parts")).cast("int"), F.lit(0)))
    star = F.struct("a", "part", F.col("member").alias("member"))
    sent = placed.select("a", "part", F.lit(True).alias("member"), F.col("b").alias("set_id")).unionByName(
        placed.select("a", "part").distinct().select("a", "part", F.lit(False).alias("member"), F.col("a").alias("set_id")))
    wanted = sent.groupBy("set_id").agg(F.collect_list(star).alias("stars"))
    first_rows = members.filter("set_id is not null").groupBy("set_id").agg(F.min("row_no").alias("row_no"))
    addressed = stored(first_rows.join(wanted, "set_id").select("row_no", "set_id", "stars"), "compared-sets")
    sets = docs.select("row_no", "text").join(small(addressed), "row_no").select("set_id", "stars", "text").mapInArrow(send, "a long, part int, member boolean, set_id long, shingles binary")
    return stored(sets.repartition("a", "part").sortWithinPartitions("a", "part", "member").mapInArrow(overlap, "a long, b long, na long, nb long, common long"), "compared-pairs")


def similar_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The connected group of every row of ``docs`` under similarity of at least ``percent`` per cent.

    A row's set holds the distinct shingles of ``width`` words of its whole
    text, A-Z in lower case; a shorter text is one shingle, and a text without
    words has none and is linked with nothing, nor is a null. Rows are linked
    when ``100 * common >= percent * union``.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, the least ``doc_id``
    of the group, and ``group_key``, which alone tells groups apart where ids
    are null or repeated; it is null for a row without words. Repeated rows are
    in one group. The result is exact up to collisions of 64-bit hashes: no
    list, block or group is capped.
    """
    rows = numbered(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return numbered_groups(rows, width, percent).drop("row_no")


def numbered_groups(named: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """`similar_groups` of rows that have a ``row_no``, which the result keeps."""
    members = stored(document_sets(named, width), "document-sets")
    total = members.agg(F.sum("n")).first()[0] or 0
    lists = index_lists(named, total * (100 - percent) // 100, width, percent)
    linked = F.expr(f"exact and 100 * common >= {percent} * (na + nb - common)")
    ratio = percent / 100
    need = ratio / (1 + ratio)  # of both sizes together must be common

    # Each list against its leading set: the one with the fewest shingles of its own before the shared one.
    leaders = lists.groupBy("token").agg(F.min(F.struct((F.col("pos") / F.col("n")).alias("r"), "set_id", "n", "pos")).alias("lead"))
    stars = lists.join(leaders, "token").filter((F.col("set_id") != F.col("lead.set_id")) & (F.least("n", "lead.n") >= ratio * F.greatest("n", "lead.n"))
                                               & (F.least(F.col("n") - F.col("pos"), F.col("lead.n") - F.col("lead.pos")) >= need * (F.col("n") + F.col("lead.n")) - 1e-6))
    stars = stored(stars.select(F.col("lead.set_id").alias("a"), F.col("set_id").alias("b")).distinct(), "leading-pairs")
    answers = compare(named, members, stars, width, percent)
    links = answers.filter(linked).select("a", "b")
    groups = stored(linked_components(links), "leading-groups")

    # Lists that still hold several groups.
    distance = 1 - F.col("common") / (F.col("na") + F.col("nb") - F.col("common"))
    near = answers.select(F.explode(F.array(F.struct(F.col("a").alias("s"), F.col("b").alias("lead")), F.struct(F.col("b").alias("s"), F.col("a").alias("lead")))).alias("e"), distance.alias("d"), F.when(F.col("exact"), distance).otherwise(1.0).alias("most"))
    near = stored(near.groupBy("e.s").agg(F.min(F.struct("most", "d", "e.lead")).alias("near")).select("s", "near.lead", "near.d", "near.most"), "leading-answers")
    placed = lists.join(small(groups).withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    open_lists = placed.groupBy("token").agg(F.min("root").alias("lo"), F.max("root").alias("hi"), F.count("*").alias("size")).filter("lo <> hi").select("token", "size")
    entries = placed.join(open_lists, "token").join(small(near).withColumnRenamed("s", "set_id"), "set_id", "left")
    block = [F.floor(F.log2("n") * 4).alias("n_block"), F.floor(8 * F.col("pos") / F.col("n") / (1 - ratio)).alias("p_block"),
             F.pmod(F.col("set_id"), F.floor(F.col("size") / BLOCK_ENTRIES) + 1).alias("part")]
    blocks = stored(entries.groupBy("token", *block).agg(
        F.min("n").alias("n_lo"), F.max("n").alias("n_hi"), F.max(F.col("n") - F.col("pos")).alias("rest"), F.min("root").alias("r_lo"), F.max("root").alias("r_hi"),
        F.collect_list(F.struct("set_id", "n", "pos", "root", "lead", "d", "most")).alias("e")), "index-blocks")
    number = ["n_block", "p_block", "part"]
    left, right = (blocks.select("token", F.struct(*number).alias(f"{x}_k"), *[F.col(c).alias(f"{x}_{c}") for c in ("n_lo", "n_hi", "rest", "r_lo", "r_hi")]) for x in "xy")
    pairs = left.join(right, "token").filter(
        (F.col("x_k") <= F.col("y_k")) & (F.col("x_n_hi") >= ratio * F.col("y_n_lo")) & (F.col("y_n_hi") >= ratio * F.col("x_n_lo"))
        & (F.least("x_rest", "y_rest") >= need * (F.col("x_n_lo") + F.col("y_n_lo")) - 1e-6)
        & ~((F.col("x_r_lo") == F.col("y_r_hi")) & (F.col("x_r_hi") == F.col("y_r_lo"))))
    for x in "xy":  # only now the entries of the blocks, by keys that no block shares
        pairs = pairs.join(blocks.select("token", F.struct(*number).alias(f"{x}_k"), F.col("e").alias(f"{x}_e")), ["token", f"{x}_k"])
    pairs = pairs.select(F.explode("x_e").alias("x"), "y_e").select("x", F.explode("y_e").alias("y")).filter(
        (F.col("x.root") != F.col("y.root")) & (F.least("x.n", "y.n") >= ratio * F.greatest("x.n", "y.n"))
        & (F.least(F.col("x.n") - F.col("x.pos"), F.col("y.n") - F.col("y.pos")) >= need * (F.col("x.n") + F.col("y.n")) - 1e-6)
        & ~F.coalesce((F.col("x.lead") == F.col("y.lead")) & (F.greatest(F.col("x.d") - F.col("y.most"), F.col("y.d") - F.col("x.most")) > 1 - ratio + 1e-9), F.lit(False)))
    pairs = stored(pairs.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct().join(
        answers.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"), "open-pairs")
    if not pairs.isEmpty():
        more = compare(named, members, pairs, width, percent).filter(linked).select("a", "b")
        groups = stored(linked_components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more)), "groups")

    rooted = members.join(small(groups).withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = rooted.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("first"))
    return rooted.join(least, "root", "left").select("row_no", "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("first")).alias("component_id"),
                                                    F.col("root").alias("group_key"))


def drop_similar(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of `similar_groups`: the first with the least ``doc_id``.

    Rows without words are in no group and stay.
    """

    def others(rows: DataFrame) -> DataFrame:
        found = stored(numbered_groups(rows, width, percent).filter("n_shingles > 0"), "similar-groups")
        stays = found.groupBy("group_key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_no")).alias("s")).select("s.row_no")
        return found.join(stays, "row_no", "left_anti")

    return drop_rows(docs, others)
