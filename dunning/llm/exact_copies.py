"""Find equal texts by comparing recipes of content-defined chunks.

Every text, with A-Z in lower case, is cut where a hash of its last bytes has
a given pattern, so equal stretches are cut alike wherever they stand. From
then on only chunk identifiers move; long texts stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.llm.tables import drop_rows, join_groups, stored
from dunning.llm.text import BASE, power_tables, row_slices, text_bytes

#: Bytes that decide whether a chunk ends, and the mean and largest chunk in bytes.
WINDOW = 32
MEAN_CHUNK = 2048
LARGEST_CHUNK = 1 << 16


def chunk_ends(text: np.ndarray) -> np.ndarray:
    """Where the chunks of one text end; the last end is its length."""
    n, found = len(text), []
    step = 1 << 20
    for a in range(0, n, step):  # a stretch at a time, with the window before it
        part = text[max(0, a - WINDOW):a + step].astype(np.uint64)
        if len(part) < WINDOW:
            break
        up, down = power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * up[:len(part)], out=sums[1:])
        rolled = (sums[WINDOW:] - sums[:-WINDOW]) * down[:len(sums) - WINDOW]
        hits = np.flatnonzero((rolled * BASE) >> np.uint64(64 - (MEAN_CHUNK.bit_length() - 1)) == 0)
        found.append(hits + max(0, a - WINDOW) + WINDOW)
    marks = np.unique(np.concatenate([*found, [n]])).astype(np.int64)
    gaps = np.diff(marks, prepend=0)
    if n and gaps.max() > LARGEST_CHUNK:
        extra = [np.arange(m - g + LARGEST_CHUNK, m, LARGEST_CHUNK) for m, g in zip(marks, gaps, strict=True) if g > LARGEST_CHUNK]
        marks = np.unique(np.concatenate([marks, *extra]))
    return marks[marks > 0]


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_no``, ``text_sha256`` and ``recipe`` of every row.

    ``recipe`` lists the chunks of the text in order, each with a 64-bit
    ``fingerprint`` and a SHA-256 ``digest``; an empty or null text has none.
    ``row_no`` tells repeated rows apart.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                data, offsets = text_bytes(rows.column("text"), lower=True)
                hashes, prints, digests, lengths = [], [], [], []
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    whole = data[a:b]
                    hashes.append(hashlib.sha256(whole).hexdigest())
                    ends = chunk_ends(whole).tolist()
                    lengths.append(len(ends))
                    for start, end in zip([0, *ends], ends, strict=False):
                        digest = hashlib.sha256(whole[start:end]).digest()
                        digests.append(digest)
                        prints.append(int.from_bytes(digest[:8], "little", signed=True))
                recipe = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()),
                                                  pa.StructArray.from_arrays([pa.array(prints, pa.int64()), pa.array(digests, pa.binary())], ["fingerprint", "digest"]))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("row_no"), pa.array(hashes, pa.string()), recipe],
                                                 ["doc_id", "row_no", "text_sha256", "recipe"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "row_no", "text")
    return rows.mapInArrow(cut, "doc_id long, row_no long, text_sha256 string, recipe array<struct<fingerprint: long, digest: binary>>")


def copy_groups(docs: DataFrame) -> DataFrame:
    """Which rows of ``docs`` have equal texts, and which row of each group stays.

    Chunks are deduplicated first: a fingerprint is a chunk's identifier once
    all chunks that bear it have the same SHA-256. Should two contents ever
    share a fingerprint, the digests serve as identifiers instead. Texts are
    equal if their ordered lists of identifiers are.

    Returns for every row ``doc_id``, ``keep_id`` (the largest ``doc_id`` of
    the group, whose row stays), ``group_size``, ``kept``, and ``text_sha256``
    (of the text with A-Z in lower case). Null texts count as
    empty, and all empty texts are one group. Of rows that repeat the largest
    ``doc_id``, the last one stays. A null ``doc_id`` is below all others.
    Groups are counted before rows are shuffled, so a group of any size is a
    few rows for each task.
    """
    return numbered_copy_groups(docs.select("doc_id", F.monotonically_increasing_id().alias("row_no"), "text")).drop("row_no")


def numbered_copy_groups(rows: DataFrame) -> DataFrame:
    """`copy_groups` of rows that have a ``row_no``, which the result keeps."""
    recipes = stored(chunk_recipes(rows), "chunk-recipes")
    chunks = recipes.select(F.explode("recipe").alias("c")).groupBy("c.fingerprint").agg(F.min("c.digest").alias("low"), F.max("c.digest").alias("high"))
    identifier = "fingerprint" if chunks.filter("low <> high").isEmpty() else "digest"
    listed = recipes.select("doc_id", "row_no", "text_sha256", F.col(f"recipe.{identifier}").alias("ids"))
    groups = stored(listed.groupBy("ids").agg(F.max(F.struct("doc_id", "row_no")).alias("stays"), F.count("*").alias("group_size")), "text-groups")
    return join_groups(listed, groups, "ids", "group_size").select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("stays.row_no") == F.col("row_no")).alias("kept"), "text_sha256", "row_no")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in `copy_groups`."""
    return drop_rows(docs, lambda rows: numbered_copy_groups(rows).filter(~F.col("kept")))
