"""Reading watched files' current bytes straight from storage."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 20


def read_file_contents(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Current bytes of the files under ``path`` with the columns of the
    ``file_contents`` table: path, modification_time, length, content.

    Spark's binary-file source skips empty files and names starting with '_'
    or '.', so existence should come from a directory listing (as the audit
    does); :func:`with_empty_files` adds the empty ones back. Each file is
    one row, read whole (up to 2 GiB); :func:`fingerprints_from_storage`
    hashes larger ones."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    return df.select(F.regexp_replace("path", "^file:", "").alias("path"), F.col("modificationTime").alias(
        "modification_time"), "length", "content")


def fingerprints(contents: DataFrame) -> DataFrame:
    """Lower-case hex SHA-256 of each file's bytes (empty files included)."""
    return contents.select("path", F.sha2("content", 256).alias("hash"), F.octet_length("content").alias("length"))


def file_digest(path: str) -> tuple[str | None, int | None]:
    """Lower-case hex SHA-256 and size of one file, read a piece at a time.

    Both are null where no readable file is, or ``path`` names no place. Other
    failures are raised, so that Spark tries the task again."""
    try:
        system, name = fs.FileSystem.from_uri(path)
    except pa.ArrowInvalid:
        return None, None
    if system.get_file_info(name).type != fs.FileType.File:
        return None, None
    found, size = hashlib.sha256(), 0
    try:
        with system.open_input_stream(name) as stream:
            while piece := stream.read(PIECE_BYTES):
                found.update(piece)
                size += len(piece)
    except PermissionError:
        return None, None
    return found.hexdigest(), size


def fingerprints_from_storage(files: DataFrame, tasks: int | None = None) -> DataFrame:
    """``path``, ``hash`` and ``length`` of the distinct files that ``files`` names in ``path``.

    Executors read the bytes straight from storage (an absolute path or a URI
    that Arrow knows), in constant memory whatever a file's size. A row without
    a path is left out. Paths are short rows, which Spark would gather in few
    tasks, so they are dealt to ``tasks`` tasks: by default four for each core."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                value, size = file_digest(path)
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([value], pa.string()), pa.array([size], pa.int64())], ["path", "hash", "length"])

    paths = files.select("path").filter("path is not null").distinct()
    dealt = paths.repartition(tasks or 4 * files.sparkSession.sparkContext.defaultParallelism, "path")
    return dealt.mapInArrow(digest, "path string, hash string, length long")


def with_empty_files(contents: DataFrame, listing: DataFrame) -> DataFrame:
    """Add the zero-byte files of a directory listing (columns of the
    ``file_listing`` table), which the binary-file source leaves out, with
    empty content so they fingerprint as the digest of no bytes."""
    empty = listing.filter(~F.col("is_dir") & F.col("readable") & (F.col("size_bytes") == 0)).select(
        "path", F.col("modified_at").alias("modification_time"), F.lit(0).cast("long").alias("length"),
        F.lit(b"").cast("binary").alias("content"))
    return contents.unionByName(empty.join(contents.select("path"), "path", "left_anti"))
