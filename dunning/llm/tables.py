"""Intermediate tables in the cluster's shared folder, and size-checked broadcasts."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunning.session import checkpoint_root

#: A side of a join is broadcast up to this many rows of ids and small numbers.
BROADCAST_ROWS = 2_000_000
#: More rows than any file has.
FILE_ROWS = 1 << 40


def new_folder(df: DataFrame, name: str) -> str:
    """A path for a fresh table in the folder that all executors share."""
    return f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps read the files instead of computing the rows again, also
    after executors are lost. The folder is left for the owner of the
    checkpoint folder to clear.
    """
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with ``row_no``, a number for every row that is the same each time the rows are read.

    It is made of the row's file and its place in that file, so it doesn't
    depend on how Spark cuts files into tasks, which changes with the number
    of cores. Rows that don't come straight from Parquet files are stored
    first.
    """
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    steps = set(re.findall(r"^[\s:|+-]*([A-Z]\w*)", plan, re.M))
    kept = df if steps <= {"Relation", "Project", "Filter"} and re.search(r"^[\s:|+-]*Relation .* parquet$", plan, re.M) else stored(df, "numbered-rows")
    place = kept.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    files = place.select("_file").distinct().withColumn("_file_no", F.row_number().over(Window.orderBy("_file")))  # one short row per file
    with_file = place.join(F.broadcast(stored(files, "file-numbers")), "_file")
    return with_file.select(*[kept[c] for c in kept.columns], (F.col("_file_no").cast("long") * FILE_ROWS + F.col("_place")).alias("row_no"))


def drop_rows(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose ``row_no`` is in ``dropped(rows)``; ``rows`` has ``row_no``, ``doc_id`` and ``text``.

    ``docs`` may have any other columns, also ones of these names.
    """
    rows = numbered(docs.select(F.struct("*").alias("row")))
    gone = stored(dropped(rows.select("row_no", F.col("row.doc_id").cast("long").alias("doc_id"), "row.text")).select("row_no"), "dropped-rows")
    return rows.join(small(gone), "row_no", "left_anti").select("row.*")


def small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most`` rows, else as it is.

    ``df`` must be cheap to count (a stored table) and hold short columns.
    """
    return F.broadcast(df) if df.count() <= most else df


def join_groups(rows: DataFrame, groups: DataFrame, on: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with one row for each group of them, however large single groups are.

    ``size`` counts the rows of a group. Groups with over a thousandth of all
    rows, so fewer than a thousand, are broadcast; only the rows of others are
    shuffled. Both tables must be stored ones, since each is read twice.
    """
    large = groups.filter(F.col(size) * 1000 > groups.agg(F.sum(size)).first()[0]) if not groups.isEmpty() else groups
    rest = rows.join(F.broadcast(large.select(on)), on, "left_anti").join(groups.join(F.broadcast(large.select(on)), on, "left_anti"), on)
    return rows.join(F.broadcast(large), on).unionByName(rest)
