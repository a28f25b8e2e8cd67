"""Row numbers and dropped rows when Spark cuts files differently from one reading to the next, and with clashing column names."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dunning.llm import exact_copies, languages, licenses, quality_rules, repeated_passages, similar_sets, tables


@pytest.fixture()
def recut(spark, monkeypatch):
    """Every stored table changes how many tasks the next reading gets."""
    plain, sizes, before = tables.stored, [1, 7, 3, 12, 2], spark.conf.get("spark.sql.files.minPartitionNum", None)
    calls = []

    def stored(df, name):
        out = plain(df, name)
        calls.append(name)
        spark.conf.set("spark.sql.files.minPartitionNum", sizes[len(calls) % len(sizes)])
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        return out

    for module in (tables, exact_copies, similar_sets, repeated_passages, licenses):
        monkeypatch.setattr(module, "stored", stored)
    yield calls
    spark.conf.unset("spark.sql.files.openCostInBytes")
    spark.conf.unset("spark.sql.files.minPartitionNum") if before is None else spark.conf.set("spark.sql.files.minPartitionNum", before)


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """A made-up table in two files of many row groups; a third of its texts has a near copy and a third an equal one."""
    path = str(tmp_path_factory.mktemp("docs") / "a b%20c.parquet")
    text = lambda i: F.concat_ws(" ", *[F.concat(F.lit("w"), F.crc32(F.concat(i.cast("string"), F.lit(f"-{k}")))) for k in range(60)])
    docs = spark.range(900).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 1, F.concat(text(F.col("id") - 1), F.lit(" end"))).when(F.col("id") % 3 == 2, text(F.col("id") - 2)).otherwise(text(F.col("id"))).alias("text"),
                                   F.lit("mine").alias("row_no"), F.lit(1).alias("row"))
    docs.repartition(2).write.option("parquet.block.size", 20_000).parquet(path)
    return path


def test_numbers_stay(spark, table, recut):
    rows = tables.numbered(spark.read.parquet(table).select("doc_id"))
    first = {tuple(r) for r in rows.collect()}
    spark.conf.set("spark.sql.files.minPartitionNum", 9)
    assert {tuple(r) for r in rows.collect()} == first and len({n for _, n in first}) == 900


def test_copies_are_dropped_whatever_the_tasks(spark, table, recut):
    docs = spark.read.parquet(table)
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and Counter(r["doc_id"] % 3 for r in kept.collect()) == {1: 300, 2: 300}
    near = similar_sets.drop_similar(docs)
    assert near.columns == docs.columns and {r["doc_id"] for r in near.collect()} == set(range(0, 900, 3))
    left = repeated_passages.remove_repeated(docs).collect()
    assert all(r["n_removed"] > 0 for r in left) and len(recut) > 10


def test_own_columns_keep_their_values(spark):
    files = spark.createDataFrame([("a/LICENSE", "SPDX-License-Identifier: MIT", "f", 1, 2), ("a/b.py", "x", "g", 3, 4)], "path string, text string, folder string, row_no int, file_no int")
    out = licenses.file_licenses(files)
    assert out.columns == [*files.columns, "license", "similarity", "license_path"]
    assert {(r["path"], r["folder"], r["row_no"], r["file_no"]) for r in out.collect()} == {("a/LICENSE", "f", 1, 2), ("a/b.py", "g", 3, 4)}
    docs = spark.createDataFrame([(1, "some words", 5, 6)], "doc_id long, text string, bad int, held int")
    judged = quality_rules.judge(docs, spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int"))
    assert [(r["bad"], r["held"]) for r in judged.collect()] == [(5, 6)]


def test_signs_are_no_letters():
    assert languages.LETTERS.findall("½ ² ① Ⅷ x² ½y é_ж 字5") == ["x", "y", "é", "ж", "字"]
