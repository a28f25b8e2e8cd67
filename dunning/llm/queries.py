"""The operators of this package applied to a folder of tables.

Every function takes a session and the folder, and returns one row per
document (or page) with short columns, digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm import byte_bpe, exact_copies, fill_in_middle, languages, mixing, near_fingerprints, phrases, quality_rules, repeated_passages, similar_sets, token_files, warc


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality limits and the learned rules keep, with the counts they rest on."""
    judged = quality_rules.judge(read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of 150% of the corpus takes of each document, with sources weighted 5, 2, 1."""
    sizes, rates = mixing.planned_rates(read(spark, tables_dir, "documents"))
    return mixing.with_copies(sizes, rates).select("doc_id", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target"), (F.col("copies") * F.col("size")).alias("taken"), "source")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = languages.train(docs.filter(~held_out))
    return languages.identify(docs, model).select("doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, and list the records as read back from the archives."""
    return warc.archived(read(spark, tables_dir, "pages"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document under a similarity of 0.75 of their five-word shingles."""
    return similar_sets.similar_groups(read(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur anywhere else."""
    return repeated_passages.remove_repeated(read(spark, tables_dir, "documents"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to packed files, and list the documents as read back from those."""
    return token_files.tokenized(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts but for the case of A-Z, and the document of each that stays."""
    return exact_copies.copy_groups(read(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents by merge replay, as digests, with digests of the decoded texts."""
    return byte_bpe.encode_documents(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def middles_moved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle forms of all documents cut at line ends, with digests of the outputs and of the texts restored from them."""
    moved = fill_in_middle.fill_in_middle(read(spark, tables_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.original_text("form", "output"), 256).alias("restored_sha256"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read(spark, tables_dir, "documents"))


def near_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most four bits."""
    return near_fingerprints.fingerprint_groups(read(spark, tables_dir, "documents"))
