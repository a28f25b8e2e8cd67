"""Landed API pages: run validation and item scans.

A run is one paged extraction ``(account_id, run_id)``. Pages are numbered
from 1; a page is *good* when it has a row with HTTP 200, and the *stop page*
is the lowest good page whose body has no items. A run is accepted when it
has a stop page, every page from 1 to it is good, and no page landed two
different 200 bodies. Items come from the pages before the stop page.

The work is split so that no run is ever handled by a single task: page rows
are first reduced to one small summary row per page (partial aggregation),
the run verdict is an aggregate of those summaries, and the lowest missing
page number comes from an anti join of page numbers, not from a window over
a whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunning.functions.json import json_kind, variant_text
from dunning.session import materialize

RUN_KEYS = ["account_id", "run_id"]

RECEIVABLE_FIELDS = [
    "id", "status", "valor_total", "total", "descricao", "data_vencimento", "status_traduzido",
    "nao_pago", "pago", "data_criacao", "data_alteracao", "cliente",
]
CUSTOMER_FIELDS = ["uuid", "nome", "documento", "ativo", "tipo_perfil", "email"]


def _items_schema(fields: list[str]) -> T.StructType:
    item = T.StructType([T.StructField(f, T.VariantType()) for f in fields])
    return T.StructType([T.StructField("itens", T.ArrayType(item))])


RECEIVABLE_BODY = _items_schema(RECEIVABLE_FIELDS)
CUSTOMER_BODY = _items_schema(CUSTOMER_FIELDS)


def page_summary(pages: DataFrame, keys: list[str] = RUN_KEYS) -> DataFrame:
    """One row per landed page number: good, empty, items, hashes of the bodies
    (two bodies conflict if the least and greatest differ) and the earliest 200
    landing. Identical rows need no special care: they never make a page
    conflict and are counted once per page number."""
    listed = F.json_array_length(F.get_json_object("body", "$.itens"))
    # A body that was cut short isn't JSON: the page failed, whatever its status.
    whole = listed.isNotNull() | F.col("body").isNull() | F.get_json_object("body", "$").isNotNull()
    ok = (F.col("http_status") == 200) & whole
    n_items = F.coalesce(listed, F.lit(0))
    h1 = F.when(ok, F.xxhash64("body"))
    h2 = F.when(ok, F.hash("body"))
    return pages.groupBy(*keys, "page_no").agg(
        F.max(ok).alias("good"),
        F.max(F.when(ok, n_items == 0)).alias("empty"),
        F.max(F.when(ok, n_items)).cast("long").alias("n_items"),
        F.min(h1).alias("low_hash"), F.max(h1).alias("high_hash"), F.min(h2).alias("low_check"), F.max(h2).alias("high_check"),
        F.min(F.when(ok, F.col("fetched_at"))).alias("first_ok_at"),
        F.min("fetched_at").alias("first_at"),
    )


def merged_summaries(parts: DataFrame, keys: list[str] = RUN_KEYS) -> DataFrame:
    """One summary for each page from those of several landings of it; a summary merged twice changes nothing."""
    least, greatest = ["low_hash", "low_check", "first_ok_at", "first_at"], ["good", "empty", "n_items", "high_hash", "high_check"]
    return parts.groupBy(*keys, "page_no").agg(*[F.max(c).alias(c) for c in greatest], *[F.min(c).alias(c) for c in least])


def validate_runs(pages: DataFrame, source: str | None = None, keys: list[str] = RUN_KEYS) -> DataFrame:
    """Verdict per run, as in `judge_runs`. Each body is read once, for the
    page summary; that is stored, and all else comes from it."""
    verdict = judge_runs(materialize(page_summary(pages, keys)), keys)
    return verdict if source is None else verdict.select(F.lit(source).alias("source"), "*")


def judge_runs(summary: DataFrame, keys: list[str] = RUN_KEYS) -> DataFrame:
    """Verdict per run from the summaries of its pages.

    Columns: keys, status ('failed_page', 'gap', 'no_final_page', 'conflict'
    or 'accepted', first that applies), first_bad_page, pages (distinct page
    numbers landed), stop_page, run_at (earliest 200 landing), first_at,
    items (items before the stop page of accepted runs).
    """
    differ = (F.col("low_hash") != F.col("high_hash")) | (F.col("low_check") != F.col("high_check"))
    summary = summary.withColumn("conflict", F.coalesce(differ, F.lit(False)))
    runs = summary.groupBy(*keys).agg(
        F.min(F.when(F.col("good") & F.col("empty"), F.col("page_no"))).alias("stop_page"),
        F.max("page_no").alias("max_page"),
        F.count("*").alias("pages"),
        F.max("conflict").alias("conflict"),
        F.min("first_ok_at").alias("run_at"),
        F.min("first_at").alias("first_at"),
    ).withColumn("limit_page", F.coalesce("stop_page", F.col("max_page") + 1))

    # Lowest page number >= 1 that never landed: one more than some landed
    # number (or than a virtual page 0) and not itself landed.
    numbers = summary.select(*keys, "page_no")
    successors = numbers.union(runs.select(*keys, F.lit(0).cast("int").alias("page_no"))).select(
        *keys, (F.col("page_no") + 1).alias("page_no"))
    missing = (
        successors.filter(F.col("page_no") >= 1)
        .join(numbers, [*keys, "page_no"], "left_anti")
        .groupBy(*keys).agg(F.min("page_no").alias("first_gap"))
    )
    below = F.col("page_no") >= 1
    failed = (
        summary.join(runs.select(*keys, "limit_page", "stop_page"), keys)
        .groupBy(*keys).agg(
            F.min(F.when(~F.col("good") & below & (F.col("page_no") < F.col("limit_page")), F.col("page_no")))
            .alias("first_failed"),
            F.sum(F.when(below & (F.col("page_no") < F.col("stop_page")), F.col("n_items"))).alias("items_before_stop"))
    )
    verdict = runs.join(missing, keys, "left").join(failed, keys, "left")
    gap = F.when(F.col("first_gap") < F.col("limit_page"), F.col("first_gap"))
    bad = F.least(F.col("first_failed"), gap)
    status = (
        F.when(bad.isNotNull() & (bad == F.col("first_failed")), F.lit("failed_page"))
        .when(bad.isNotNull(), F.lit("gap"))
        .when(F.col("stop_page").isNull(), F.lit("no_final_page"))
        .when(F.col("conflict"), F.lit("conflict"))
        .otherwise(F.lit("accepted"))
    )
    return verdict.select(
        *keys, status.alias("status"), bad.cast("int").alias("first_bad_page"),
        F.col("pages").cast("long"), "stop_page", "run_at", "first_at",
        F.when(status == "accepted", F.coalesce(F.col("items_before_stop"), F.lit(0))).cast("long").alias("items"),
    )


def accepted_items(pages: DataFrame, verdict: DataFrame, body_schema: T.StructType,
                   keys: list[str] = RUN_KEYS) -> DataFrame:
    """Items of accepted runs: one row per element of ``itens`` on the pages
    before the stop page, with ``item_pos`` its 0-based position. Items are
    never de-duplicated; a page that landed twice gives its items once."""
    accepted = verdict.filter(F.col("status") == "accepted").select(*keys, "stop_page", "run_at")
    bodies = (
        pages.filter(F.col("http_status") == 200)
        .join(accepted, keys)
        .filter((F.col("page_no") >= 1) & (F.col("page_no") < F.col("stop_page")))
        .dropDuplicates([*keys, "page_no"])
    )
    return bodies.select(
        *keys, "page_no", "run_at",
        F.posexplode(F.from_json("body", body_schema).getField("itens")).alias("item_pos", "item"),
    ).select(*keys, "page_no", F.col("item_pos").cast("int"), "run_at", "item.*")


def receivable_items_text(items: DataFrame) -> DataFrame:
    """Receivable items with every field as text (strings as written,
    numbers by value, objects as JSON)."""
    return items.select(*RUN_KEYS, "page_no", "item_pos",
                        *[variant_text(F.col(f)).alias(f) for f in RECEIVABLE_FIELDS])


def customer_items_text(items: DataFrame) -> DataFrame:
    """Customer items: strings exactly as written; ``ativo`` a BOOLEAN only
    when the JSON value is a boolean."""
    texts = [variant_text(F.col(f)).alias(f) for f in CUSTOMER_FIELDS if f != "ativo"]
    ativo = F.when(json_kind(F.col("ativo")) == "boolean", F.col("ativo").cast("boolean")).alias("ativo")
    return items.select(*RUN_KEYS, "page_no", "item_pos", *texts[:3], ativo, *texts[3:]).select(
        *RUN_KEYS, "page_no", "item_pos", "uuid", "nome", "documento", "ativo", "tipo_perfil", "email")
