"""Receivable and customer operators: filters, flattening, the enrichment
join and the typed snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.functions.dates import parse_due_date, parse_instant, utc_date
from dunning.functions.json import json_kind, variant_text
from dunning.functions.money import parse_money
from dunning.functions.text import clean_name

RUN_KEYS = ["account_id", "run_id"]
ITEM_KEYS = ["account_id", "run_id", "page_no", "item_pos"]

# Status the overdue search asks for, and its fixed lower due-date bound.
OVERDUE_STATUS = "ATRASADO"
DUE_FROM = dt.date(2018, 1, 1)
# Customer profile kept by the customer listing.
CUSTOMER_PROFILE = "CLIENTE"


def _text(name: str) -> F.Column:
    return variant_text(F.col(name))


def run_dates(verdict: DataFrame) -> DataFrame:
    """Run date per run: the UTC date of its earliest 200 landing."""
    return verdict.select(*RUN_KEYS, "run_at", utc_date(F.col("run_at")).alias("run_date"))


def flatten_customer_ref(items: DataFrame) -> DataFrame:
    """Adds ``cliente_id`` and ``cliente_nome`` from the Variant ``cliente``:
    an object gives its ``id`` and ``nome`` (each null when absent), a bare
    value is copied into both, null gives nulls."""
    c = F.col("cliente")
    kind = json_kind(c)
    is_obj = kind == "object"
    bare = variant_text(c)
    return items.withColumns({
        "cliente_kind": kind,
        "cliente_id": F.when(is_obj, F.try_variant_get(c, "$.id", "string")).otherwise(bare),
        "cliente_nome": F.when(is_obj, F.try_variant_get(c, "$.nome", "string")).otherwise(bare),
    })


def filter_overdue(items: DataFrame, dates: DataFrame, due_from: dt.date = DUE_FROM) -> DataFrame:
    """Keeps items with status exactly 'ATRASADO' whose parsed due date is null
    or between ``due_from`` and the run date, both inclusive."""
    status = variant_text(F.col("status"))
    due = parse_due_date(variant_text(F.col("data_vencimento")))
    with_dates = items.join(dates.select(*RUN_KEYS, "run_date"), RUN_KEYS)
    return with_dates.withColumn("due_date", due).filter(
        (status == OVERDUE_STATUS)
        & (F.col("due_date").isNull() | F.col("due_date").between(F.lit(due_from), F.col("run_date")))
    )


def filter_customers(customers: DataFrame) -> DataFrame:
    """Customers whose profile is exactly 'CLIENTE', active or not."""
    return customers.filter(F.col("tipo_perfil") == CUSTOMER_PROFILE)


def enrich(receivables: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join of receivables (with ``cliente_id``) to the same run's
    customers on ``cliente_id = uuid``. Each matching customer row gives a row;
    null ids match nothing. Customers come out of page bodies, whose size says
    little of theirs, so they are never broadcast; AQE splits a hot customer's
    partition."""
    cust = customers.select(
        F.col("account_id").alias("_account_id"), F.col("run_id").alias("_run_id"),
        F.col("uuid").alias("_uuid"), F.col("nome").alias("_nome"),
        F.col("documento").alias("_documento"), F.col("ativo").alias("_ativo"))
    cond = [F.col("account_id") == F.col("_account_id"), F.col("run_id") == F.col("_run_id"),
            F.col("cliente_id") == F.col("_uuid")]
    return receivables.join(cust.hint("merge"), cond, "left").drop("_account_id", "_run_id", "_uuid")


def snapshot_columns(enriched: DataFrame) -> DataFrame:
    """The typed snapshot columns from enriched overdue items.

    Field texts are taken in one projection and parsed in the next, so each
    Variant is rendered once and the generated code stays small."""
    texts = enriched.select(
        "account_id", "run_id", "cliente_id", "_nome", "_documento", "_ativo",
        *[_text(f).alias(f"_{f}") for f in (
            "id", "status", "valor_total", "total", "descricao", "data_vencimento", "status_traduzido",
            "nao_pago", "pago", "data_criacao", "data_alteracao")],
    )
    return texts.select(
        "account_id", "run_id",
        F.col("_id").alias("ID"),
        F.col("_status").alias("Status"),
        parse_money(F.coalesce(F.col("_valor_total"), F.col("_total"))).alias("Total"),
        F.col("_descricao").alias("Descricao"),
        parse_due_date(F.col("_data_vencimento")).alias("Data_Vencimento"),
        F.col("_status_traduzido").alias("Status_Traduzido"),
        parse_money(F.col("_nao_pago")).alias("Nao_Pago"),
        parse_money(F.col("_pago")).alias("Pago"),
        parse_instant(F.col("_data_criacao")).alias("Data_Criacao"),
        parse_instant(F.col("_data_alteracao")).alias("Data_Alteracao"),
        F.col("cliente_id").alias("Cliente_ID"),
        F.col("_nome").alias("Nome"),
        F.col("_documento").alias("Documento"),
        F.when(F.col("_ativo"), F.lit("true")).when(~F.col("_ativo"), F.lit("false")).alias("Ativo"),
    )


def stripped_names(df: DataFrame, col: str, out: str = "name") -> DataFrame:
    """Adds ``out``, the stripped name, and drops rows whose name is blank."""
    return df.withColumn(out, clean_name(F.col(col))).filter(F.col(out).isNotNull())
