"""Extraction jobs: page scans, run validation, cleaning and the snapshot."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.functions.dates import parse_due_date, parse_instant
from dunning.functions.json import json_kind, variant_text
from dunning.functions.money import is_brazilian, parse_money
from dunning.functions.text import clean_name, strip_space
from dunning.operators import receivables as R
from dunning.sources import pages as P
from dunning.session import materialize
from dunning.sources.sinks import table_exists
from dunning.sources.tables import read_table

ITEM_KEYS = R.ITEM_KEYS
RUN_KEYS = R.RUN_KEYS
MONEY_FIELDS = ["valor_total", "total", "nao_pago", "pago"]


def _accepted(verdict: DataFrame) -> DataFrame:
    return verdict.filter(F.col("status") == "accepted")


@dataclass
class Landed:
    """Validated runs and accepted items of both page tables."""

    receivable_verdict: DataFrame
    customer_verdict: DataFrame
    receivable_items: DataFrame  # Variant fields
    customer_items: DataFrame  # typed text fields
    receivable_pages: DataFrame | None = None
    customer_pages: DataFrame | None = None

    @property
    def runs(self) -> DataFrame:
        """Every landed run, accepted or not."""
        return self.receivable_verdict.select(*RUN_KEYS).unionByName(self.customer_verdict.select(*RUN_KEYS)).distinct()

    @property
    def both_accepted(self) -> DataFrame:
        return _accepted(self.receivable_verdict).select(*RUN_KEYS, "run_at").join(
            _accepted(self.customer_verdict).select(*RUN_KEYS), RUN_KEYS, "left_semi")

    def restricted(self, runs: DataFrame) -> "Landed":
        """The same runs' verdicts, with items parsed only for ``runs``
        (account_id, run_id): page bodies of other runs are never read."""
        keep = runs.select(*RUN_KEYS).distinct()
        rv = self.receivable_verdict.join(keep, RUN_KEYS, "left_semi")
        cv = self.customer_verdict.join(keep, RUN_KEYS, "left_semi")
        return Landed(self.receivable_verdict, self.customer_verdict,
                      P.accepted_items(self.receivable_pages, rv, P.RECEIVABLE_BODY),
                      P.customer_items_text(P.accepted_items(self.customer_pages, cv, P.CUSTOMER_BODY)),
                      self.receivable_pages, self.customer_pages)


def _text(name: str) -> F.Column:
    return variant_text(F.col(name))


def land_receivables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run verdicts (materialized: one small row per run, read by several
    steps) and the Variant items of accepted receivable runs."""
    pages = read_table(spark, tables_dir, "receivable_pages")
    verdict = materialize(P.validate_runs(pages))
    return verdict, P.accepted_items(pages, verdict, P.RECEIVABLE_BODY)


def land_customers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run verdicts and typed items of accepted customer runs."""
    pages = read_table(spark, tables_dir, "customer_pages")
    verdict = materialize(P.validate_runs(pages))
    items = P.customer_items_text(P.accepted_items(pages, verdict, P.CUSTOMER_BODY))
    return verdict, items


def land(spark: SparkSession, tables_dir: str) -> Landed:
    rv, ri = land_receivables(spark, tables_dir)
    cv, ci = land_customers(spark, tables_dir)
    return Landed(rv, cv, ri, ci, read_table(spark, tables_dir, "receivable_pages"),
                  read_table(spark, tables_dir, "customer_pages"))


def scan_receivable_pages(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """One row per item of every accepted receivable run, fields as text."""
    verdict, items = land_receivables(spark, tables_dir)
    if quarantine_path:
        write_quarantine(verdict.select(F.lit("receivables").alias("source"), "*"), quarantine_path)
    return P.receivable_items_text(items)


def scan_customer_pages(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """One row per customer item of every accepted customer run."""
    verdict, items = land_customers(spark, tables_dir)
    if quarantine_path:
        write_quarantine(verdict.select(F.lit("customers").alias("source"), "*"), quarantine_path)
    return items


def run_validation(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Verdict, first bad page, page and item counts of every landed run."""
    parts = [
        P.validate_runs(read_table(spark, tables_dir, table), source).select(
            "source", *RUN_KEYS, "status", "first_bad_page", "pages", "items")
        for source, table in (("receivables", "receivable_pages"), ("customers", "customer_pages"))
    ]
    result = parts[0].unionByName(parts[1])
    if quarantine_path:
        write_quarantine(result, quarantine_path)
    return result


def write_quarantine(verdict: DataFrame, path: str) -> None:
    """Add rejected runs with their reason to a quarantine table, unless it holds them already."""
    rejected = verdict.filter(F.col("status") != "accepted")
    if table_exists(verdict.sparkSession, path):
        keys = ["source", *RUN_KEYS, "status"]
        rejected = rejected.join(verdict.sparkSession.read.parquet(path).select(*keys), keys, "left_anti")
    rejected.write.mode("append").parquet(path)


def filter_overdue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overdue items due between 2018-01-01 and the run date."""
    verdict, items = land_receivables(spark, tables_dir)
    kept = R.filter_overdue(items, R.run_dates(verdict))
    return kept.select(*ITEM_KEYS, variant_text(F.col("id")).alias("id"), "due_date", "run_date")


def filter_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer listings whose profile is CLIENTE."""
    _, items = land_customers(spark, tables_dir)
    return R.filter_customers(items)


def flatten_customer_ref(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer id and embedded name of every receivable item."""
    _, items = land_receivables(spark, tables_dir)
    return R.flatten_customer_ref(items).select(
        *ITEM_KEYS, variant_text(F.col("id")).alias("id"), "cliente_id", "cliente_nome")


def _enriched(landed: Landed, overdue_only: bool) -> DataFrame:
    runs = landed.both_accepted
    items = landed.receivable_items.join(runs.select(*RUN_KEYS), RUN_KEYS, "left_semi")
    if overdue_only:
        items = R.filter_overdue(items, R.run_dates(landed.receivable_verdict))
    customers = R.filter_customers(landed.customer_items.join(runs.select(*RUN_KEYS), RUN_KEYS, "left_semi"))
    return R.enrich(R.flatten_customer_ref(items), customers)


def enrich_receivables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receivables with the customer name, tax id and active flag of their run."""
    e = _enriched(land(spark, tables_dir), overdue_only=False)
    return e.select(*ITEM_KEYS, variant_text(F.col("id")).alias("id"), "cliente_id",
                    F.col("_nome").alias("nome"), F.col("_documento").alias("documento"),
                    F.col("_ativo").alias("ativo"))


def snapshot_from(landed: Landed) -> DataFrame:
    return R.snapshot_columns(_enriched(landed, overdue_only=True))


def receivables_snapshot(spark: SparkSession, tables_dir: str, snapshot_path: str | None = None,
                         quarantine_path: str | None = None, jdbc_url: str | None = None,
                         jdbc_table: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """The typed snapshot of overdue receivables of every run accepted on
    both sides. With ``snapshot_path`` the rows replace those of every landed
    run in the snapshot table (`sinks.read_snapshot` reads it), so runs that are
    rejected by now leave it; with a JDBC url they also go to a database table in
    batches of 5,000 rows."""
    from dunning.sources import sinks

    landed = land(spark, tables_dir)
    snap = snapshot_from(landed)
    if quarantine_path:
        write_quarantine(landed.receivable_verdict.select(F.lit("receivables").alias("source"), "*"), quarantine_path)
        write_quarantine(landed.customer_verdict.select(F.lit("customers").alias("source"), "*"), quarantine_path)
    if snapshot_path:
        sinks.write_snapshot(snap, landed.runs, snapshot_path)
    if jdbc_url:
        sinks.write_snapshot_jdbc(snap, jdbc_url, jdbc_table or "receivables_snapshot", jdbc_properties or {})
    return snap


def clean_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, unpaid and paid amounts of every item as exact decimals."""
    _, items = land_receivables(spark, tables_dir)
    texts = items.select(*ITEM_KEYS, *[_text(f).alias(f) for f in ["id", *MONEY_FIELDS]])
    return texts.select(
        *ITEM_KEYS, "id",
        parse_money(F.coalesce(F.col("valor_total"), F.col("total"))).alias("total"),
        parse_money(F.col("nao_pago")).alias("nao_pago"),
        parse_money(F.col("pago")).alias("pago"),
    )


def parse_due_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and parsed due date of every item."""
    _, items = land_receivables(spark, tables_dir)
    raw = variant_text(F.col("data_vencimento"))
    return items.select(*ITEM_KEYS, variant_text(F.col("id")).alias("id"), raw.alias("due_raw"),
                        parse_due_date(raw).alias("due_date"))


def parse_audit_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation and change instants of every item, in UTC."""
    _, items = land_receivables(spark, tables_dir)
    return items.select(
        *ITEM_KEYS, variant_text(F.col("id")).alias("id"),
        parse_instant(variant_text(F.col("data_criacao"))).alias("created_at"),
        parse_instant(variant_text(F.col("data_alteracao"))).alias("changed_at"),
    )


def clean_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names stripped of surrounding white space; blanks dropped."""
    _, items = land_customers(spark, tables_dir)
    return R.stripped_names(items, "nome").select(*ITEM_KEYS, "uuid", "name")


def money_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each money field is written, counted per run."""
    _, items = land_receivables(spark, tables_dir)
    long = items.select(*RUN_KEYS, F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), json_kind(F.col(f)).alias("kind"), _text(f).alias("text"))
        for f in MONEY_FIELDS
    ])).alias("m")).select(*RUN_KEYS, "m.*")
    parsed = parse_money(F.col("text")).isNotNull()
    fmt = (
        F.when(F.col("kind") == "missing", F.lit("missing"))
        .when(F.col("kind") == "number", F.lit("number"))
        .when((F.col("kind") == "string") & clean_name(F.col("text")).isNull(), F.lit("empty"))
        .when((F.col("kind") == "string") & parsed & is_brazilian(F.col("text")), F.lit("brazilian"))
        .when((F.col("kind") == "string") & parsed, F.lit("plain"))
        .otherwise(F.lit("invalid"))
    )
    return long.groupBy(*RUN_KEYS, "field", fmt.alias("format")).agg(F.count("*").alias("values"))


def customer_ref_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receivables whose embedded customer name disagrees with the listing."""
    landed = land(spark, tables_dir)
    runs = landed.both_accepted.select(*RUN_KEYS)
    items = R.flatten_customer_ref(landed.receivable_items.join(runs, RUN_KEYS, "left_semi")).filter(
        (F.col("cliente_kind") == "object") & F.col("cliente_id").isNotNull() & F.col("cliente_nome").isNotNull())
    customers = R.filter_customers(landed.customer_items.join(runs, RUN_KEYS, "left_semi")).select(
        *RUN_KEYS, F.col("uuid").alias("cliente_id"), F.col("nome").alias("customer_name")).distinct()
    joined = items.join(customers, [*RUN_KEYS, "cliente_id"])
    differs = ~F.coalesce(strip_space(F.col("cliente_nome")) == strip_space(F.col("customer_name")), F.lit(False))
    return joined.filter(differs).select(
        *ITEM_KEYS, variant_text(F.col("id")).alias("id"), "cliente_id",
        F.col("cliente_nome").alias("embedded_name"), "customer_name")


# Reference SQL (DuckDB) for ``run_validation`` over ``receivable_pages``
# and ``customer_pages`` registered as views by name.
_PAGE_SUMMARY = """
{pg} AS (
  SELECT account_id, run_id, page_no,
    bool_or(http_status = 200) AS good,
    bool_or(http_status = 200 AND coalesce(json_array_length(json_extract(body, '$.itens')), 0) = 0) AS empty,
    max(CASE WHEN http_status = 200 THEN coalesce(json_array_length(json_extract(body, '$.itens')), 0) END) AS n_items,
    count(DISTINCT CASE WHEN http_status = 200 THEN body END) > 1 AS conflict
  FROM {table} GROUP BY account_id, run_id, page_no)
"""

_RUN_VERDICT = """
SELECT '{source}' AS source, s.account_id, s.run_id,
  CASE WHEN b.first_bad IS NOT NULL AND b.landed THEN 'failed_page'
       WHEN b.first_bad IS NOT NULL THEN 'gap'
       WHEN s.stop_page IS NULL THEN 'no_final_page'
       WHEN s.conflict THEN 'conflict' ELSE 'accepted' END AS status,
  CAST(b.first_bad AS INTEGER) AS first_bad_page, s.pages,
  CASE WHEN b.first_bad IS NULL AND s.stop_page IS NOT NULL AND NOT s.conflict THEN coalesce(s.items, 0) END AS items
FROM (
  SELECT r.*,
    (SELECT sum(n_items) FROM {pg} p WHERE p.account_id = r.account_id AND p.run_id = r.run_id
       AND p.page_no >= 1 AND p.page_no < r.stop_page) AS items
  FROM (SELECT account_id, run_id, min(page_no) FILTER (WHERE good AND empty) AS stop_page,
          count(*) AS pages, bool_or(conflict) AS conflict
        FROM {pg} GROUP BY account_id, run_id) r
) s
LEFT JOIN (
  SELECT l.account_id, l.run_id, min(k) AS first_bad, arg_min(p.page_no IS NOT NULL, k) AS landed
  FROM (SELECT account_id, run_id, coalesce(min(page_no) FILTER (WHERE good AND empty), max(page_no) + 1) AS lim
        FROM {pg} GROUP BY account_id, run_id) l
  CROSS JOIN LATERAL generate_series(1, l.lim - 1) AS g(k)
  LEFT JOIN {pg} p ON p.account_id = l.account_id AND p.run_id = l.run_id AND p.page_no = g.k
  WHERE p.good IS NULL OR NOT p.good
  GROUP BY l.account_id, l.run_id
) b ON b.account_id = s.account_id AND b.run_id = s.run_id
"""

RUN_VALIDATION_SQL = (
    "WITH " + _PAGE_SUMMARY.format(pg="pg_r", table="receivable_pages") + ","
    + _PAGE_SUMMARY.format(pg="pg_c", table="customer_pages")
    + _RUN_VERDICT.format(source="receivables", pg="pg_r")
    + "UNION ALL"
    + _RUN_VERDICT.format(source="customers", pg="pg_c")
)


# Reference SQL (DuckDB) for the customer item scan and the jobs over it.
# Unicode white space for stripping: controls, NEL and the separators.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
# The accepted ISO form: date, optional 'T' or space and time, optional zone.
_ISO_RE2 = (r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?))?"
            r"(Z|[+-][0-9]{2}:[0-9]{2})?")

_ITEMS = """,
acc AS (
  SELECT r.account_id, r.run_id, r.stop_page FROM (
    SELECT account_id, run_id, min(page_no) FILTER (WHERE good AND empty) AS stop_page,
      coalesce(min(page_no) FILTER (WHERE good AND empty), max(page_no) + 1) AS lim, bool_or(conflict) AS conflict
    FROM pg GROUP BY account_id, run_id) r
  WHERE r.stop_page IS NOT NULL AND NOT r.conflict
    AND NOT EXISTS (SELECT 1 FROM generate_series(1, r.lim - 1) g(k)
                    LEFT JOIN pg ON pg.account_id = r.account_id AND pg.run_id = r.run_id AND pg.page_no = g.k
                    WHERE pg.good IS NULL OR NOT pg.good)),
bodies AS (
  SELECT DISTINCT p.account_id, p.run_id, p.page_no, p.body FROM {table} p
  JOIN acc ON p.account_id = acc.account_id AND p.run_id = acc.run_id
  WHERE p.http_status = 200 AND p.page_no >= 1 AND p.page_no < acc.stop_page),
items AS (
  SELECT b.account_id, b.run_id, b.page_no, CAST(i AS INTEGER) AS item_pos,
    json_extract(b.body, '$.itens[' || i || ']') AS it
  FROM bodies b, range(0, CAST(coalesce(json_array_length(json_extract(b.body, '$.itens')), 0) AS BIGINT)) r(i))
"""


def _items_sql(table: str) -> str:
    return "WITH " + _PAGE_SUMMARY.format(pg="pg", table=table) + _ITEMS.replace("{table}", table)


_CUSTOMER_ITEMS = _items_sql("customer_pages") + """,
scan AS (
  SELECT account_id, run_id, page_no, item_pos,
    json_extract_string(it, '$.uuid') AS uuid, json_extract_string(it, '$.nome') AS nome,
    json_extract_string(it, '$.documento') AS documento,
    CASE WHEN json_type(it, '$.ativo') = 'BOOLEAN' THEN CAST(json_extract(it, '$.ativo') AS BOOLEAN) END AS ativo,
    json_extract_string(it, '$.tipo_perfil') AS tipo_perfil, json_extract_string(it, '$.email') AS email
  FROM items)
"""

SCAN_CUSTOMER_PAGES_SQL = _CUSTOMER_ITEMS + "SELECT * FROM scan"

FILTER_CUSTOMERS_SQL = _CUSTOMER_ITEMS + "SELECT * FROM scan WHERE tipo_perfil = 'CLIENTE'"

CLEAN_NAMES_SQL = _CUSTOMER_ITEMS + f"""
SELECT account_id, run_id, page_no, item_pos, uuid, name FROM (
  SELECT *, regexp_replace(nome, '^{_WS}+|{_WS}+$', '', 'g') AS name FROM scan) WHERE name <> ''
"""

NAMESAKE_REPORT_SQL = _CUSTOMER_ITEMS + f"""
SELECT account_id, run_id, name, count(DISTINCT uuid) AS customers, list_sort(list(DISTINCT uuid)) AS uuids FROM (
  SELECT *, regexp_replace(nome, '^{_WS}+|{_WS}+$', '', 'g') AS name FROM scan WHERE tipo_perfil = 'CLIENTE')
WHERE name <> '' AND uuid IS NOT NULL
GROUP BY account_id, run_id, name HAVING count(DISTINCT uuid) >= 2
"""

_RECEIVABLE_ITEMS = _items_sql("receivable_pages")

_DUE = f"""
CASE WHEN regexp_full_match(d, '{_ISO_RE2}')
      AND (regexp_extract(d, '{_ISO_RE2}', 2) = ''
           OR TRY_CAST(regexp_extract(d, '{_ISO_RE2}', 1) || ' ' || regexp_extract(d, '{_ISO_RE2}', 2) AS TIMESTAMP) IS NOT NULL)
     THEN TRY_CAST(regexp_extract(d, '{_ISO_RE2}', 1) AS DATE) END"""

FLATTEN_CUSTOMER_REF_SQL = _RECEIVABLE_ITEMS + """
SELECT account_id, run_id, page_no, item_pos, json_extract_string(it, '$.id') AS id,
  CASE WHEN json_type(it, '$.cliente') = 'OBJECT' THEN json_extract_string(it, '$.cliente.id')
       ELSE json_extract_string(it, '$.cliente') END AS cliente_id,
  CASE WHEN json_type(it, '$.cliente') = 'OBJECT' THEN json_extract_string(it, '$.cliente.nome')
       ELSE json_extract_string(it, '$.cliente') END AS cliente_nome
FROM items
"""

PARSE_DUE_DATES_SQL = _RECEIVABLE_ITEMS + f"""
SELECT account_id, run_id, page_no, item_pos, id, d AS due_raw, {_DUE} AS due_date FROM (
  SELECT *, json_extract_string(it, '$.id') AS id, json_extract_string(it, '$.data_vencimento') AS d FROM items)
"""

FILTER_OVERDUE_SQL = _RECEIVABLE_ITEMS + f""",
run_dates AS (SELECT account_id, run_id, CAST(timezone('UTC', min(fetched_at)) AS DATE) AS run_date
              FROM receivable_pages WHERE http_status = 200 GROUP BY ALL),
parsed AS (SELECT i.*, json_extract_string(it, '$.id') AS id, json_extract_string(it, '$.status') AS status,
             json_extract_string(it, '$.data_vencimento') AS d, r.run_date
           FROM items i JOIN run_dates r ON i.account_id = r.account_id AND i.run_id = r.run_id)
SELECT account_id, run_id, page_no, item_pos, id, due_date, run_date FROM (SELECT *, {_DUE} AS due_date FROM parsed)
WHERE status = 'ATRASADO' AND (due_date IS NULL OR due_date BETWEEN DATE '2018-01-01' AND run_date)
"""


def _money_sql(raw: str) -> str:
    stripped = f"regexp_replace(replace({raw}, 'R$', ''), '^{_WS}+|{_WS}+$', '', 'g')"
    text = f"(CASE WHEN contains({stripped}, ',') THEN replace(replace({stripped}, '.', ''), ',', '.') ELSE {stripped} END)"
    return (f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({text} AS DECIMAL(18,2)) END")


CLEAN_MONEY_SQL = _RECEIVABLE_ITEMS + f"""
SELECT account_id, run_id, page_no, item_pos, id, {_money_sql("total_raw")} AS total,
  {_money_sql("nao_pago_raw")} AS nao_pago, {_money_sql("pago_raw")} AS pago
FROM (SELECT account_id, run_id, page_no, item_pos, json_extract_string(it, '$.id') AS id,
        coalesce(json_extract_string(it, '$.valor_total'), json_extract_string(it, '$.total')) AS total_raw,
        json_extract_string(it, '$.nao_pago') AS nao_pago_raw, json_extract_string(it, '$.pago') AS pago_raw
      FROM items)
"""


def _item_ctes(table: str, suffix: str) -> str:
    """Page summary, accepted runs, bodies and items of one page table, with
    CTE names suffixed so both tables fit in one query."""
    text = _PAGE_SUMMARY.format(pg="pg", table=table) + _ITEMS.replace("{table}", table)
    return re.sub(r"\b(pg|acc|bodies|items)\b", lambda m: f"{m.group(1)}_{suffix}", text)


def _instant_sql(raw: str) -> str:
    day = f"regexp_extract({raw}, '{_ISO_RE2}', 1)"
    clock = f"regexp_extract({raw}, '{_ISO_RE2}', 2)"
    zone = f"regexp_extract({raw}, '{_ISO_RE2}', 3)"
    return (f"CASE WHEN regexp_full_match({raw}, '{_ISO_RE2}') AND TRY_CAST({day} AS DATE) IS NOT NULL THEN "
            f"TRY_CAST({day} || ' ' || (CASE WHEN {clock} = '' THEN '00:00:00' WHEN length({clock}) = 5 "
            f"THEN {clock} || ':00' ELSE {clock} END) || (CASE WHEN {zone} IN ('', 'Z') THEN '+00:00' ELSE {zone} END) "
            f"AS TIMESTAMPTZ) END")


_SNAPSHOT_CTES = ("WITH " + _item_ctes("receivable_pages", "r").lstrip() + ", "
                  + _item_ctes("customer_pages", "c").lstrip() + f""",
both_runs AS (SELECT account_id, run_id FROM acc_r INTERSECT SELECT account_id, run_id FROM acc_c),
run_dates AS (SELECT account_id, run_id, CAST(timezone('UTC', min(fetched_at)) AS DATE) AS run_date
              FROM receivable_pages WHERE http_status = 200 GROUP BY ALL),
rec AS (
  SELECT i.account_id, i.run_id, json_extract_string(it, '$.id') AS ID, json_extract_string(it, '$.status') AS Status,
    coalesce(json_extract_string(it, '$.valor_total'), json_extract_string(it, '$.total')) AS total_raw,
    json_extract_string(it, '$.descricao') AS Descricao, json_extract_string(it, '$.data_vencimento') AS d,
    json_extract_string(it, '$.status_traduzido') AS Status_Traduzido,
    json_extract_string(it, '$.nao_pago') AS nao_pago_raw, json_extract_string(it, '$.pago') AS pago_raw,
    json_extract_string(it, '$.data_criacao') AS criacao, json_extract_string(it, '$.data_alteracao') AS alteracao,
    CASE WHEN json_type(it, '$.cliente') = 'OBJECT' THEN json_extract_string(it, '$.cliente.id')
         ELSE json_extract_string(it, '$.cliente') END AS Cliente_ID, r.run_date
  FROM items_r i JOIN both_runs USING (account_id, run_id) JOIN run_dates r USING (account_id, run_id)),
overdue AS (SELECT *, {_DUE} AS due FROM rec),
cus AS (
  SELECT i.account_id, i.run_id, json_extract_string(it, '$.uuid') AS uuid, json_extract_string(it, '$.nome') AS nome,
    json_extract_string(it, '$.documento') AS documento,
    CASE WHEN json_type(it, '$.ativo') = 'BOOLEAN' THEN CAST(json_extract(it, '$.ativo') AS BOOLEAN) END AS ativo
  FROM items_c i JOIN both_runs USING (account_id, run_id)
  WHERE json_extract_string(it, '$.tipo_perfil') = 'CLIENTE'),
snapshot AS (
  SELECT o.account_id, o.run_id, o.ID, o.Status, {_money_sql("o.total_raw")} AS Total, o.Descricao,
    o.due AS Data_Vencimento, o.Status_Traduzido, {_money_sql("o.nao_pago_raw")} AS Nao_Pago,
    {_money_sql("o.pago_raw")} AS Pago, {_instant_sql("o.criacao")} AS Data_Criacao,
    {_instant_sql("o.alteracao")} AS Data_Alteracao, o.Cliente_ID, c.nome AS Nome, c.documento AS Documento,
    CASE WHEN c.ativo THEN 'true' WHEN NOT c.ativo THEN 'false' END AS Ativo
  FROM overdue o LEFT JOIN cus c ON o.account_id = c.account_id AND o.run_id = c.run_id AND o.Cliente_ID = c.uuid
  WHERE o.Status = 'ATRASADO' AND (o.due IS NULL OR o.due BETWEEN DATE '2018-01-01' AND o.run_date))
""")

RECEIVABLES_SNAPSHOT_SQL = _SNAPSHOT_CTES + "SELECT * FROM snapshot"

_BOTH_ITEMS = ("WITH " + _item_ctes("receivable_pages", "r").lstrip() + ", "
               + _item_ctes("customer_pages", "c").lstrip() + """,
both_runs AS (SELECT account_id, run_id FROM acc_r INTERSECT SELECT account_id, run_id FROM acc_c),
ref AS (
  SELECT i.account_id, i.run_id, i.page_no, i.item_pos, json_extract_string(it, '$.id') AS id,
    json_type(it, '$.cliente') = 'OBJECT' AS is_obj,
    CASE WHEN json_type(it, '$.cliente') = 'OBJECT' THEN json_extract_string(it, '$.cliente.id')
         ELSE json_extract_string(it, '$.cliente') END AS cliente_id,
    CASE WHEN json_type(it, '$.cliente') = 'OBJECT' THEN json_extract_string(it, '$.cliente.nome')
         ELSE json_extract_string(it, '$.cliente') END AS cliente_nome
  FROM items_r i JOIN both_runs USING (account_id, run_id)),
cus AS (
  SELECT i.account_id, i.run_id, json_extract_string(it, '$.uuid') AS uuid, json_extract_string(it, '$.nome') AS nome,
    json_extract_string(it, '$.documento') AS documento,
    CASE WHEN json_type(it, '$.ativo') = 'BOOLEAN' THEN CAST(json_extract(it, '$.ativo') AS BOOLEAN) END AS ativo
  FROM items_c i JOIN both_runs USING (account_id, run_id)
  WHERE json_extract_string(it, '$.tipo_perfil') = 'CLIENTE')
""")

ENRICH_RECEIVABLES_SQL = _BOTH_ITEMS + """
SELECT r.account_id, r.run_id, r.page_no, r.item_pos, r.id, r.cliente_id, c.nome, c.documento, c.ativo
FROM ref r LEFT JOIN cus c ON r.account_id = c.account_id AND r.run_id = c.run_id AND r.cliente_id = c.uuid
"""

CUSTOMER_REF_MISMATCH_SQL = _BOTH_ITEMS + f"""
SELECT DISTINCT r.account_id, r.run_id, r.page_no, r.item_pos, r.id, r.cliente_id, r.cliente_nome AS embedded_name,
  c.nome AS customer_name
FROM ref r JOIN cus c ON r.account_id = c.account_id AND r.run_id = c.run_id AND r.cliente_id = c.uuid
WHERE r.is_obj AND r.cliente_id IS NOT NULL AND r.cliente_nome IS NOT NULL
  AND (c.nome IS NULL OR regexp_replace(r.cliente_nome, '^{_WS}+|{_WS}+$', '', 'g')
                         <> regexp_replace(c.nome, '^{_WS}+|{_WS}+$', '', 'g'))
"""
