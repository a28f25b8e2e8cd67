"""Report jobs over the receivables snapshot: reconciliation, pivots,
per-customer totals, trends, ageing and integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunning.functions.dates import utc_date
from dunning.functions.text import clean_name
from dunning.operators import receivables as R
from dunning.operators import reports as RP
from dunning.plans import extraction as X

RUN_KEYS = RP.RUN_KEYS
TOP_DEBTORS = 10
# Relative standard deviation for distinct-count sketches; well inside the
# 5% error the estimates promise.
DISTINCT_RSD = 0.01
# Rank-error accuracy for quantile sketches: 1/accuracy of n, far inside 1%.
QUANTILE_ACCURACY = 10_000


def _snapshot_and_runs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    landed = X.land(spark, tables_dir)
    runs = landed.both_accepted.select(*RUN_KEYS, "run_at").withColumn("run_date", utc_date(F.col("run_at")))
    return X.snapshot_from(landed), runs


def reconcile_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's debtor names against the previous run: new, absent, recurring."""
    snap, runs = _snapshot_and_runs(spark, tables_dir)
    return RP.reconcile(snap, runs)


def pivot_outstanding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpaid amounts per name and due year, one column per quarter."""
    snap, _ = _snapshot_and_runs(spark, tables_dir)
    dated = snap.filter(F.col("Data_Vencimento").isNotNull()).select(
        *RUN_KEYS, "Nome", F.year("Data_Vencimento").alias("due_year"),
        F.quarter("Data_Vencimento").alias("q"), "Nao_Pago")
    pivoted = dated.groupBy(*RUN_KEYS, "Nome", "due_year").pivot("q", [1, 2, 3, 4]).agg(F.sum("Nao_Pago"))
    return pivoted.select(*RUN_KEYS, "Nome", "due_year", *[F.col(str(q)).alias(f"q{q}") for q in (1, 2, 3, 4)])


def outstanding_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, totals and oldest due date per run and customer id."""
    snap, _ = _snapshot_and_runs(spark, tables_dir)
    return snap.groupBy(*RUN_KEYS, "Cliente_ID").agg(
        F.count("*").alias("receivables"), F.sum("Total").alias("total"), F.sum("Pago").alias("pago"),
        F.sum("Nao_Pago").alias("nao_pago"), F.min("Data_Vencimento").alias("oldest_due"))


def top_debtors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers owing the most per run. The rank filter lets Spark
    keep only ten rows per run in each partition before the shuffle."""
    snap, _ = _snapshot_and_runs(spark, tables_dir)
    owed = snap.filter(F.col("Cliente_ID").isNotNull()).groupBy(*RUN_KEYS, "Cliente_ID").agg(
        F.min("Nome").alias("Nome"), F.sum("Nao_Pago").alias("owed"), F.count("*").alias("receivables"),
    ).filter(F.col("owed").isNotNull())
    w = Window.partitionBy(*RUN_KEYS).orderBy(F.col("owed").desc(), F.col("Cliente_ID").asc())
    return owed.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= TOP_DEBTORS).select(
        *RUN_KEYS, F.col("rank").cast("int"), "Cliente_ID", "Nome", "owed", "receivables")


def outstanding_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receivables, debtors and unpaid total per run, with the change since
    the previous run of the account."""
    snap, runs = _snapshot_and_runs(spark, tables_dir)
    stats = snap.groupBy(*RUN_KEYS).agg(
        F.count("*").alias("receivables"), F.count_distinct("Cliente_ID").alias("debtors"),
        F.sum("Nao_Pago").alias("nao_pago"))
    per_run = runs.join(stats, RUN_KEYS, "left").select(
        *RUN_KEYS, "run_at", "run_date",
        F.coalesce("receivables", F.lit(0)).cast("long").alias("receivables"),
        F.coalesce("debtors", F.lit(0)).cast("long").alias("debtors"),
        F.coalesce("nao_pago", F.lit(0)).cast("decimal(28,2)").alias("nao_pago"))
    w = Window.partitionBy("account_id").orderBy("run_at", "run_id")
    return per_run.select(*RUN_KEYS, "run_date", "receivables", "debtors", "nao_pago",
                          (F.col("nao_pago") - F.lag("nao_pago").over(w)).cast("decimal(28,2)").alias("change"))


def outstanding_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpaid amounts rolled up from due quarter to due year to the run."""
    snap, _ = _snapshot_and_runs(spark, tables_dir)
    base = snap.select(*RUN_KEYS, F.year("Data_Vencimento").alias("due_year"),
                       F.quarter("Data_Vencimento").alias("due_quarter"), "Nao_Pago")
    rolled = base.rollup(*RUN_KEYS, "due_year", "due_quarter").agg(
        F.grouping_id().alias("gid"), F.count("*").alias("receivables"), F.sum("Nao_Pago").alias("nao_pago"))
    level = F.when(F.col("gid") == 0, F.lit("quarter")).when(F.col("gid") == 1, F.lit("year")).when(
        F.col("gid") == 3, F.lit("run"))
    out = rolled.withColumn("level", level).filter(F.col("level").isNotNull())
    out = out.filter((F.col("level") == "run") | F.col("due_year").isNotNull())
    return out.select(*RUN_KEYS, "level", F.col("due_year").cast("int"), F.col("due_quarter").cast("int"),
                      "receivables", "nao_pago")


def aging_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overdue receivables and unpaid totals per days-past-due bucket."""
    snap, runs = _snapshot_and_runs(spark, tables_dir)
    days = F.datediff(F.col("run_date"), F.col("Data_Vencimento"))
    aged = snap.join(runs.select(*RUN_KEYS, "run_date"), RUN_KEYS).withColumn("bucket", RP.age_bucket(days))
    return aged.groupBy(*RUN_KEYS, "bucket").agg(F.count("*").alias("receivables"), F.sum("Nao_Pago").alias("nao_pago"))


def namesake_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names shared by several customer ids within a run."""
    _, items = X.land_customers(spark, tables_dir)
    named = R.stripped_names(R.filter_customers(items), "nome")
    return named.groupBy(*RUN_KEYS, "name").agg(
        F.count_distinct("uuid").alias("customers"), F.array_sort(F.collect_set("uuid")).alias("uuids"),
    ).filter(F.col("customers") >= 2)


def split_fact_dimension(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Integrity issues between each run's receivable fact and customer
    dimension. With ``out_dir`` the fact, the dimension and the report are
    written as tables."""
    landed = X.land(spark, tables_dir)
    runs = landed.both_accepted.select(*RUN_KEYS)
    items = R.filter_overdue(landed.receivable_items.join(runs, RUN_KEYS, "left_semi"),
                             R.run_dates(landed.receivable_verdict))
    refs = R.flatten_customer_ref(items).select(*RUN_KEYS, "cliente_id")
    customers = R.filter_customers(landed.customer_items.join(runs, RUN_KEYS, "left_semi"))
    known = customers.select(*RUN_KEYS, F.col("uuid").alias("cliente_id")).filter(F.col("cliente_id").isNotNull())
    orphans = refs.filter(F.col("cliente_id").isNotNull()).join(known.distinct(), [*RUN_KEYS, "cliente_id"], "left_anti") \
        .groupBy(*RUN_KEYS, "cliente_id").agg(F.count("*").alias("rows")) \
        .select(*RUN_KEYS, F.lit("orphan_receivable").alias("issue"), F.col("cliente_id").alias("key_value"), "rows")
    missing = refs.filter(F.col("cliente_id").isNull()).groupBy(*RUN_KEYS).agg(F.count("*").alias("rows")) \
        .select(*RUN_KEYS, F.lit("missing_reference").alias("issue"), F.lit(None).cast("string").alias("key_value"), "rows")
    dupes = known.groupBy(*RUN_KEYS, "cliente_id").agg(F.count("*").alias("rows")).filter(F.col("rows") > 1) \
        .select(*RUN_KEYS, F.lit("duplicate_customer").alias("issue"), F.col("cliente_id").alias("key_value"), "rows")
    report = orphans.unionByName(missing).unionByName(dupes)
    if out_dir:
        snap = X.snapshot_from(landed)
        snap.drop("Nome", "Documento", "Ativo").write.mode("overwrite").parquet(f"{out_dir}/receivable_fact")
        w = Window.partitionBy(*RUN_KEYS, "uuid").orderBy("page_no", "item_pos")
        customers.filter(F.col("uuid").isNotNull()).withColumn("_n", F.row_number().over(w)).filter(
            F.col("_n") == 1).drop("_n", "page_no", "item_pos").write.mode("overwrite").parquet(
            f"{out_dir}/customer_dimension")
        report.write.mode("overwrite").parquet(f"{out_dir}/integrity_report")
    return report


def approx_distinct_debtors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct debtor ids per run."""
    snap, runs = _snapshot_and_runs(spark, tables_dir)
    est = snap.groupBy(*RUN_KEYS).agg(F.approx_count_distinct("Cliente_ID", DISTINCT_RSD).alias("n"))
    return runs.join(est, RUN_KEYS, "left").select(
        *RUN_KEYS, F.coalesce("n", F.lit(0)).cast("long").alias("debtors_approx"))


def approx_unpaid_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of unpaid amounts per run."""
    snap, runs = _snapshot_and_runs(spark, tables_dir)
    q = snap.groupBy(*RUN_KEYS).agg(
        F.count("Nao_Pago").alias("n"),
        F.percentile_approx("Nao_Pago", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("qs"))
    return runs.join(q, RUN_KEYS, "left").select(
        *RUN_KEYS, F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        *[F.col("qs").getItem(i).cast("decimal(18,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


# Reference SQL (DuckDB) over the landed page tables, built on the snapshot's
# reference SQL; each states what the job of the same name returns.
_S = X._SNAPSHOT_CTES
_RUNS = """,
runs AS (SELECT b.account_id, b.run_id, r.run_date, r.run_at,
           row_number() OVER (PARTITION BY b.account_id ORDER BY r.run_at, b.run_id) AS run_no
         FROM both_runs b JOIN (SELECT account_id, run_id, min(fetched_at) AS run_at,
                                  CAST(timezone('UTC', min(fetched_at)) AS DATE) AS run_date
                                FROM receivable_pages WHERE http_status = 200 GROUP BY ALL) r
           USING (account_id, run_id))
"""

OUTSTANDING_BY_CUSTOMER_SQL = _S + """
SELECT account_id, run_id, Cliente_ID, count(*) AS receivables, sum(Total) AS total, sum(Pago) AS pago,
  sum(Nao_Pago) AS nao_pago, min(Data_Vencimento) AS oldest_due
FROM snapshot GROUP BY account_id, run_id, Cliente_ID
"""

PIVOT_OUTSTANDING_SQL = _S + """
SELECT account_id, run_id, Nome, CAST(year(Data_Vencimento) AS INTEGER) AS due_year,
  sum(Nao_Pago) FILTER (WHERE quarter(Data_Vencimento) = 1) AS q1,
  sum(Nao_Pago) FILTER (WHERE quarter(Data_Vencimento) = 2) AS q2,
  sum(Nao_Pago) FILTER (WHERE quarter(Data_Vencimento) = 3) AS q3,
  sum(Nao_Pago) FILTER (WHERE quarter(Data_Vencimento) = 4) AS q4
FROM snapshot WHERE Data_Vencimento IS NOT NULL GROUP BY account_id, run_id, Nome, year(Data_Vencimento)
"""

AGING_BUCKETS_SQL = _S + _RUNS + """
SELECT account_id, run_id, bucket, count(*) AS receivables, sum(Nao_Pago) AS nao_pago FROM (
  SELECT s.*, CASE WHEN s.Data_Vencimento IS NULL THEN 'unknown'
    WHEN r.run_date - s.Data_Vencimento <= 0 THEN 'not_due' WHEN r.run_date - s.Data_Vencimento <= 30 THEN '1-30'
    WHEN r.run_date - s.Data_Vencimento <= 60 THEN '31-60' WHEN r.run_date - s.Data_Vencimento <= 90 THEN '61-90'
    WHEN r.run_date - s.Data_Vencimento <= 180 THEN '91-180' WHEN r.run_date - s.Data_Vencimento <= 365 THEN '181-365'
    ELSE '>365' END AS bucket
  FROM snapshot s JOIN runs r USING (account_id, run_id))
GROUP BY account_id, run_id, bucket
"""

OUTSTANDING_ROLLUP_SQL = _S + """
SELECT account_id, run_id, 'quarter' AS level, CAST(year(Data_Vencimento) AS INTEGER) AS due_year,
  CAST(quarter(Data_Vencimento) AS INTEGER) AS due_quarter, count(*) AS receivables, sum(Nao_Pago) AS nao_pago
FROM snapshot WHERE Data_Vencimento IS NOT NULL GROUP BY ALL
UNION ALL
SELECT account_id, run_id, 'year', CAST(year(Data_Vencimento) AS INTEGER), NULL, count(*), sum(Nao_Pago)
FROM snapshot WHERE Data_Vencimento IS NOT NULL GROUP BY account_id, run_id, year(Data_Vencimento)
UNION ALL
SELECT account_id, run_id, 'run', NULL, NULL, count(*), sum(Nao_Pago) FROM snapshot GROUP BY account_id, run_id
"""

TOP_DEBTORS_SQL = _S + """
SELECT account_id, run_id, CAST(rank AS INTEGER) AS rank, Cliente_ID, Nome, owed, receivables FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, run_id ORDER BY owed DESC, Cliente_ID) AS rank FROM (
    SELECT account_id, run_id, Cliente_ID, min(Nome) AS Nome, sum(Nao_Pago) AS owed, count(*) AS receivables
    FROM snapshot WHERE Cliente_ID IS NOT NULL GROUP BY ALL) WHERE owed IS NOT NULL)
WHERE rank <= 10
"""

OUTSTANDING_TREND_SQL = _S + _RUNS + """
SELECT account_id, run_id, run_date, receivables, debtors, nao_pago,
  nao_pago - lag(nao_pago) OVER (PARTITION BY account_id ORDER BY run_at, run_id) AS change
FROM (SELECT r.account_id, r.run_id, r.run_date, r.run_at, count(s.account_id) AS receivables,
        count(DISTINCT s.Cliente_ID) AS debtors, CAST(coalesce(sum(s.Nao_Pago), 0) AS DECIMAL(28,2)) AS nao_pago
      FROM runs r LEFT JOIN snapshot s USING (account_id, run_id) GROUP BY ALL)
"""

RECONCILE_SNAPSHOTS_SQL = _S + _RUNS + f""",
names AS (SELECT DISTINCT account_id, run_id, name FROM (
  SELECT account_id, run_id, regexp_replace(Nome, '^{X._WS}+|{X._WS}+$', '', 'g') AS name FROM snapshot)
  WHERE name <> ''),
pairs AS (SELECT c.account_id, c.run_id, p.run_id AS previous_run_id FROM runs c
          JOIN runs p ON c.account_id = p.account_id AND p.run_no = c.run_no - 1),
cur AS (SELECT p.*, n.name FROM pairs p JOIN names n ON n.account_id = p.account_id AND n.run_id = p.run_id),
prev AS (SELECT p.*, n.name FROM pairs p JOIN names n ON n.account_id = p.account_id AND n.run_id = p.previous_run_id)
SELECT coalesce(c.account_id, v.account_id) AS account_id, coalesce(c.run_id, v.run_id) AS run_id,
  coalesce(c.previous_run_id, v.previous_run_id) AS previous_run_id, coalesce(c.name, v.name) AS name,
  CASE WHEN c.name IS NOT NULL AND v.name IS NOT NULL THEN 'recurring' WHEN c.name IS NOT NULL THEN 'new'
       ELSE 'absent' END AS status
FROM cur c FULL OUTER JOIN prev v ON c.account_id = v.account_id AND c.run_id = v.run_id AND c.name = v.name
"""
