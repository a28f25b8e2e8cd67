"""Jobs for the people who collect: the current debtors with their notes, how
receivables age from run to run, and what the refund business earns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunning.functions.dates import utc_date
from dunning.functions.money import parse_money
from dunning.functions.text import clean_name
from dunning.operators import reports as RP
from dunning.plans import extraction as X
from dunning.plans.history import customer_dimension
from dunning.plans.roster import load_roster
from dunning.session import materialize
from dunning.sources.tables import read_table

RUN_KEYS = RP.RUN_KEYS
MONEY_SUM = "decimal(28,2)"


def debtor_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's debtors in its latest run: what they owe, since when,
    whether the run before held them too, and the manual notes on them.

    An id listed several times owes its smallest unpaid amount once. Notes are
    those of the latest sync of the account's rosters, for recurring names."""
    landed = X.land(spark, tables_dir)
    runs = materialize(RP.ordered_runs(landed.both_accepted))
    latest = runs.filter("is_latest")
    earlier = latest.filter("previous_run_id is not null").select("account_id", F.col("previous_run_id").alias("run_id"))
    both = latest.select(*RUN_KEYS).unionByName(earlier)
    rows = materialize(X.snapshot_from(landed.restricted(both)).select(
        *RUN_KEYS, clean_name(F.col("Nome")).alias("name"), "ID", "Cliente_ID", "Nao_Pago", "Data_Vencimento").filter("name is not null"))

    now = rows.join(latest.select(*RUN_KEYS), RUN_KEYS, "left_semi")
    keys = [*RUN_KEYS, "name"]
    totals = now.groupBy(*keys).agg(F.count_distinct("Cliente_ID").alias("customers"), F.count_distinct("ID").alias("receivables"),
                                    F.min("Data_Vencimento").alias("oldest_due"))
    owed = now.filter("ID is not null").groupBy(*keys, "ID").agg(F.min("Nao_Pago").alias("a")).groupBy(*keys).agg(F.sum("a").cast(MONEY_SUM).alias("nao_pago"))
    before = rows.join(earlier, RUN_KEYS, "left_semi").select("account_id", "name").distinct().withColumn("known", F.lit(True))

    roster = load_roster(spark, tables_dir)
    syncs = roster.usable_syncs.groupBy("database_id", "account_id").agg(F.max_by("sync_id", F.struct("sync_at", "sync_id")).alias("sync_id"))
    noted = roster.texts.filter(clean_name(F.col("note")).isNotNull() & F.col("title").isNotNull()).drop("account_id").join(syncs, ["database_id", "sync_id"])
    notes = noted.groupBy("account_id", F.col("title").alias("name")).agg(F.sort_array(F.collect_set("note")).alias("found"))

    panel = totals.join(owed, keys, "left").join(before, ["account_id", "name"], "left").join(notes, ["account_id", "name"], "left")
    none = F.array().cast("array<string>")
    return panel.select(*keys, F.when(F.col("known"), "recurring").otherwise("new").alias("status"), "customers", "receivables", "nao_pago", "oldest_due",
                        F.when(F.col("known"), F.coalesce("found", none)).otherwise(none).alias("notes"))


def aging_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How receivables move between age buckets from each run to the next.

    ``from_bucket`` is 'new' for ids that the previous run lacks, ``to_bucket``
    'gone' for those that this run lacks; ``share`` is the part of the ids of
    one ``from_bucket``."""
    landed = X.land(spark, tables_dir)
    order = RP.ordered_runs(landed.both_accepted)
    order = order.withColumns({"run_date": utc_date(F.col("run_at")), "next_run_id": F.lead("run_id").over(Window.partitionBy("account_id").orderBy("run_no"))})
    ids = X.snapshot_from(landed).filter("ID is not null").groupBy(*RUN_KEYS, "ID").agg(
        F.min("Data_Vencimento").alias("due"), F.min("Nao_Pago").alias("amount")).join(order, RUN_KEYS)
    ids = ids.withColumn("bucket", RP.age_bucket(F.datediff("run_date", "due")))
    # Every id counts in its own run's pair and in that of the run after.
    sides = F.array(F.struct(F.col("run_id").alias("run"), F.col("previous_run_id").alias("previous"), F.lit(True).alias("now")),
                    F.struct(F.col("next_run_id").alias("run"), F.col("run_id").alias("previous"), F.lit(False).alias("now")))
    seen = ids.select("account_id", "ID", "bucket", "amount", F.explode(sides).alias("s")).filter("s.run is not null and s.previous is not null")
    pair = ["account_id", "run_id", "previous_run_id"]
    moved = seen.groupBy("account_id", F.col("s.run").alias("run_id"), F.col("s.previous").alias("previous_run_id"), "ID").agg(
        F.coalesce(F.max(F.when(~F.col("s.now"), F.col("bucket"))), F.lit("new")).alias("from_bucket"),
        F.coalesce(F.max(F.when(F.col("s.now"), F.col("bucket"))), F.lit("gone")).alias("to_bucket"),
        F.max(F.when(~F.col("s.now"), F.col("amount"))).alias("before"), F.max(F.when(F.col("s.now"), F.col("amount"))).alias("after"))
    counted = moved.groupBy(*pair, "from_bucket", "to_bucket").agg(
        F.count("*").alias("receivables"), F.sum("before").cast(MONEY_SUM).alias("nao_pago_before"), F.sum("after").cast(MONEY_SUM).alias("nao_pago_after"))
    whole = F.sum("receivables").over(Window.partitionBy(*pair, "from_bucket"))
    return counted.select(*pair, "from_bucket", "to_bucket", "receivables", "nao_pago_before", "nao_pago_after", (F.col("receivables") / whole).alias("share"))


def refund_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money received for refunds, what they cost, profit and margin, per
    customer and month. Lines without a customer or a date have groups of their
    own, and unreadable amounts are counted."""
    lines = read_table(spark, tables_dir, "refunds").filter(F.col("kind").isin("refund", "cost")).select(
        "account_id", "customer_uuid", F.trunc("entry_date", "month").alias("month"), "refund_id", "kind", parse_money(F.col("amount")).alias("amount"))

    def total(kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0)).cast(MONEY_SUM)

    keys = ["account_id", "customer_uuid", "month"]
    sums = lines.groupBy(*keys).agg(F.count_distinct("refund_id").alias("refunds"), total("refund").alias("received"), total("cost").alias("costs"),
                                    F.count_if(F.col("amount").isNull()).alias("unreadable"))
    names = customer_dimension(spark, tables_dir).select("account_id", F.col("uuid").alias("customer_uuid"), "nome")
    profit = (F.col("received") - F.col("costs")).cast(MONEY_SUM)
    return sums.join(names, ["account_id", "customer_uuid"], "left").select(
        *keys, "nome", "refunds", "received", "costs", profit.alias("profit"),
        F.when(F.col("received") > 0, profit.cast("double") / F.col("received").cast("double")).alias("margin"), "unreadable")


# Reference SQL (DuckDB) for the refund sums, over ``refunds``; names are left out.
REFUND_SUMS_SQL = r"""
WITH t AS (SELECT *, regexp_replace(replace(amount, 'R$', ''), '^\s+|\s+$', '', 'g') AS s FROM refunds WHERE kind IN ('refund', 'cost')),
n AS (SELECT *, CASE WHEN contains(s, ',') THEN replace(replace(s, '.', ''), ',', '.') ELSE s END AS c FROM t),
v AS (SELECT *, CASE WHEN regexp_full_match(c, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(c AS DECIMAL(18,2)) END AS a FROM n)
SELECT account_id, customer_uuid, CAST(date_trunc('month', entry_date) AS DATE) AS month, count(DISTINCT refund_id) AS refunds,
  coalesce(sum(a) FILTER (kind = 'refund'), 0)::DECIMAL(28,2) AS received, coalesce(sum(a) FILTER (kind = 'cost'), 0)::DECIMAL(28,2) AS costs,
  count(*) FILTER (a IS NULL) AS unreadable
FROM v GROUP BY ALL
"""
