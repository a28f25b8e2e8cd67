"""Roster jobs: scans, title detection, flags, lookup, upsert, outbox and
summaries for each roster database."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.functions.ids import normalize_id
from dunning.functions.text import clean_name, fold_name
from dunning.operators import roster as RO
from dunning.operators.asof import asof_latest
from dunning.operators.reports import ordered_runs, reconcile
from dunning.plans import extraction as X
from dunning.session import materialize
from dunning.sources.sinks import latest_version, write_next
from dunning.sources.tables import read_table

SYNC_KEYS = RO.SYNC_KEYS


@dataclass
class Roster:
    syncs: DataFrame  # complete syncs, raw database ids
    records: DataFrame  # records of complete syncs, raw database ids
    titles: DataFrame  # title property per normalized database id
    texts: DataFrame  # records with title, flag and note, normalized ids

    @property
    def usable_syncs(self) -> DataFrame:
        """Complete syncs of databases with a detected title property."""
        tp = self.titles.filter(F.col("title_property").isNotNull()).select("database_id", "account_id")
        return self.syncs.withColumn("database_id", normalize_id(F.col("database_id"))).join(
            tp, "database_id").groupBy(*SYNC_KEYS, "account_id").agg(F.min("sync_at").alias("sync_at"))


def load_roster(spark: SparkSession, tables_dir: str) -> Roster:
    pages = read_table(spark, tables_dir, "roster_pages")
    syncs = materialize(RO.complete_syncs(pages))
    records = RO.roster_records(pages, syncs)
    titles = materialize(RO.detect_title_property(read_table(spark, tables_dir, "roster_meta")))
    return Roster(syncs, records, titles, RO.with_roster_text(records, titles))


def scan_roster_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every complete roster sync."""
    r = load_roster(spark, tables_dir)
    return r.records.select(*SYNC_KEYS, "page_no", "rec_pos", "record_id", "seq", "properties")


def normalize_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster database ids in the hyphenated 8-4-4-4-12 form."""
    meta = read_table(spark, tables_dir, "roster_meta")
    return meta.select("database_id", normalize_id(F.col("database_id")).alias("normalized_id"))


def detect_title_property(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which property holds the record title, per roster database."""
    return RO.detect_title_property(read_table(spark, tables_dir, "roster_meta"))


def roster_schema_patches(spark: SparkSession, tables_dir: str, patches_path: str | None = None) -> DataFrame:
    """Which roster databases lack the flag property, with the change that adds it.
    With ``patches_path`` the changes are written as JSON lines, to be delivered
    before any record update."""
    out = RO.schema_patches(read_table(spark, tables_dir, "roster_meta"))
    if patches_path:
        out.filter(F.col("payload").isNotNull()).select("database_id", "payload").write.mode("overwrite").json(patches_path)
    return out


def extract_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank title text of every roster record."""
    r = load_roster(spark, tables_dir)
    return RO.sync_titles(r.texts).select(*SYNC_KEYS, "page_no", "rec_pos", "record_id", "title")


def roster_table(spark: SparkSession, tables_dir: str, roster_path: str | None = None) -> DataFrame:
    """The roster as a keyed table: title, flag and note of every record.
    With ``roster_path`` it is written as the next version of the table there."""
    r = load_roster(spark, tables_dir)
    out = r.texts.select(*SYNC_KEYS, "seq", "record_id", "title", "flag", "note")
    if roster_path:
        write_next(out, roster_path)
    return out


def distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles of each sync with their first position and count."""
    r = load_roster(spark, tables_dir)
    return RO.first_records(r.texts).select(*SYNC_KEYS, "title", "first_seq", "records")


def roster_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles held by several records of one sync, and the record kept."""
    r = load_roster(spark, tables_dir)
    grouped = RO.sync_titles(r.texts).groupBy(*SYNC_KEYS, "title").agg(
        F.count("*").alias("records"),
        F.array_sort(F.collect_list(F.struct("seq", "record_id"))).alias("_recs"),
        F.min_by("record_id", "seq").alias("kept_record_id"),
    ).filter(F.col("records") >= 2)
    return grouped.select(*SYNC_KEYS, "title", "records",
                          F.transform("_recs", lambda x: x.getField("record_id")).alias("record_ids"),
                          "kept_record_id")


# -- pairing of syncs with snapshot runs --------------------------------------

def _runs(landed: X.Landed) -> DataFrame:
    return landed.both_accepted.select("account_id", "run_id", "run_at")


def paired_syncs(roster: Roster, landed: X.Landed) -> DataFrame:
    """Each usable sync with the account's accepted run whose earliest landing
    is the latest one not after the sync's; syncs without one are dropped."""
    pairs = asof_latest(roster.usable_syncs, _runs(landed), ["account_id"], "sync_at", "run_at", ["run_id"])
    return pairs.filter(F.col("run_id").isNotNull())


def latest_pairs(roster: Roster, landed: X.Landed) -> DataFrame:
    """Latest complete sync of each database with its account's latest
    accepted run, even when that run is later than the sync."""
    syncs = roster.usable_syncs.groupBy("database_id", "account_id").agg(
        F.max_by("sync_id", "sync_at").alias("sync_id"))
    runs = _runs(landed).groupBy("account_id").agg(F.max_by("run_id", "run_at").alias("run_id"))
    return syncs.join(runs, "account_id")


@dataclass
class SyncWork:
    roster: Roster
    landed: X.Landed
    pairs: DataFrame
    snapshot: DataFrame

    @property
    def names(self) -> DataFrame:
        return RO.flag_names(self.pairs, self.snapshot, self.roster.texts)

    @property
    def flags(self) -> DataFrame:
        return RO.flags(self.names)

    @property
    def lookups(self) -> DataFrame:
        return RO.lookup(self.flags, self.roster.texts)

    @property
    def upserts(self) -> DataFrame:
        return RO.upsert(self.lookups, self.roster.texts, self.pairs)


def _work(spark: SparkSession, tables_dir: str, latest: bool) -> SyncWork:
    """Roster, snapshot and sync-run pairs. The roster text and the snapshot
    are each read by several steps of a sync, so they are materialized once
    rather than recomputed from the landed pages per step."""
    roster = load_roster(spark, tables_dir)
    roster.texts = materialize(roster.texts)
    landed = X.land(spark, tables_dir)
    pairs = materialize(latest_pairs(roster, landed) if latest else paired_syncs(roster, landed))
    # Only the paired runs' pages are parsed, and the roster steps read only
    # the debtor names, so amounts and dates are never parsed here.
    snapshot = X.snapshot_from(landed.restricted(pairs.select("account_id", "run_id")))
    return SyncWork(roster, landed, pairs, materialize(snapshot.select("account_id", "run_id", "Nome")))


def flag_delinquent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Sim' for every name of a sync or its paired snapshot that the
    snapshot holds, otherwise 'Não'."""
    return _work(spark, tables_dir, latest=False).flags.select(*SYNC_KEYS, "run_id", "name", "flag")


def union_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct names of each sync and its snapshot, marked by side."""
    return _work(spark, tables_dir, latest=False).names.select(*SYNC_KEYS, "name", "in_snapshot", "in_roster")


def lookup_roster_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each flagged name, the record a sync would update."""
    return _work(spark, tables_dir, latest=False).lookups.select(*SYNC_KEYS, "name", "record_id", "seq")


def upsert_roster(spark: SparkSession, tables_dir: str, roster_path: str | None = None) -> DataFrame:
    """Every paired sync's roster after applying its flags.

    With ``roster_path`` the rows become the next version of the roster table
    there. The version before it stays, and ``parent_version`` names it, 0 for
    none. Databases that lack the flag property get it first: the changes that
    add it are written beside the versions, to ``schema_patches-`` and the number
    of the parent."""
    out = _work(spark, tables_dir, latest=False).upserts.select(
        *SYNC_KEYS, "record_id", "seq", "title", "flag", "note", "action")
    if roster_path:
        parent = latest_version(spark, roster_path)
        roster_schema_patches(spark, tables_dir, f"{roster_path}/schema_patches-{parent:08d}")
        write_next(out.withColumn("parent_version", F.lit(parent)), roster_path)
    return out


def _sync_rows(work: SyncWork) -> DataFrame:
    return work.upserts.select(*SYNC_KEYS, "run_id", "record_id", "title", "flag", "note", "action")


def _outbox(rows: DataFrame, titles: DataFrame) -> DataFrame:
    todo = rows.filter(F.col("action").isin("updated", "created")).join(
        titles.select("database_id", "title_property"), "database_id")
    create = F.col("action") == "created"
    return todo.select(
        "database_id",
        F.when(create, F.lit("create")).otherwise(F.lit("update")).alias("op"),
        "record_id", "title_property",
        RO.payload(F.col("title_property"), F.col("title"), F.col("flag"), F.col("database_id"), create).alias("payload"),
    )


def _summary(work: SyncWork, rows: DataFrame) -> DataFrame:
    texts = work.roster.texts.join(work.pairs.select(*SYNC_KEYS), SYNC_KEYS)
    roster_side = texts.groupBy(*SYNC_KEYS).agg(
        F.count_distinct("title").alias("roster_names"),
        F.count(F.when(F.col("title").isNull(), 1)).alias("blank_records"))
    flag_side = work.flags.groupBy(*SYNC_KEYS).agg(
        F.count("*").alias("compared_names"),
        F.count(F.when(F.col("flag") == RO.FLAG_YES, 1)).alias("sim"),
        F.count(F.when(F.col("flag") == RO.FLAG_NO, 1)).alias("nao"))
    actions = rows.groupBy(*SYNC_KEYS).agg(*[
        F.count(F.when(F.col("action") == a, 1)).alias(a) for a in ("updated", "unchanged", "created")])
    blank_snapshot = work.snapshot.filter(clean_name(F.col("Nome")).isNull()).groupBy("account_id", "run_id").agg(
        F.count("*").alias("blank_rows"))
    base = work.pairs.select(*SYNC_KEYS, "account_id", "run_id")
    out = (base.join(roster_side, SYNC_KEYS, "left").join(flag_side, SYNC_KEYS, "left")
           .join(actions, SYNC_KEYS, "left").join(blank_snapshot, ["account_id", "run_id"], "left"))
    return out.select(*SYNC_KEYS, "run_id", _zero("roster_names").alias("roster_names"),
                      _zero("compared_names").alias("compared_names"), _zero("sim").alias("sim"), _zero("nao").alias("nao"),
                      _zero("updated").alias("updated"), _zero("unchanged").alias("unchanged"), _zero("created").alias("created"),
                      (_zero("blank_rows") + _zero("blank_records")).alias("blank_names"))


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def delinquency_sync(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     snapshot_path: str | None = None) -> DataFrame:
    """Bring each roster up to date from its account's latest snapshot.

    With ``snapshot_path`` the full snapshot of all accepted runs is written
    first. With ``out_dir`` the job also writes, in order: the flag-property
    schema patches, the new roster version, the outbox of update and create
    bodies as JSON lines, and the sync summary."""
    from dunning.sources.sinks import write_snapshot, write_version

    work = _work(spark, tables_dir, latest=True)
    if snapshot_path:
        write_snapshot(X.snapshot_from(work.landed), work.landed.runs, snapshot_path)
    rows = _sync_rows(work)
    if out_dir:
        roster_schema_patches(spark, tables_dir, f"{out_dir}/schema_patches")
        write_version(rows, f"{out_dir}/roster", [*SYNC_KEYS, "run_id"])
        _outbox(rows, work.roster.titles).write.mode("overwrite").json(f"{out_dir}/outbox")
        _summary(work, rows).write.mode("overwrite").parquet(f"{out_dir}/sync_summary")
    return rows


def roster_outbox(spark: SparkSession, tables_dir: str, outbox_path: str | None = None) -> DataFrame:
    """Update and create request bodies of the current sync."""
    work = _work(spark, tables_dir, latest=True)
    out = _outbox(_sync_rows(work), work.roster.titles)
    if outbox_path:
        out.write.mode("overwrite").json(outbox_path)
    return out


def sync_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the current sync of each database compared and did."""
    work = _work(spark, tables_dir, latest=True)
    return _summary(work, _sync_rows(work))


def near_miss_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster titles that match a snapshot name only after folding case,
    accent composition and spacing."""
    work = _work(spark, tables_dir, latest=False)
    names = work.names
    titles = names.filter(F.col("in_roster") & ~F.col("in_snapshot")).select(
        *SYNC_KEYS, F.col("name").alias("title")).withColumn("folded", fold_name(F.col("title")))
    snap = names.filter(F.col("in_snapshot")).select(
        *SYNC_KEYS, F.col("name").alias("snapshot_name")).withColumn("folded", fold_name(F.col("snapshot_name")))
    return titles.join(snap, [*SYNC_KEYS, "folded"]).select(*SYNC_KEYS, "title", "snapshot_name", "folded")


def carry_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes survive only for debtors who recur between snapshots."""
    work = _work(spark, tables_dir, latest=False)
    # Recurrence needs each paired run and the run before it.
    order = ordered_runs(_runs(work.landed))
    paired = order.join(work.pairs.select("account_id", "run_id"), ["account_id", "run_id"], "left_semi")
    needed = paired.select("account_id", "run_id").unionByName(
        paired.select("account_id", F.col("previous_run_id").alias("run_id")).filter(F.col("run_id").isNotNull()))
    snapshot = X.snapshot_from(work.landed.restricted(needed))
    recurring = reconcile(snapshot, _runs(work.landed)).filter(F.col("status") == "recurring").select(
        "account_id", "run_id", F.col("name").alias("title"), F.lit(True).alias("_recurring"))
    recs = work.roster.texts.drop("account_id").join(work.pairs.select(*SYNC_KEYS, "account_id", "run_id"), SYNC_KEYS)
    joined = recs.join(recurring, ["account_id", "run_id", "title"], "left")
    keep = F.coalesce(F.col("_recurring"), F.lit(False))
    return joined.select(*SYNC_KEYS, "seq", "record_id", "title",
                         F.when(keep, F.col("note")).alias("note"),
                         (~keep & F.col("note").isNotNull()).alias("cleared"))


# Reference SQL (DuckDB) for the id normalization, over ``roster_meta``.
NORMALIZE_IDS_SQL = r"""
WITH s AS (SELECT database_id,
  regexp_replace(coalesce(database_id, ''), '^\s+|\s+$', '', 'g') AS t FROM roster_meta),
h AS (SELECT *, regexp_replace(t, '[^0-9a-fA-F]', '', 'g') AS x FROM s)
SELECT database_id,
  CASE WHEN regexp_full_match(t, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN t
       WHEN length(x) = 32 THEN substr(x, 1, 8) || '-' || substr(x, 9, 4) || '-' || substr(x, 13, 4) || '-'
                                || substr(x, 17, 4) || '-' || substr(x, 21, 12)
       ELSE t END AS normalized_id
FROM h
"""
