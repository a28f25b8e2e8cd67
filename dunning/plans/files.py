"""Jobs over the watched-file tables: fingerprints, change detection,
refresh schedules and activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.functions.dates import utc_date
from dunning.functions.text import base_name, folder_name
from dunning.operators import changes as C
from dunning.operators.graph import connected_components
from dunning.sources.files import fingerprints, fingerprints_from_storage
from dunning.sources.tables import read_table

PATH_KEYS = C.PATH_KEYS
# Distinct-count sketch error (relative standard deviation), far inside 5%.
DISTINCT_RSD = 0.01
# Files changing at least this share of all changes are reported as top.
TOP_SHARE = 0.05
TOP_LIMIT = 20
STALE_DAYS = 30


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_observations")


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.detect_changes(_obs(spark, tables_dir))


def _triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.change_digest(_changes(spark, tables_dir), read_table(spark, tables_dir, "watch_list"))


def detect_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content changes of every watched file."""
    return _changes(spark, tables_dir)


def change_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One notice per re-hash scan that found changes."""
    return _triggers(spark, tables_dir)


def debounce_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of notices collapsed into one fire 10 s after the last."""
    return C.debounce(_triggers(spark, tables_dir))


def throttle_refreshes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh fires with a 10 s debounce and a 60 s cooldown."""
    return C.throttle(_triggers(spark, tables_dir))


def unreadable_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches when a watched file could not be read."""
    return C.unreadable_spans(_obs(spark, tables_dir))


def late_observations(spark: SparkSession, tables_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Observations that arrived more than a minute behind earlier rows."""
    late = C.lateness(_obs(spark, tables_dir))
    behind = (F.unix_micros("ahead") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return late.withColumn("behind_seconds", behind).filter(F.col("behind_seconds") > threshold_seconds).select(
        "obs_id", "watch_group", "path", "ts", "ahead", "behind_seconds")


def last_change_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity summary of each watched file."""
    rows = C.with_previous_hash(_obs(spark, tables_dir))
    change = C.is_change()
    return rows.groupBy(*PATH_KEYS).agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("hash").isNull(), 1)).alias("unreadable"),
        F.count(F.when(change, 1)).alias("changes"),
        F.max("ts").alias("last_seen_at"),
        F.max(F.when(change, F.col("ts"))).alias("last_change_at"),
        F.max(F.when(F.col("hash").isNotNull(), F.struct("ts", "obs_id", "hash"))).getField("hash").alias("last_hash"),
    )


def content_reverts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that bring a file back to content it held before."""
    rows = C.with_previous_hash(_obs(spark, tables_dir))
    first_seen = rows.filter(F.col("hash").isNotNull()).groupBy(*PATH_KEYS, "hash").agg(
        F.min(F.struct("ts", "obs_id")).alias("_fs"))
    changes = rows.filter(C.is_change())
    joined = changes.join(first_seen, [*PATH_KEYS, "hash"])
    earlier = (F.col("_fs.ts") < F.col("ts")) | (
        (F.col("_fs.ts") == F.col("ts")) & (F.col("_fs.obs_id") < F.col("obs_id")))
    return joined.filter(earlier).select(
        "obs_id", "watch_group", "path", "ts", "hash", F.col("_fs.ts").alias("first_seen_at"),
        F.col("previous_hash").alias("reverted_from"))


def _fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fingerprints(read_table(spark, tables_dir, "file_contents"))


def fingerprint_files(spark: SparkSession, tables_dir: str, from_storage: bool = False) -> DataFrame:
    """SHA-256 of every watched file's current bytes; null when missing.

    The bytes are those of the ``file_contents`` table or, ``from_storage``,
    of the files themselves, which may have any size."""
    wl = read_table(spark, tables_dir, "watch_list")
    found = fingerprints_from_storage(wl) if from_storage else _fingerprints(spark, tables_dir)
    return wl.join(found.select("path", "hash"), "path", "left").select(
        "watch_group", "position", "path", "hash")


def duplicate_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose current bytes are identical."""
    fp = _fingerprints(spark, tables_dir)
    return fp.groupBy("hash").agg(
        F.count_distinct("path").alias("files"), F.max("length").cast("long").alias("length"),
        F.array_sort(F.collect_set("path")).alias("paths"),
    ).filter(F.col("files") >= 2)


def shared_content_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files linked by ever holding the same content, as connected groups."""
    obs = _obs(spark, tables_dir)
    fp = _fingerprints(spark, tables_dir)
    edges = obs.filter(F.col("hash").isNotNull()).select(F.col("path").alias("node"), F.col("hash").alias("token")) \
        .unionByName(fp.select(F.col("path").alias("node"), F.col("hash").alias("token")))
    nodes = obs.select("path").unionByName(fp.select("path")).distinct().select(
        F.col("path").alias("node"), F.col("path").alias("label"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("label").agg(F.count("*").alias("size"))
    return comp.join(sizes, "label").select(F.col("node").alias("path"), F.col("label").alias("component"), "size")


def fingerprint_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current fingerprint against the last hash the change feed saw."""
    fps = fingerprint_files(spark, tables_dir).filter(F.col("hash").isNotNull()).withColumnRenamed("hash", "fingerprint")
    last = _obs(spark, tables_dir).filter(F.col("hash").isNotNull()).groupBy(*PATH_KEYS).agg(
        F.max(F.struct("ts", "obs_id", "hash")).alias("_last"))
    j = fps.join(last, PATH_KEYS, "left")
    status = (F.when(F.col("_last").isNull(), F.lit("never_observed"))
              .when(F.col("_last.hash") == F.col("fingerprint"), F.lit("match")).otherwise(F.lit("drift")))
    return j.select("watch_group", "position", "path", "fingerprint",
                    F.col("_last.hash").alias("last_observed_hash"), F.col("_last.ts").alias("last_observed_at"),
                    status.alias("status"))


def audit_watch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing folders and missing or unreadable files, per watcher."""
    wl = read_table(spark, tables_dir, "watch_list")
    listing = read_table(spark, tables_dir, "file_listing")
    dirs = listing.filter(F.col("is_dir")).select(F.col("path").alias("target"))
    files = listing.filter(~F.col("is_dir") & F.col("readable")).select(F.col("path").alias("target"))
    folders = wl.select("watch_group", folder_name(F.col("path")).alias("target")).filter(
        F.col("target").isNotNull()).distinct()
    missing_folders = folders.join(dirs, "target", "left_anti").select(
        "watch_group", F.lit("missing_folder").alias("kind"), "target", F.lit(None).cast("string").alias("name"))
    missing_files = wl.select("watch_group", F.col("path").alias("target")).distinct().join(
        files, "target", "left_anti").select(
        "watch_group", F.lit("missing_file").alias("kind"), "target", base_name(F.col("target")).alias("name"))
    return missing_folders.unionByName(missing_files)


def stale_watch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched files without a content change in the 30 days before the
    latest directory listing."""
    listing = read_table(spark, tables_dir, "file_listing")
    ref = listing.select(F.max("listed_at")).scalar()
    last = _changes(spark, tables_dir).groupBy(*PATH_KEYS).agg(F.max("ts").alias("last_change_at"))
    wl = read_table(spark, tables_dir, "watch_list").join(last, PATH_KEYS, "left").withColumn("_ref", ref)
    days = F.floor((F.unix_micros("_ref") - F.unix_micros("last_change_at")) / F.lit(86_400_000_000)).cast("int")
    cutoff = F.col("_ref") - F.expr(f"make_dt_interval({STALE_DAYS}, 0, 0, 0)")
    return wl.filter(F.col("_ref").isNotNull() & (F.col("last_change_at").isNull() | (F.col("last_change_at") < cutoff))) \
        .select("watch_group", "position", "path", "last_change_at", days.alias("days_since"))


def watch_group_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily scans, observations, unreadable reads, changes and refreshes
    per watcher."""
    rows = C.with_previous_hash(_obs(spark, tables_dir))
    obs_days = rows.groupBy("watch_group", utc_date(F.col("ts")).alias("day")).agg(
        F.count_distinct("scan_id").alias("scans"), F.count("*").alias("observations"),
        F.count(F.when(F.col("hash").isNull(), 1)).alias("unreadable"),
        F.count(F.when(C.is_change(), 1)).alias("changes"))
    fires = throttle_refreshes(spark, tables_dir).groupBy(
        "watch_group", utc_date(F.col("fire_at")).alias("day")).agg(F.count("*").alias("fires"))
    out = obs_days.join(fires, ["watch_group", "day"], "full_outer")
    return out.select("watch_group", "day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (
        "scans", "observations", "unreadable", "changes", "fires")])


def approx_changed_paths_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct changed files per UTC day, with exact change counts."""
    ch = _changes(spark, tables_dir)
    return ch.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct(F.struct(*PATH_KEYS), DISTINCT_RSD).alias("paths_approx"),
        F.count("*").alias("changes"))


def approx_top_changed_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that change most often: every file with at least 5% of all
    changes, at most 20. Counts come from a partial (map-side) aggregation,
    so a hot file never lands whole on one task."""
    ch = _changes(spark, tables_dir)
    total = ch.select(F.count("*")).scalar()
    counts = ch.groupBy(*PATH_KEYS).agg(F.count("*").alias("changes_approx"))
    return counts.filter(F.col("changes_approx") >= F.lit(TOP_SHARE) * total).orderBy(
        F.col("changes_approx").desc(), *PATH_KEYS).limit(TOP_LIMIT)


# Reference SQL (DuckDB) over the landed tables registered as views by name.
# Each states what the job above of the same name returns.

_DEDUPED_ORDERED = """
WITH o AS (SELECT DISTINCT obs_id, watch_group, scan_id, path, event, ts, hash FROM file_observations),
s AS (
  SELECT *,
    row_number() OVER w AS rn,
    last_value(hash IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_hash
  FROM o WINDOW w AS (PARTITION BY watch_group, path ORDER BY ts, obs_id)
),
c AS (
  SELECT * FROM s WHERE rn > 1 AND hash IS NOT NULL AND (previous_hash IS NULL OR hash <> previous_hash)
)
"""

DETECT_CHANGES_SQL = _DEDUPED_ORDERED + """
SELECT obs_id, watch_group, scan_id, path, ts, hash, previous_hash FROM c
"""

LAST_CHANGE_PER_PATH_SQL = _DEDUPED_ORDERED + """
SELECT s.watch_group, s.path, count(*) AS rows, count(*) FILTER (WHERE s.hash IS NULL) AS unreadable,
  count(c.obs_id) AS changes, max(s.ts) AS last_seen_at, max(c.ts) AS last_change_at,
  arg_max(s.hash, (s.ts, s.obs_id)) FILTER (WHERE s.hash IS NOT NULL) AS last_hash
FROM s LEFT JOIN c ON s.obs_id = c.obs_id
GROUP BY s.watch_group, s.path
"""

UNREADABLE_SPANS_SQL = """
WITH o AS (SELECT DISTINCT obs_id, watch_group, scan_id, path, event, ts, hash FROM file_observations),
s AS (
  SELECT *, count(hash) OVER (PARTITION BY watch_group, path ORDER BY ts, obs_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ok_before,
         lead(ts) OVER (PARTITION BY watch_group, path ORDER BY ts, obs_id) AS next_ts
  FROM o
)
SELECT watch_group, path, arg_min(obs_id, (ts, obs_id)) AS start_obs_id, min(ts) AS started_at,
  max(ts) AS ended_at, count(*) AS rows, arg_max(next_ts, (ts, obs_id)) AS recovered_at
FROM s WHERE hash IS NULL
GROUP BY watch_group, path, ok_before
"""

LATE_OBSERVATIONS_SQL = """
WITH o AS (SELECT DISTINCT obs_id, watch_group, scan_id, path, event, ts, hash FROM file_observations),
a AS (SELECT *, max(ts) OVER (ORDER BY obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead FROM o)
SELECT obs_id, watch_group, path, ts, ahead, (epoch_us(ahead) - epoch_us(ts)) / 1e6 AS behind_seconds
FROM a WHERE (epoch_us(ahead) - epoch_us(ts)) / 1e6 > 60
"""

CHANGE_DIGEST_SQL = _DEDUPED_ORDERED + """,
p AS (SELECT watch_group, path, min(position) AS position FROM watch_list GROUP BY watch_group, path),
d AS (SELECT DISTINCT c.watch_group, c.scan_id, c.path, coalesce(p.position, 2147483647) AS position,
        regexp_extract(c.path, '([^/\\\\]*)$', 1) AS name
      FROM c LEFT JOIN p ON c.watch_group = p.watch_group AND c.path = p.path)
SELECT d.watch_group, d.scan_id, t.noticed_at, count(*) AS files,
  'Mudança detectada:' || string_agg(name, ', ' ORDER BY position, path) AS message
FROM d JOIN (SELECT watch_group, scan_id, max(ts) AS noticed_at FROM c GROUP BY ALL) t
  ON d.watch_group = t.watch_group AND d.scan_id = t.scan_id
GROUP BY d.watch_group, d.scan_id, t.noticed_at
"""

AUDIT_WATCH_LIST_SQL = """
WITH w AS (SELECT DISTINCT watch_group, path FROM watch_list),
f AS (SELECT DISTINCT watch_group, regexp_extract(path, '^(.*)[/\\\\][^/\\\\]*$', 1) AS target
      FROM w WHERE regexp_matches(path, '[/\\\\]'))
SELECT watch_group, 'missing_folder' AS kind, target, NULL::VARCHAR AS name FROM f
WHERE target NOT IN (SELECT path FROM file_listing WHERE is_dir)
UNION ALL
SELECT watch_group, 'missing_file', path, regexp_extract(path, '([^/\\\\]*)$', 1) FROM w
WHERE path NOT IN (SELECT path FROM file_listing WHERE NOT is_dir AND readable)
"""

STALE_WATCH_FILES_SQL = _DEDUPED_ORDERED + """,
r AS (SELECT max(listed_at) AS ref FROM file_listing),
l AS (SELECT watch_group, path, max(ts) AS last_change_at FROM c GROUP BY ALL)
SELECT w.watch_group, w.position, w.path, l.last_change_at,
  CAST(floor((epoch_us(r.ref) - epoch_us(l.last_change_at)) / 86400000000) AS INTEGER) AS days_since
FROM watch_list w CROSS JOIN r LEFT JOIN l ON w.watch_group = l.watch_group AND w.path = l.path
WHERE r.ref IS NOT NULL AND (l.last_change_at IS NULL OR l.last_change_at < r.ref - INTERVAL 30 DAY)
"""

FINGERPRINT_FILES_SQL = """
SELECT w.watch_group, w.position, w.path, c.hash
FROM watch_list w LEFT JOIN (SELECT path, sha256(content) AS hash FROM file_contents) c ON w.path = c.path
"""

DUPLICATE_FILE_CONTENTS_SQL = """
SELECT sha256(content) AS hash, count(DISTINCT path) AS files, max(octet_length(content)) AS length,
  list_sort(list(DISTINCT path)) AS paths
FROM file_contents GROUP BY 1 HAVING count(DISTINCT path) >= 2
"""

FINGERPRINT_DRIFT_SQL = """
WITH l AS (SELECT watch_group, path, arg_max(hash, (ts, obs_id)) AS h, max(ts) AS t
           FROM file_observations WHERE hash IS NOT NULL GROUP BY ALL)
SELECT w.watch_group, w.position, w.path, c.hash AS fingerprint, l.h AS last_observed_hash, l.t AS last_observed_at,
  CASE WHEN l.h IS NULL THEN 'never_observed' WHEN l.h = c.hash THEN 'match' ELSE 'drift' END AS status
FROM watch_list w JOIN (SELECT path, sha256(content) AS hash FROM file_contents) c ON w.path = c.path
LEFT JOIN l ON l.watch_group = w.watch_group AND l.path = w.path
"""

CONTENT_REVERTS_SQL = _DEDUPED_ORDERED + """,
f AS (SELECT watch_group, path, hash, min((ts, obs_id)) AS first FROM s WHERE hash IS NOT NULL GROUP BY ALL)
SELECT c.obs_id, c.watch_group, c.path, c.ts, c.hash, f.first[1] AS first_seen_at, c.previous_hash AS reverted_from
FROM c JOIN f ON c.watch_group = f.watch_group AND c.path = f.path AND c.hash = f.hash
WHERE f.first < (c.ts, c.obs_id)
"""

DEBOUNCE_CHANGES_SQL = _DEDUPED_ORDERED + """,
t AS (SELECT watch_group, scan_id, max(ts) AS noticed_at FROM c GROUP BY ALL),
g AS (SELECT *, CASE WHEN lag(noticed_at) OVER w IS NULL
                      OR noticed_at > lag(noticed_at) OVER w + INTERVAL 10 SECOND THEN 1 ELSE 0 END AS start
      FROM t WINDOW w AS (PARTITION BY watch_group ORDER BY noticed_at, scan_id)),
b AS (SELECT *, sum(start) OVER (PARTITION BY watch_group ORDER BY noticed_at, scan_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst FROM g)
SELECT watch_group, max(noticed_at) + INTERVAL 10 SECOND AS fire_at, min(noticed_at) AS first_trigger_at,
  count(*) AS triggers
FROM b GROUP BY watch_group, burst
"""

_THROTTLE_CTES = _DEDUPED_ORDERED.replace("WITH o AS", "WITH RECURSIVE o AS", 1) + """,
t AS (SELECT watch_group, noticed_at,
        row_number() OVER (PARTITION BY watch_group ORDER BY noticed_at, scan_id) AS rn
      FROM (SELECT watch_group, scan_id, max(ts) AS noticed_at FROM c GROUP BY ALL)),
r AS (
  SELECT watch_group, rn, CAST(NULL AS TIMESTAMPTZ) AS last_fire, noticed_at + INTERVAL 10 SECOND AS pending,
    noticed_at AS first, 1 AS n, CAST(NULL AS TIMESTAMPTZ) AS fire_at, CAST(NULL AS TIMESTAMPTZ) AS fire_first,
    CAST(NULL AS BIGINT) AS fire_n
  FROM t WHERE rn = 1
  UNION ALL
  SELECT t.watch_group, t.rn,
    CASE WHEN t.noticed_at > r.pending THEN r.pending ELSE r.last_fire END,
    CASE WHEN (CASE WHEN t.noticed_at > r.pending THEN r.pending ELSE r.last_fire END) IS NULL
         THEN t.noticed_at + INTERVAL 10 SECOND
         ELSE greatest(t.noticed_at + INTERVAL 10 SECOND,
                       (CASE WHEN t.noticed_at > r.pending THEN r.pending ELSE r.last_fire END) + INTERVAL 60 SECOND) END,
    CASE WHEN t.noticed_at > r.pending THEN t.noticed_at ELSE r.first END,
    CASE WHEN t.noticed_at > r.pending THEN 1 ELSE r.n + 1 END,
    CASE WHEN t.noticed_at > r.pending THEN r.pending END,
    CASE WHEN t.noticed_at > r.pending THEN r.first END,
    CASE WHEN t.noticed_at > r.pending THEN r.n END
  FROM r JOIN t ON t.watch_group = r.watch_group AND t.rn = r.rn + 1
),
fires AS (
  SELECT watch_group, fire_at, fire_first AS first_trigger_at, fire_n AS triggers FROM r WHERE fire_at IS NOT NULL
  UNION ALL
  SELECT watch_group, pending, first, n FROM r
  WHERE (watch_group, rn) IN (SELECT watch_group, max(rn) FROM t GROUP BY ALL)
)
"""

THROTTLE_REFRESHES_SQL = _THROTTLE_CTES + """
SELECT watch_group, fire_at, first_trigger_at, triggers FROM fires
"""

WATCH_GROUP_ACTIVITY_SQL = _THROTTLE_CTES + """,
obs_days AS (
  SELECT s.watch_group, CAST(timezone('UTC', s.ts) AS DATE) AS day, count(DISTINCT s.scan_id) AS scans,
    count(*) AS observations, count(*) FILTER (WHERE s.hash IS NULL) AS unreadable, count(c.obs_id) AS changes
  FROM s LEFT JOIN c ON s.obs_id = c.obs_id GROUP BY ALL),
fire_days AS (SELECT watch_group, CAST(timezone('UTC', fire_at) AS DATE) AS day, count(*) AS fires FROM fires GROUP BY ALL)
SELECT coalesce(o.watch_group, f.watch_group) AS watch_group, coalesce(o.day, f.day) AS day,
  coalesce(o.scans, 0) AS scans, coalesce(o.observations, 0) AS observations,
  coalesce(o.unreadable, 0) AS unreadable, coalesce(o.changes, 0) AS changes, coalesce(f.fires, 0) AS fires
FROM obs_days o FULL OUTER JOIN fire_days f ON o.watch_group = f.watch_group AND o.day = f.day
"""

APPROX_TOP_CHANGED_PATHS_SQL = _DEDUPED_ORDERED + """,
k AS (SELECT watch_group, path, count(*) AS changes_approx FROM c GROUP BY ALL)
SELECT watch_group, path, changes_approx FROM k
WHERE changes_approx >= 0.05 * (SELECT count(*) FROM c)
ORDER BY changes_approx DESC, watch_group, path LIMIT 20
"""
