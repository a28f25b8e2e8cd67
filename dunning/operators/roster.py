"""Roster operators: page scan, title detection, title and flag text,
delinquency flags, record lookup and the upsert."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunning.functions.ids import normalize_id
from dunning.functions.text import clean_name

SYNC_KEYS = ["database_id", "sync_id"]

# Roster property names used by the delinquency workflow.
FLAG_PROPERTY = "Inadimplente?"
NOTE_PROPERTY = "Observações"
# Flag values written to the roster.
FLAG_YES = "Sim"
FLAG_NO = "Não"

ROSTER_BODY = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    ]))),
    T.StructField("has_more", T.BooleanType()),
])
_FRAGMENTS = T.ArrayType(T.StructType([T.StructField("plain_text", T.StringType())]))
_HAS_MORE = T.StructType([T.StructField("has_more", T.BooleanType())])


def _size_or_null(arr: Column) -> Column:
    """Array length, null for a null array whatever the sizeOfNull setting."""
    return F.when(arr.isNotNull(), F.size(arr))


def _size_or_zero(arr: Column) -> Column:
    return F.coalesce(_size_or_null(arr), F.lit(0))


def complete_syncs(pages: DataFrame) -> DataFrame:
    """Complete syncs with their stop page and earliest landing.

    The stop page is the lowest page whose ``has_more`` is false, null or
    absent; a sync is complete when every page from 1 to it landed with a
    single body. Works on one small summary row per page."""
    more = F.from_json("body", _HAS_MORE).getField("has_more")
    h1, h2 = F.xxhash64("body"), F.hash("body")
    summary = pages.groupBy(*SYNC_KEYS, "page_no").agg(
        F.max(~F.coalesce(more, F.lit(False))).alias("stops"),
        ((F.min(h1) == F.max(h1)) & (F.min(h2) == F.max(h2))).alias("single"),
        F.min("fetched_at").alias("first_at"),
    )
    stops = summary.groupBy(*SYNC_KEYS).agg(
        F.min(F.when(F.col("stops"), F.col("page_no"))).alias("stop_page"),
        F.min("first_at").alias("sync_at"),
    ).filter(F.col("stop_page").isNotNull())
    good = summary.join(stops, SYNC_KEYS).filter(
        (F.col("page_no") >= 1) & (F.col("page_no") <= F.col("stop_page")) & F.col("single")
    ).groupBy(*SYNC_KEYS).agg(F.count("*").alias("good_pages"))
    return stops.join(good, SYNC_KEYS).filter(F.col("good_pages") == F.col("stop_page")).drop("good_pages")


def roster_records(pages: DataFrame, syncs: DataFrame) -> DataFrame:
    """One row per record on pages 1 to the stop page of complete syncs,
    with ``seq``, its 1-based rank within the sync by page then position.

    ``seq`` is a per-page offset (a running sum over one row per page) plus
    the position on the page, so records are never windowed per sync."""
    bodies = (
        pages.join(syncs.select(*SYNC_KEYS, "stop_page", "sync_at"), SYNC_KEYS)
        .filter((F.col("page_no") >= 1) & (F.col("page_no") <= F.col("stop_page")))
        .dropDuplicates([*SYNC_KEYS, "page_no"])
        .select(*SYNC_KEYS, "page_no", "sync_at", F.from_json("body", ROSTER_BODY).getField("results").alias("results"))
    )
    counts = bodies.select(*SYNC_KEYS, "page_no", _size_or_zero(F.col("results")).alias("n"))
    w = Window.partitionBy(*SYNC_KEYS).orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0))).drop("n")
    records = bodies.select(*SYNC_KEYS, "page_no", "sync_at",
                            F.posexplode("results").alias("rec_pos", "rec"))
    return records.join(offsets, [*SYNC_KEYS, "page_no"]).select(
        *SYNC_KEYS, "page_no", F.col("rec_pos").cast("int"), F.col("rec.id").alias("record_id"),
        (F.col("offset") + F.col("rec_pos") + 1).cast("int").alias("seq"),
        F.coalesce(F.col("rec.properties"), F.create_map().cast("map<string,string>")).alias("properties"),
        "sync_at",
    )


def _first_entry(entries: Column, pred) -> Column:
    return F.try_element_at(F.filter(entries, pred), F.lit(1)).getField("key")


def detect_title_property(meta: DataFrame, *keep: str) -> DataFrame:
    """Title property per database: from the schema, else a sample record,
    else the configured override; null when none gives a name. Columns named
    in ``keep`` follow."""
    props = F.map_entries(F.from_json(F.get_json_object("meta", "$.properties"), "map<string,string>"))
    by_schema = _first_entry(props, lambda e: (F.get_json_object(e["value"], "$.type") == "title")
                             | F.coalesce(F.array_contains(F.json_object_keys(e["value"]), "title"), F.lit(False)))
    first_record = F.try_element_at(
        F.from_json("sample", "struct<results: array<struct<properties: map<string,string>>>>").getField("results"),
        F.lit(1))
    sample_props = F.map_entries(first_record.getField("properties"))
    by_sample = _first_entry(sample_props, lambda e: F.json_array_length(F.get_json_object(e["value"], "$.title")).isNotNull()
                             & F.ltrim(e["value"]).startswith("{"))
    return meta.select(
        normalize_id(F.col("database_id")).alias("database_id"), "account_id",
        F.coalesce(by_schema, by_sample, F.col("override")).alias("title_property"),
        F.when(by_schema.isNotNull(), F.lit("schema")).when(by_sample.isNotNull(), F.lit("sample"))
        .when(F.col("override").isNotNull(), F.lit("override")).alias("source"), *keep,
    )


def fragments_text(value: Column, key: str) -> Column:
    """Joined ``plain_text`` of a property's fragment list, where the property
    value (JSON text) is an object holding ``key`` or a bare list. Null for
    any other shape."""
    v = F.ltrim(value)
    inner = F.get_json_object(value, f"$.{key}")
    frags = (F.when(v.startswith("["), value)
             .when(v.startswith("{") & F.ltrim(inner).startswith("["), inner))
    parsed = F.from_json(frags, _FRAGMENTS)
    return F.array_join(F.transform(parsed, lambda x: F.coalesce(x.getField("plain_text"), F.lit(""))), "")


def with_roster_text(records: DataFrame, titles: DataFrame) -> DataFrame:
    """Adds ``raw_title`` (joined title fragments), ``title`` (stripped, null
    when blank), ``flag`` and ``note`` to records of databases with a title
    property; records of other databases are dropped."""
    tp = titles.filter(F.col("title_property").isNotNull()).select("database_id", "title_property", "account_id")
    recs = records.withColumn("database_id", normalize_id(F.col("database_id")))
    joined = recs.join(tp, "database_id")
    raw = fragments_text(F.try_element_at(F.col("properties"), F.col("title_property")), "title")

    def rich(name: str) -> Column:
        text = fragments_text(F.try_element_at(F.col("properties"), F.lit(name)), "rich_text")
        v = F.from_json(F.try_element_at(F.col("properties"), F.lit(name)), "struct<rich_text: array<string>>")
        bare = F.from_json(F.try_element_at(F.col("properties"), F.lit(name)), "array<string>")
        n = F.coalesce(_size_or_null(v.getField("rich_text")), _size_or_null(bare))
        return F.when(n > 0, text)

    return joined.withColumn("raw_title", raw).withColumns({
        "title": clean_name(F.col("raw_title")),
        "flag": rich(FLAG_PROPERTY),
        "note": rich(NOTE_PROPERTY),
    })


def sync_titles(texts: DataFrame) -> DataFrame:
    """Non-blank stripped titles with their record and seq."""
    return texts.filter(F.col("title").isNotNull())


def first_records(texts: DataFrame) -> DataFrame:
    """Per sync and title: the record with the lowest seq and the count."""
    return sync_titles(texts).groupBy(*SYNC_KEYS, "title").agg(
        F.min("seq").alias("first_seq"),
        F.min_by("record_id", "seq").alias("first_record_id"),
        F.count("*").alias("records"),
    )


def flag_names(pairs: DataFrame, snapshot: DataFrame, texts: DataFrame) -> DataFrame:
    """Names of each paired sync and snapshot with ``in_snapshot`` and
    ``in_roster``. ``pairs`` holds (database_id, sync_id, account_id,
    run_id). Names are stripped; blanks are dropped."""
    snap_names = (snapshot.select("account_id", "run_id", clean_name(F.col("Nome")).alias("name"))
                  .filter(F.col("name").isNotNull()).distinct())
    from_snapshot = snap_names.join(pairs, ["account_id", "run_id"]).select(
        *SYNC_KEYS, "run_id", "name", F.lit(True).alias("s"), F.lit(False).alias("r"))
    from_roster = sync_titles(texts).select(*SYNC_KEYS, F.col("title").alias("name")).distinct().join(
        pairs.select(*SYNC_KEYS, "run_id"), SYNC_KEYS).select(
        *SYNC_KEYS, "run_id", "name", F.lit(False).alias("s"), F.lit(True).alias("r"))
    return from_snapshot.unionByName(from_roster).groupBy(*SYNC_KEYS, "run_id", "name").agg(
        F.max("s").alias("in_snapshot"), F.max("r").alias("in_roster"))


def flags(names: DataFrame) -> DataFrame:
    return names.select(*SYNC_KEYS, "run_id", "name",
                        F.when(F.col("in_snapshot"), F.lit(FLAG_YES)).otherwise(F.lit(FLAG_NO)).alias("flag"))


def lookup(flagged: DataFrame, texts: DataFrame) -> DataFrame:
    """Each flagged name with the first record of its sync whose stripped
    title equals it (record_id and seq null when none)."""
    first = first_records(texts).select(*SYNC_KEYS, F.col("title").alias("name"),
                                        F.col("first_record_id").alias("record_id"), F.col("first_seq").alias("seq"))
    return flagged.join(first, [*SYNC_KEYS, "name"], "left")


def upsert(looked_up: DataFrame, texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """New roster version per sync: matched records take the name and flag
    ('updated' or 'unchanged'), other records are 'untouched', names without
    a record are 'created'. Nothing is deleted and notes never change. Every
    sync of ``pairs`` keeps its records, also one without any name."""
    syncs = pairs.select(*SYNC_KEYS, "run_id").distinct()
    recs = texts.join(syncs, SYNC_KEYS)
    matches = looked_up.filter(F.col("seq").isNotNull()).select(
        *SYNC_KEYS, "seq", F.col("name").alias("_name"), F.col("flag").alias("_flag"))
    joined = recs.join(matches, [*SYNC_KEYS, "seq"], "left")
    matched = F.col("_name").isNotNull()
    same = F.col("raw_title").eqNullSafe(F.col("_name")) & F.col("flag").eqNullSafe(F.col("_flag"))
    existing = joined.select(
        *SYNC_KEYS, "run_id", "record_id", "seq",
        F.when(matched, F.col("_name")).otherwise(F.col("title")).alias("title"),
        F.when(matched, F.col("_flag")).otherwise(F.col("flag")).alias("flag"),
        "note",
        F.when(matched & same, F.lit("unchanged")).when(matched, F.lit("updated"))
        .otherwise(F.lit("untouched")).alias("action"),
    )
    created = looked_up.filter(F.col("seq").isNull()).select(
        *SYNC_KEYS, "run_id", F.lit(None).cast("string").alias("record_id"), F.lit(None).cast("int").alias("seq"),
        F.col("name").alias("title"), "flag", F.lit(None).cast("string").alias("note"), F.lit("created").alias("action"))
    return existing.unionByName(created)


def schema_patches(meta: DataFrame) -> DataFrame:
    """Databases with a title property, whether their schema has the flag
    property, and the schema change that adds it as rich text where it is
    missing. An existing property of any type is left as it is."""
    props = F.from_json(F.get_json_object("meta", "$.properties"), "map<string,string>")
    has_flag = F.coalesce(F.array_contains(F.map_keys(props), FLAG_PROPERTY), F.lit(False))
    change = json.dumps({"properties": {FLAG_PROPERTY: {"rich_text": {}}}}, ensure_ascii=False)
    return detect_title_property(meta, "meta").filter(F.col("title_property").isNotNull()).select(
        "database_id", has_flag.alias("has_flag"), F.when(~has_flag, F.lit(change)).alias("payload"))


def _text_list(c: Column) -> Column:
    return F.array(F.struct(F.struct(c.alias("content")).alias("text")))


def _unwrap(json_object: Column) -> Column:
    """Members of a JSON object text without its outer braces."""
    return F.regexp_replace(json_object, r"^\{|\}$", "")


def payload(title_property: Column, title: Column, flag: Column, database_id: Column, create: Column) -> Column:
    """Request body of an update or create as JSON text:
    {TITLE: {"title": [...]}, "Inadimplente?": {"rich_text": [...]}} and, for a
    create, "parent": {"database_id": ID}. The title property name is data,
    so the members are rendered separately and spliced into one object."""
    title_part = F.to_json(F.create_map(title_property, F.struct(_text_list(title).alias("title"))))
    flag_part = F.to_json(F.create_map(F.lit(FLAG_PROPERTY), F.struct(_text_list(flag).alias("rich_text"))))
    parent = F.to_json(F.struct(F.struct(database_id.alias("database_id")).alias("parent")))
    return F.concat(F.lit("{"), _unwrap(title_part), F.lit(","), _unwrap(flag_part),
                    F.when(create, F.concat(F.lit(","), _unwrap(parent))).otherwise(F.lit("")), F.lit("}"))
