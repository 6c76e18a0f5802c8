"""Configuration documents: sites and dashboard annotations.

``site_docs`` holds whole JSON documents with a version.  A sites document
is ``{"sites": {name: block}}``; an annotations document is
``{"all_day_timezone", "annotations": [entry, ...]}``.  Documents are parsed
as VARIANT and exploded to one row per site or entry, so validation, merging
and resolution are ordinary DataFrame expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.functions.jsonpath import is_array, is_number, is_object, is_string
from sitepulse.functions.jsontext import without_keys
from sitepulse.functions.timeutil import ts_lit
from sitepulse.operators.latest import newest_row
from sitepulse.plans.common import overlapping
from sitepulse.plans.water import valid_zone
from sitepulse.scope import DEFAULT_SCOPE, Scope
from sitepulse.streaming.runner import ship_package
from sitepulse.sources.tables import Tables
from sitepulse.sources.versions import loaded, merged, store_at

# Integration blocks a site may configure, in the order they are listed.
INTEGRATIONS = [
    "openweather", "tempest", "enphase", "enphase_local", "tesla",
    "flume", "rachio", "tankutility", "iaqualink", "span",
]
# Keys removed from configuration blocks before they are shown, at any depth.
CREDENTIAL_KEYS = ["token", "password", "api_key", "secret"]
# Zone of all-day annotations when neither the entry nor the document names one.
DEFAULT_ALL_DAY_ZONE = "America/New_York"
# Coordinates and capacity count as changed only beyond this difference.
MERGE_TOLERANCE = 0.0001

RANGE = Scope(start=DEFAULT_SCOPE.start, end=DEFAULT_SCOPE.end)


def _g(v: Column, path: str, typ: str = "variant") -> Column:
    return F.try_variant_get(v, path, typ)


def _present(v: Column, key: str) -> Column:
    return _g(v, f"$.{key}").isNotNull()


# ---------------------------------------------------------------- sites documents


def site_blocks(docs: DataFrame) -> DataFrame:
    """One row per (sites document, site name) with the site's block as VARIANT."""
    d = docs.where(F.col("kind") == "sites").withColumn("__v", F.try_parse_json("body"))
    return d.select(
        "doc_id", "version", "loaded_at",
        F.explode(_g(F.col("__v"), "$.sites", "map<string,variant>")).alias("name", "block"),
    )


def latest_doc(docs: DataFrame, kind: str) -> DataFrame:
    """The newest document of a kind (greatest version, then load time, then id)."""
    d = docs.where(F.col("kind") == kind)
    return newest_row(
        d.withColumn("__k", F.lit(1)), ["__k"],
        [F.col("version").desc(), F.col("loaded_at").desc(), F.col("doc_id").desc()],
    ).drop("__k")


def _both_numbers(obj: Column) -> Column:
    return is_object(obj) & is_number(_g(obj, "$.latitude")) & is_number(_g(obj, "$.longitude"))


def coordinates(block: Column) -> tuple[Column, Column]:
    """Latitude and longitude from ``openweather``, else ``location``, when both are numbers."""
    ow, loc = _g(block, "$.openweather"), _g(block, "$.location")
    lat = F.when(_both_numbers(ow), _g(ow, "$.latitude", "double")).when(_both_numbers(loc), _g(loc, "$.latitude", "double"))
    lon = F.when(_both_numbers(ow), _g(ow, "$.longitude", "double")).when(_both_numbers(loc), _g(loc, "$.longitude", "double"))
    return lat, lon


def _all_items(arr: Column, pred) -> Column:
    return F.forall(F.coalesce(_g(arr, "$", "array<variant>"), F.array().cast("array<variant>")), pred)


def first_broken_rule(block: Column) -> Column:
    """The first rule a site block breaks, or null when it is valid.

    A numeric string is not a number; ``present`` means the key exists.
    """
    b = block
    cap = _g(b, "$.capacity_kw")
    loc, ow, tempest = _g(b, "$.location"), _g(b, "$.openweather"), _g(b, "$.tempest")
    site_ids = _g(b, "$.tesla.site_ids")
    gateways, panels = _g(b, "$.enphase_local.gateways"), _g(b, "$.span.panels")
    return (
        F.when(~is_object(b), F.lit("not_object"))
        .when(~is_number(cap) | (_g(cap, "$", "double") < 0), F.lit("capacity"))
        .when(_present(b, "timezone") & ~is_string(_g(b, "$.timezone")), F.lit("timezone"))
        .when(_present(b, "location") & ~_both_numbers(loc), F.lit("location"))
        .when(_present(b, "openweather") & ~_both_numbers(ow), F.lit("openweather"))
        .when(_present(b, "tempest") & ~is_string(_g(tempest, "$.station_id")), F.lit("tempest"))
        .when(
            _present(b, "tesla") & (~is_array(site_ids) | (F.size(_g(site_ids, "$", "array<variant>")) == 0)),
            F.lit("tesla"),
        )
        .when(
            _present(b, "enphase_local")
            & (~is_array(gateways) | ~_all_items(gateways, lambda i: is_string(_g(i, "$.serial")))),
            F.lit("enphase_local"),
        )
        .when(
            _present(b, "span") & (~is_array(panels) | ~_all_items(panels, lambda i: is_string(_g(i, "$.host")))),
            F.lit("span"),
        )
    )


def validate_sites(spark: SparkSession, root: str) -> DataFrame:
    """The first rule each site breaks in each sites document; valid sites give no row."""
    blocks = site_blocks(Tables(spark, root).read("site_docs"))
    return blocks.select("doc_id", "name", first_broken_rule(F.col("block")).alias("rule")).where(F.col("rule").isNotNull())


def load_sites(spark: SparkSession, root: str) -> DataFrame:
    """Each sites document as one row per configured site."""
    blocks = site_blocks(Tables(spark, root).read("site_docs"))
    b = F.col("block")
    obj = is_object(b)
    lat, lon = coordinates(b)
    present = F.filter(F.array(*[F.when(_present(b, k), F.lit(k)) for k in sorted(INTEGRATIONS)]), lambda x: x.isNotNull())
    return blocks.select(
        "doc_id", "name", "version", "loaded_at",
        obj.alias("is_object"),
        F.when(obj & is_number(_g(b, "$.capacity_kw")), _g(b, "$.capacity_kw", "double")).alias("capacity_kw"),
        F.when(obj & is_string(_g(b, "$.timezone")), _g(b, "$.timezone", "string")).alias("timezone"),
        F.when(obj, lat).alias("latitude"),
        F.when(obj, lon).alias("longitude"),
        F.when(obj, present).alias("integrations"),
    )


def valid_latest_sites(t: Tables) -> DataFrame:
    """Valid site blocks of the latest sites document."""
    blocks = site_blocks(latest_doc(t.read("site_docs"), "sites"))
    return blocks.where(first_broken_rule(F.col("block")).isNull())


def _integration_rows(sites: DataFrame) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(k).alias("integration"), _g(F.col("block"), f"$.{k}").alias("cfg")) for k in INTEGRATIONS])
    return sites.select("*", F.inline(entries)).where(F.col("cfg").isNotNull())


def site_integrations(spark: SparkSession, root: str) -> DataFrame:
    """Per valid site of the latest document and configured integration, its device count."""
    rows = _integration_rows(valid_latest_sites(Tables(spark, root)))
    lists = {"enphase_local": "$.gateways", "tesla": "$.site_ids", "span": "$.panels"}
    devices = F.lit(1)
    for k, path in lists.items():
        devices = F.when(F.col("integration") == k, F.size(_g(F.col("cfg"), path, "array<variant>"))).otherwise(devices)
    return rows.select("name", "integration", devices.cast("int").alias("devices"))


def site_configs(spark: SparkSession, root: str, integration: str | None = None) -> DataFrame:
    """Integration settings per known site, or those of one integration, as compact JSON with credentials removed.

    Every integration that a document lists is enabled.
    """
    ship_package(spark)
    t = Tables(spark, root)
    rows = _integration_rows(valid_latest_sites(t)).join(
        t.sites.withColumnRenamed("site", "name"), "name"
    )
    if integration is not None:
        rows = rows.where(F.col("integration") == integration)
    return rows.select(
        "location_id", "name", "integration", F.lit(True).alias("enabled"),
        without_keys(F.to_json("cfg"), CREDENTIAL_KEYS).alias("config"),
    )


def _changed(new: Column, old: Column) -> Column:
    return (new.isNull() != old.isNull()) | F.coalesce(F.abs(new - old) > MERGE_TOLERANCE, F.lit(False))


def configured_sites(t: Tables) -> DataFrame:
    """Name, coordinates and capacity of every site in the latest valid document."""
    lat, lon = coordinates(F.col("block"))
    return valid_latest_sites(t).select(
        "name", lat.alias("n_lat"), lon.alias("n_lon"), _g(F.col("block"), "$.capacity_kw", "double").alias("n_cap")
    )


def site_changes(locations: DataFrame, configured: DataFrame) -> DataFrame:
    """``locations`` with the configured sites merged in by exact name, and what happened to each row (``action``).

    New names are inserted; known names change only when a coordinate or the
    capacity moved by more than the tolerance or changed nullness; timezone
    is never copied; locations absent from the document stay as they are.
    """
    j = locations.withColumn("__known", F.lit(True)).join(configured.withColumn("__doc", F.lit(True)), "name", "full_outer")
    changed = _changed(F.col("n_lat"), F.col("latitude")) | _changed(F.col("n_lon"), F.col("longitude")) | _changed(F.col("n_cap"), F.col("capacity_kw"))
    action = (
        F.when(F.col("__known").isNull(), F.lit("insert"))
        .when(F.col("__doc").isNotNull() & changed, F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    j = j.withColumn("action", action)
    take_new = F.col("action") != "unchanged"
    return j.withColumns({
        "latitude": F.when(take_new, F.col("n_lat")).otherwise(F.col("latitude")),
        "longitude": F.when(take_new, F.col("n_lon")).otherwise(F.col("longitude")),
        "capacity_kw": F.when(take_new, F.col("n_cap")).otherwise(F.col("capacity_kw")),
    }).select(*locations.columns, "action")


def merged_locations(locations: DataFrame, configured: DataFrame, now: dt.datetime) -> DataFrame:
    """The location table after the merge.

    Known sites keep their id and creation time; new ones are numbered after
    the greatest id, in the order of their names.
    """
    changes, stamp = site_changes(locations, configured), ts_lit(now)
    greatest = locations.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = changes.where("action = 'insert'").withColumns({
        "id": F.lit(greatest) + F.row_number().over(Window.orderBy("name")),  # new sites of one document: a few rows
        "created_at": stamp, "updated_at": stamp,
    })
    updated = F.when(F.col("action") == "update", stamp).otherwise(F.col("updated_at"))
    known = changes.where("action != 'insert'").withColumn("updated_at", updated)
    return known.unionByName(new).select(*locations.columns)


def merge_sites(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Upsert the latest valid site configuration into locations; what happened to each site.

    The table is published below ``base`` (a new folder in the shared work
    folder by default), where it is loaded first if the folder has none.
    """
    t, store = Tables(spark, root), store_at(spark, base, "sites")
    configured, now = configured_sites(t), dt.datetime.now(dt.timezone.utc)
    loaded(store, "locations", t.read("locations"))
    before, _ = merged(store, "locations", lambda locations: merged_locations(locations, configured, now))
    return site_changes(before, configured).select("name", "latitude", "longitude", "capacity_kw", "timezone", "action")


def configured_panels(t: Tables) -> DataFrame:
    """(panel_serial, n_name, n_loc) of every panel that was polled.

    A panel's site is that of its latest payload; its new name is the name of
    the site's only configured panel when the site lists exactly one.
    """
    seen = (
        t.read("payloads").where(F.col("integration") == "span").where(F.col("device_id").isNotNull())
        .join(t.sites, "site")
    )
    latest = newest_row(seen, ["device_id"], [F.col("fetched_at").desc(), F.col("payload_id").desc()]).select(
        F.col("device_id").alias("panel_serial"), "site", F.col("location_id").alias("n_loc")
    )
    panels = _g(F.col("block"), "$.span.panels", "array<variant>")
    names = valid_latest_sites(t).select(
        F.col("name").alias("site"),
        F.when(F.size(panels) == 1, _g(F.element_at(panels, 1), "$.name", "string")).alias("n_name"),
    )
    return latest.join(names, "site", "left").drop("site")


def merged_panels(panels: DataFrame, configured: DataFrame, now: dt.datetime) -> DataFrame:
    """The panel table after the merge: a missing value keeps the known one; ``updated_at`` follows changed rows."""
    name, site = F.coalesce("n_name", "panel_name"), F.coalesce("n_loc", "location_id")
    same = name.eqNullSafe(F.col("panel_name")) & site.eqNullSafe(F.col("location_id")) & F.col("__known").isNotNull()
    j = panels.withColumn("__known", F.lit(True)).join(configured, "panel_serial", "full_outer")
    return j.select("panel_serial", name.alias("panel_name"), site.alias("location_id"),
                    F.when(same, F.col("updated_at")).otherwise(ts_lit(now)).alias("updated_at"))


def merge_panel_names(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Upsert panel names and sites into the panel dimension, published as :func:`merge_sites` does."""
    t, store = Tables(spark, root), store_at(spark, base, "panels")
    configured, now = configured_panels(t), dt.datetime.now(dt.timezone.utc)
    loaded(store, "panels", t.read("panels"))
    _, panels = merged(store, "panels", lambda panels: merged_panels(panels, configured, now))
    return panels.select("panel_serial", "panel_name", "location_id")


def site_lookup(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """All sites ordered by id, or the one site whose name equals ``name`` exactly."""
    loc = Tables(spark, root).read("locations")
    if name is not None:
        loc = loc.where(F.col("name") == name)
    return loc.orderBy("id").select("id", "name", "latitude", "longitude", "timezone", "capacity_kw", "created_at", "updated_at")


def site_names(spark: SparkSession, root: str) -> DataFrame:
    """Site names in binary text order for the site selector."""
    return Tables(spark, root).read("locations").select("name").orderBy("name")


# ---------------------------------------------------------------- annotations


def annotation_entries(docs: DataFrame) -> DataFrame:
    """Entries of the latest annotations document with position, default zone and skip reason."""
    d = latest_doc(docs, "annotations").withColumn("__v", F.try_parse_json("body"))
    rows = d.select(
        "doc_id",
        _g(F.col("__v"), "$.all_day_timezone", "string").alias("doc_zone"),
        F.posexplode(_g(F.col("__v"), "$.annotations", "array<variant>")).alias("position", "e"),
    )
    e = F.col("e")
    all_day = F.coalesce(_g(e, "$.all_day", "boolean"), F.lit(False))
    has_dates = is_string(_g(e, "$.date")) | (is_string(_g(e, "$.date_start")) & is_string(_g(e, "$.date_end")))
    reason = (
        F.when(~is_object(e), F.lit("not_object"))
        .when(~is_string(_g(e, "$.title")), F.lit("no_title"))
        .when(all_day & ~has_dates, F.lit("no_date"))
        .when(~all_day & ~is_string(_g(e, "$.time")), F.lit("no_time"))
    )
    return rows.withColumn("all_day", all_day).withColumn("skip_reason", reason)


def annotation_skips(spark: SparkSession, root: str) -> DataFrame:
    """Entries of the latest annotations document that were skipped, with the
    reason and the entry's title when it has a string one."""
    a = annotation_entries(Tables(spark, root).read("site_docs"))
    return a.where(F.col("skip_reason").isNotNull()).select(
        "doc_id", F.col("position").cast("int").alias("position"), "skip_reason",
        F.when(is_string(_g(F.col("e"), "$.title")), _g(F.col("e"), "$.title", "string")).alias("title"),
    )


def resolve_annotations(entries: DataFrame) -> DataFrame:
    """Timed rows per listed site (or one null site) from valid entries.

    All-day entries span local midnight of the first day to local midnight
    after the last day in the entry's zone, else the document's, else New
    York; timed entries are read as UTC with an optional end.
    """
    e = F.col("e")
    valid = entries.where(F.col("skip_reason").isNull())
    zone = valid_zone(F.coalesce(F.nullif(_g(e, "$.timezone", "string"), F.lit("")), F.col("doc_zone"), F.lit(DEFAULT_ALL_DAY_ZONE)))
    first_day = F.coalesce(F.when(is_string(_g(e, "$.date")), _g(e, "$.date", "string")), _g(e, "$.date_start", "string"))
    last_day = F.coalesce(F.when(is_string(_g(e, "$.date")), _g(e, "$.date", "string")), _g(e, "$.date_end", "string"))

    def local_midnight(day: Column) -> Column:
        return F.to_utc_timestamp(F.to_timestamp(day), zone)

    def as_date(text: Column) -> Column:
        return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))

    start = F.when(F.col("all_day"), local_midnight(as_date(first_day))).otherwise(F.try_to_timestamp(_g(e, "$.time", "string")))
    end = F.when(F.col("all_day"), local_midnight(F.date_add(as_date(last_day), 1))).otherwise(
        F.try_to_timestamp(_g(e, "$.time_end", "string"))
    )
    text = F.concat(_g(e, "$.title", "string"), F.lit("\n"), F.coalesce(_g(e, "$.text", "string"), F.lit("")))
    sites = _g(e, "$.locations", "array<string>")
    return valid.select(
        F.col("position").cast("int").alias("position"),
        F.explode_outer(F.when(F.size(sites) > 0, sites)).alias("site"),
        start.alias("start_time"),
        end.alias("end_time"),
        text.alias("text"),
        F.coalesce(_g(e, "$.tags", "string"), F.lit("")).alias("tags"),
    )


def load_annotations(spark: SparkSession, root: str) -> DataFrame:
    """The latest annotations document resolved into timed entries per site."""
    return resolve_annotations(annotation_entries(Tables(spark, root).read("site_docs")))


def annotations(spark: SparkSession, root: str, scope: Scope = RANGE) -> DataFrame:
    """Notes overlapping the range whose site is null or a selected known site."""
    t = Tables(spark, root)
    rows = overlapping(load_annotations(spark, root), scope, "start_time", "end_time")
    names = t.read("locations").select(F.col("name").alias("site"))
    if scope.sites is not None:
        names = names.where(F.col("site").isin(list(scope.sites)))
    known = rows.join(names.withColumn("__k", F.lit(True)), "site", "left").where(
        F.col("site").isNull() | F.col("__k").isNotNull()
    )
    return known.select(
        F.col("start_time").alias("time"), F.col("end_time").alias("timeend"), "text", "tags", "site"
    )


# ---------------------------------------------------------------- reference SQL

_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
_SITES = """
docs AS (SELECT doc_id, version, loaded_at, TRY_CAST(body AS JSON) AS j FROM site_docs WHERE kind = 'sites'),
s AS (SELECT doc_id, version, loaded_at, k AS name, json_extract(j, '$.sites."' || k || '"') AS b
      FROM docs CROSS JOIN LATERAL unnest(json_keys(j, '$.sites')) t(k))"""


def _both_numbers_sql(path: str) -> str:
    return (f"(coalesce(json_type(b, '{path}'), '') = 'OBJECT' AND coalesce(json_type(b, '{path}.latitude'), '') IN {_NUM}"
            f" AND coalesce(json_type(b, '{path}.longitude'), '') IN {_NUM})")


def _any_item_without_string(list_path: str, key: str) -> str:
    return (f"len(list_filter(coalesce(json_extract(b, '{list_path}[*]'), []),"
            f" lambda x: coalesce(json_type(x, '$.{key}'), '') <> 'VARCHAR')) > 0")


_RULE = f"""CASE
  WHEN json_type(b) <> 'OBJECT' THEN 'not_object'
  WHEN coalesce(json_type(b, '$.capacity_kw'), '') NOT IN {_NUM} OR TRY_CAST(b->>'$.capacity_kw' AS DOUBLE) < 0 THEN 'capacity'
  WHEN json_extract(b, '$.timezone') IS NOT NULL AND json_type(b, '$.timezone') <> 'VARCHAR' THEN 'timezone'
  WHEN json_extract(b, '$.location') IS NOT NULL AND NOT {_both_numbers_sql('$.location')} THEN 'location'
  WHEN json_extract(b, '$.openweather') IS NOT NULL AND NOT {_both_numbers_sql('$.openweather')} THEN 'openweather'
  WHEN json_extract(b, '$.tempest') IS NOT NULL AND coalesce(json_type(b, '$.tempest.station_id'), '') <> 'VARCHAR' THEN 'tempest'
  WHEN json_extract(b, '$.tesla') IS NOT NULL AND NOT (coalesce(json_type(b, '$.tesla.site_ids'), '') = 'ARRAY'
       AND json_array_length(b, '$.tesla.site_ids') > 0) THEN 'tesla'
  WHEN json_extract(b, '$.enphase_local') IS NOT NULL AND (coalesce(json_type(b, '$.enphase_local.gateways'), '') <> 'ARRAY'
       OR {_any_item_without_string('$.enphase_local.gateways', 'serial')}) THEN 'enphase_local'
  WHEN json_extract(b, '$.span') IS NOT NULL AND (coalesce(json_type(b, '$.span.panels'), '') <> 'ARRAY'
       OR {_any_item_without_string('$.span.panels', 'host')}) THEN 'span'
END"""

VALIDATE_SITES_SQL = f"WITH {_SITES}, v AS (SELECT doc_id, name, {_RULE} AS rule FROM s) SELECT doc_id, name, rule FROM v WHERE rule IS NOT NULL"

_COORD = """CASE WHEN {ow} THEN TRY_CAST(b->>'$.openweather.{f}' AS DOUBLE) WHEN {loc} THEN TRY_CAST(b->>'$.location.{f}' AS DOUBLE) END"""

LOAD_SITES_SQL = f"""
WITH {_SITES}
SELECT doc_id, name, version, timezone('UTC', loaded_at) AS loaded_at, json_type(b) = 'OBJECT' AS is_object,
       CASE WHEN json_type(b) = 'OBJECT' AND coalesce(json_type(b, '$.capacity_kw'), '') IN {_NUM} THEN TRY_CAST(b->>'$.capacity_kw' AS DOUBLE) END AS capacity_kw,
       CASE WHEN json_type(b) = 'OBJECT' AND coalesce(json_type(b, '$.timezone'), '') = 'VARCHAR' THEN b->>'$.timezone' END AS timezone,
       CASE WHEN json_type(b) = 'OBJECT' THEN {_COORD.format(ow=_both_numbers_sql('$.openweather'), loc=_both_numbers_sql('$.location'), f='latitude')} END AS latitude,
       CASE WHEN json_type(b) = 'OBJECT' THEN {_COORD.format(ow=_both_numbers_sql('$.openweather'), loc=_both_numbers_sql('$.location'), f='longitude')} END AS longitude,
       CASE WHEN json_type(b) = 'OBJECT' THEN list_sort(list_filter(
         ['openweather', 'tempest', 'enphase', 'enphase_local', 'tesla', 'flume', 'rachio', 'tankutility', 'iaqualink', 'span'],
         lambda k: json_extract(b, '$.' || k) IS NOT NULL)) END AS integrations
FROM s"""

SITE_INTEGRATIONS_SQL = f"""
WITH {_SITES},
latest AS (SELECT * FROM s WHERE doc_id = (SELECT doc_id FROM site_docs WHERE kind = 'sites' ORDER BY version DESC, loaded_at DESC, doc_id DESC LIMIT 1)),
valid AS (SELECT * FROM latest WHERE ({_RULE}) IS NULL),
i AS (SELECT name, b, k AS integration FROM valid CROSS JOIN LATERAL unnest(
        ['openweather', 'tempest', 'enphase', 'enphase_local', 'tesla', 'flume', 'rachio', 'tankutility', 'iaqualink', 'span']) t(k)
      WHERE json_extract(b, '$.' || k) IS NOT NULL)
SELECT name, integration,
       CAST(CASE integration WHEN 'enphase_local' THEN json_array_length(b, '$.enphase_local.gateways')
                             WHEN 'tesla' THEN json_array_length(b, '$.tesla.site_ids')
                             WHEN 'span' THEN json_array_length(b, '$.span.panels') ELSE 1 END AS INTEGER) AS devices
FROM i"""

SITE_NAMES_SQL = 'SELECT name FROM locations ORDER BY name COLLATE "C"'

SITE_LOOKUP_SQL = """
SELECT id, name, latitude, longitude, timezone, capacity_kw, timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
FROM locations ORDER BY id"""

_LATEST_VALID = f"""
latest AS (SELECT * FROM s WHERE doc_id = (SELECT doc_id FROM site_docs WHERE kind = 'sites'
                                           ORDER BY version DESC, loaded_at DESC, doc_id DESC LIMIT 1)),
valid AS (SELECT * FROM latest WHERE ({_RULE}) IS NULL)"""

MERGE_SITES_SQL = f"""
WITH {_SITES}, {_LATEST_VALID},
doc AS (SELECT name,
               {_COORD.format(ow=_both_numbers_sql('$.openweather'), loc=_both_numbers_sql('$.location'), f='latitude')} AS n_lat,
               {_COORD.format(ow=_both_numbers_sql('$.openweather'), loc=_both_numbers_sql('$.location'), f='longitude')} AS n_lon,
               TRY_CAST(b->>'$.capacity_kw' AS DOUBLE) AS n_cap FROM valid),
j AS (SELECT coalesce(l.name, d.name) AS name, l.latitude, l.longitude, l.capacity_kw, l.timezone, d.n_lat, d.n_lon, d.n_cap,
             l.name IS NOT NULL AS known, d.name IS NOT NULL AS in_doc
      FROM locations l FULL OUTER JOIN doc d ON l.name = d.name),
a AS (SELECT *, CASE WHEN NOT known THEN 'insert'
                     WHEN in_doc AND ((n_lat IS NULL) <> (latitude IS NULL) OR coalesce(abs(n_lat - latitude) > 0.0001, false)
                                   OR (n_lon IS NULL) <> (longitude IS NULL) OR coalesce(abs(n_lon - longitude) > 0.0001, false)
                                   OR (n_cap IS NULL) <> (capacity_kw IS NULL) OR coalesce(abs(n_cap - capacity_kw) > 0.0001, false))
                     THEN 'update' ELSE 'unchanged' END AS action FROM j)
SELECT name,
       CASE WHEN action = 'unchanged' THEN latitude ELSE n_lat END AS latitude,
       CASE WHEN action = 'unchanged' THEN longitude ELSE n_lon END AS longitude,
       CASE WHEN action = 'unchanged' THEN capacity_kw ELSE n_cap END AS capacity_kw,
       CASE WHEN action = 'insert' THEN NULL ELSE timezone END AS timezone,
       action
FROM a"""

MERGE_PANEL_NAMES_SQL = f"""
WITH {_SITES}, {_LATEST_VALID},
seen AS (SELECT p.device_id AS panel_serial, p.site, l.id AS n_loc FROM payloads p JOIN locations l ON l.name = p.site
         WHERE p.integration = 'span' AND p.device_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY p.device_id ORDER BY p.fetched_at DESC, p.payload_id DESC) = 1),
names AS (SELECT name AS site, CASE WHEN json_array_length(b, '$.span.panels') = 1 THEN json_extract_string(b, '$.span.panels[0].name') END AS n_name
          FROM valid),
configured AS (SELECT seen.*, names.n_name FROM seen LEFT JOIN names USING (site))
SELECT coalesce(p.panel_serial, c.panel_serial) AS panel_serial, coalesce(c.n_name, p.panel_name) AS panel_name,
       coalesce(c.n_loc, p.location_id) AS location_id
FROM panels p FULL OUTER JOIN configured c ON p.panel_serial = c.panel_serial"""

_ANNOTATION_ROWS = """
adoc AS (SELECT doc_id, TRY_CAST(body AS JSON) AS j FROM site_docs WHERE kind = 'annotations'
         ORDER BY version DESC, loaded_at DESC, doc_id DESC LIMIT 1),
ent AS (SELECT doc_id, json_extract_string(j, '$.all_day_timezone') AS doc_zone, e, CAST(i - 1 AS INTEGER) AS position
        FROM adoc CROSS JOIN LATERAL unnest(json_extract(j, '$.annotations[*]')) WITH ORDINALITY AS u(e, i)),
flag AS (SELECT *, coalesce(TRY_CAST(json_extract_string(e, '$.all_day') AS BOOLEAN), false) AS all_day FROM ent),
ok AS (SELECT * FROM flag WHERE json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.title'), '') = 'VARCHAR'
        AND CASE WHEN all_day THEN coalesce(json_type(e, '$.date'), '') = 'VARCHAR'
                       OR (coalesce(json_type(e, '$.date_start'), '') = 'VARCHAR' AND coalesce(json_type(e, '$.date_end'), '') = 'VARCHAR')
                 ELSE coalesce(json_type(e, '$.time'), '') = 'VARCHAR' END),
z AS (SELECT *, coalesce(nullif(json_extract_string(e, '$.timezone'), ''), doc_zone, 'America/New_York') AS z0,
             CASE WHEN coalesce(json_type(e, '$.date'), '') = 'VARCHAR' THEN json_extract_string(e, '$.date') ELSE json_extract_string(e, '$.date_start') END AS d0,
             CASE WHEN coalesce(json_type(e, '$.date'), '') = 'VARCHAR' THEN json_extract_string(e, '$.date') ELSE json_extract_string(e, '$.date_end') END AS d1
      FROM ok),
zz AS (SELECT *, CASE WHEN z0 IN (SELECT name FROM pg_timezone_names()) THEN z0 ELSE 'UTC' END AS zone FROM z),
res AS (
  SELECT position,
         CASE WHEN all_day THEN timezone('UTC', timezone(zone, CAST(TRY_CAST(d0 AS DATE) AS TIMESTAMP)))
              ELSE TRY_CAST(json_extract_string(e, '$.time') AS TIMESTAMP) END AS start_time,
         CASE WHEN all_day THEN timezone('UTC', timezone(zone, CAST(TRY_CAST(d1 AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)))
              ELSE TRY_CAST(json_extract_string(e, '$.time_end') AS TIMESTAMP) END AS end_time,
         json_extract_string(e, '$.title') || chr(10) || coalesce(json_extract_string(e, '$.text'), '') AS text,
         coalesce(json_extract_string(e, '$.tags'), '') AS tags,
         json_extract_string(e, '$.locations[*]') AS sites
  FROM zz),
rows AS (
  SELECT position, s AS site, start_time, end_time, text, tags FROM res CROSS JOIN LATERAL unnest(sites) t(s) WHERE len(coalesce(sites, [])) > 0
  UNION ALL
  SELECT position, CAST(NULL AS VARCHAR), start_time, end_time, text, tags FROM res WHERE len(coalesce(sites, [])) = 0)"""

LOAD_ANNOTATIONS_SQL = f"WITH {_ANNOTATION_ROWS}\nSELECT position, site, start_time, end_time, text, tags FROM rows"

ANNOTATIONS_SQL = f"""
WITH {_ANNOTATION_ROWS}
SELECT start_time AS time, end_time AS timeend, text, tags, site FROM rows
WHERE start_time <= TIMESTAMP '2026-04-05 00:00:00' AND coalesce(end_time, start_time) >= TIMESTAMP '2026-01-05 00:00:00'
  AND (site IS NULL OR site IN (SELECT name FROM locations))"""

ANNOTATION_SKIPS_SQL = """
WITH adoc AS (SELECT doc_id, TRY_CAST(body AS JSON) AS j FROM site_docs WHERE kind = 'annotations'
              ORDER BY version DESC, loaded_at DESC, doc_id DESC LIMIT 1),
ent AS (SELECT doc_id, e, CAST(i - 1 AS INTEGER) AS position,
               coalesce(TRY_CAST(json_extract_string(e, '$.all_day') AS BOOLEAN), false) AS all_day
        FROM adoc CROSS JOIN LATERAL unnest(json_extract(j, '$.annotations[*]')) WITH ORDINALITY AS u(e, i)),
r AS (SELECT *, CASE
        WHEN json_type(e) <> 'OBJECT' THEN 'not_object'
        WHEN coalesce(json_type(e, '$.title'), '') <> 'VARCHAR' THEN 'no_title'
        WHEN all_day AND NOT (coalesce(json_type(e, '$.date'), '') = 'VARCHAR'
             OR (coalesce(json_type(e, '$.date_start'), '') = 'VARCHAR' AND coalesce(json_type(e, '$.date_end'), '') = 'VARCHAR')) THEN 'no_date'
        WHEN NOT all_day AND coalesce(json_type(e, '$.time'), '') <> 'VARCHAR' THEN 'no_time' END AS skip_reason
      FROM ent)
SELECT doc_id, position, skip_reason,
       CASE WHEN coalesce(json_type(e, '$.title'), '') = 'VARCHAR' THEN json_extract_string(e, '$.title') END AS title
FROM r WHERE skip_reason IS NOT NULL"""


def _sorted_json_sql(v: str, depth: int = 3) -> str:
    """DuckDB text of JSON value ``v`` with object keys sorted and credential keys removed (to ``depth`` levels)."""
    if depth == 0:
        return f"CAST(json({v}) AS VARCHAR)"
    keys = ", ".join(f"'{k}'" for k in CREDENTIAL_KEYS)
    k, e = f"k{depth}", f"e{depth}"
    child = _sorted_json_sql(f"json_extract({v}, '$.\"' || {k} || '\"')", depth - 1)
    item = _sorted_json_sql(e, depth - 1)
    obj = (f"'{{' || array_to_string(list_transform(list_sort(list_filter(json_keys({v}), lambda {k}: {k} NOT IN ({keys}))),"
           f" lambda {k}: CAST(to_json({k}) AS VARCHAR) || ':' || {child}), ',') || '}}'")
    arr = f"'[' || array_to_string(list_transform(json_extract({v}, '$[*]'), lambda {e}: {item}), ',') || ']'"
    return f"CASE json_type({v}) WHEN 'OBJECT' THEN {obj} WHEN 'ARRAY' THEN {arr} ELSE CAST(json({v}) AS VARCHAR) END"


SITE_CONFIGS_SQL = f"""
WITH {_SITES}, {_LATEST_VALID},
i AS (SELECT name, k AS integration, json_extract(b, '$.' || k) AS cfg FROM valid CROSS JOIN LATERAL unnest(
        ['openweather', 'tempest', 'enphase', 'enphase_local', 'tesla', 'flume', 'rachio', 'tankutility', 'iaqualink', 'span']) t(k)
      WHERE json_extract(b, '$.' || k) IS NOT NULL)
SELECT l.id AS location_id, i.name, i.integration, true AS enabled, {_sorted_json_sql('i.cfg')} AS config
FROM i JOIN locations l ON l.name = i.name"""
