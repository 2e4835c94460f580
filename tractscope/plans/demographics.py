"""Census tract estimates: payload checks, parsing, the raw table and its upkeep."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractscope import schemas as S
from tractscope.functions import columns as C
from tractscope.plans.staging import DEMOGRAPHICS_RAW_CTE
from tractscope.sources import payloads as P

log = logging.getLogger("tractscope.demographics")


def payload_quality(payloads: DataFrame) -> DataFrame:
    """One row per census request: usable or why not, tract rows held, and whether current."""
    checked = P.current_payload_flag(P.payload_verdicts(payloads))
    return checked.select(
        F.col("request_id").cast("long"),
        "state_fips",
        F.col("http_status").cast("long"),
        "usable",
        "problem",
        "data_rows",
        F.coalesce(F.col("is_current"), F.lit(False)).alias("is_current"),
    )


def parse_census_payloads(payloads: DataFrame) -> DataFrame:
    """Every usable payload as named text cells, one row per tract row after the header."""
    rows = P.payload_rows(P.payload_checks(payloads))
    return rows.select(F.col("request_id").cast("long"), "state_fips", "row_number", *S.PAYLOAD_COLUMNS)


def state_abbreviations(lookup: DataFrame) -> DataFrame:
    """One abbreviation per state id from the metro lookup."""
    return lookup.groupBy("state_fips").agg(F.min("state_abbr").alias("state_abbr"))


def tract_rows(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Parsed payload rows as the raw demographics layout, estimates cast strictly to long."""
    abbr = state_abbreviations(lookup).withColumnRenamed("state_fips", "state")
    typed = rows.select(
        C.build_tract_id("state", "county", "tract").alias("census_tract"),
        F.col("NAME").alias("tract_name"),
        "state", "county", "tract",
        *[C.strict_cast(code, "long", code).alias(code) for code in S.ESTIMATE_CODES],
        *[c for c in rows.columns if c in ("request_id", "requested_at", "state_fips")],
    )
    out = typed.join(abbr, "state", "left")
    return out.select(*S.DEMOGRAPHICS_COLUMNS, *[c for c in ("request_id", "requested_at") if c in out.columns])


def ingest_demographics(payloads: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per tract of each state's current payload (usable, latest request).

    Unusable payloads yield no rows; they are listed by ``payload_quality``.
    """
    current = P.current_payloads(payloads)
    return tract_rows(P.payload_rows(current, keep=("request_id", "state_fips")), lookup).select(*S.DEMOGRAPHICS_COLUMNS)


def report_unusable_payloads(payloads: DataFrame) -> list[tuple[int, str]]:
    """Logs and returns (request_id, problem) of every unusable payload; a small list."""
    bad = payload_quality(payloads).where(~F.col("usable")).select("request_id", "problem").collect()
    for r in bad:
        log.warning("census request %s is unusable: %s", r.request_id, r.problem)
    return [(r.request_id, r.problem) for r in bad]


def upsert_demographics(store: DataFrame | None, applied: DataFrame | None, payloads: DataFrame, lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merges a batch of payloads into the demographics store, each replacing its state.

    ``store`` holds tract rows with the ``request_id`` and ``requested_at`` they
    came from; ``applied`` holds the applied request per state. Applying payloads
    one at a time in request order leaves each state with its latest usable
    payload, so the batch is merged as a set: per state, the latest usable payload
    of the batch wins if it is newer than the one already applied. A payload
    already applied or older than the applied one changes nothing.

    Returns the new (store, applied) pair.
    """
    checked = P.payload_checks(payloads).where(F.col("usable"))
    w = Window.partitionBy("state_fips").orderBy(F.col("requested_at").desc(), F.col("request_id").desc())
    newest = checked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    if applied is not None:
        prior = applied.select("state_fips", F.col("requested_at").alias("_prev_at"), F.col("request_id").alias("_prev_id"))
        newest = newest.join(prior, "state_fips", "left").where(
            F.col("_prev_at").isNull()
            | (F.col("requested_at") > F.col("_prev_at"))
            | ((F.col("requested_at") == F.col("_prev_at")) & (F.col("request_id") > F.col("_prev_id")))
        ).drop("_prev_at", "_prev_id")
    winners = newest.select("request_id", "state_fips", "requested_at", "parsed", "usable")
    fresh = tract_rows(P.payload_rows(winners, keep=("request_id", "state_fips", "requested_at")), lookup)
    fresh = fresh.withColumn("_state_fips", F.col("state"))
    replaced = winners.select(F.col("state_fips").alias("_replaced"))
    if store is None:
        new_store = fresh.drop("_state_fips")
    else:
        kept = store.join(replaced, store["state"] == F.col("_replaced"), "left_anti")
        new_store = kept.unionByName(fresh.drop("_state_fips"))
    new_applied = winners.select("state_fips", "request_id", "requested_at")
    if applied is not None:
        new_applied = applied.join(new_applied.select("state_fips"), "state_fips", "left_anti").unionByName(new_applied)
    return new_store, new_applied


def acs_placeholder_values(raw: DataFrame) -> DataFrame:
    """Estimates that are missing or negative no-estimate placeholders, per tract and variable."""
    parts = ", ".join(f"'{c}', `{c}`" for c in S.ESTIMATE_CODES)
    long = raw.selectExpr("census_tract", f"stack({len(S.ESTIMATE_CODES)}, {parts}) as (variable, value)")
    return long.where(F.col("value").isNull() | (F.col("value") < 0))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the payload checks and the parsed rows.

_USABLE = """(http_status = 200 AND coalesce(CASE WHEN body IS NOT NULL AND json_valid(body) THEN
      json_type(body) = 'ARRAY' AND json_array_length(body) >= 1 AND json_type(body, '$[0]') = 'ARRAY' END, false))"""

PAYLOAD_QUALITY_SQL = f"""
WITH q AS (
  SELECT request_id, state_fips, http_status, requested_at,
    CASE WHEN http_status <> 200 THEN 'http status' WHEN NOT ({_USABLE}) THEN 'not json' END AS problem,
    CASE WHEN {_USABLE} THEN json_array_length(body) - 1 END AS data_rows
  FROM acs_payloads)
SELECT request_id, state_fips, http_status, problem IS NULL AS usable, problem, data_rows::BIGINT AS data_rows,
  coalesce(problem IS NULL AND row_number() OVER (PARTITION BY state_fips ORDER BY problem IS NULL DESC, requested_at DESC, request_id DESC) = 1, false) AS is_current
FROM q
"""

PARSE_CENSUS_PAYLOADS_SQL = f"""
WITH p AS (SELECT request_id, state_fips, json_transform(body, '[["VARCHAR"]]') AS arr FROM acs_payloads WHERE {_USABLE}),
c AS (SELECT p.request_id, p.state_fips, (i - 1)::INTEGER AS row_number, p.arr[1] AS h, p.arr[i] AS r
      FROM p, LATERAL (SELECT unnest(generate_series(2, len(p.arr))) AS i))
SELECT request_id, state_fips, row_number,
  r[list_position(h, 'NAME')] AS "NAME", r[list_position(h, 'B01003_001E')] AS B01003_001E,
  r[list_position(h, 'B19013_001E')] AS B19013_001E, r[list_position(h, 'B25077_001E')] AS B25077_001E,
  r[list_position(h, 'B02001_001E')] AS B02001_001E, r[list_position(h, 'B02001_002E')] AS B02001_002E,
  r[list_position(h, 'B02001_003E')] AS B02001_003E, r[list_position(h, 'B03003_001E')] AS B03003_001E,
  r[list_position(h, 'B03003_003E')] AS B03003_003E, r[list_position(h, 'state')] AS state,
  r[list_position(h, 'county')] AS county, r[list_position(h, 'tract')] AS tract
FROM c
"""

ACS_PLACEHOLDER_VALUES_SQL = "WITH " + DEMOGRAPHICS_RAW_CTE + "\nUNION ALL\n".join(
    f"SELECT census_tract, '{c}' AS variable, {c} AS value FROM demographics_raw WHERE {c} IS NULL OR {c} < 0\n"
    for c in S.ESTIMATE_CODES
)
