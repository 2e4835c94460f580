"""Staging: typed, filtered, classified applications and census tracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractscope import schemas as S
from tractscope.functions import columns as C
from tractscope.plans.ingest import INGESTED_ROWS_CTE, deduplicate_lines

STAGED_COLUMNS = [
    "activity_year", "census_tract", "msa_md", "action_taken", "denial_reason_1", "derived_race",
    "derived_ethnicity", "loan_amount", "loan_purpose", "loan_type", "race_group", "is_collateral_denial",
]

# Staged columns that are computed from others, and those they need.
DERIVED_FROM = {
    "race_group": ("derived_race", "derived_ethnicity"),
    "is_collateral_denial": ("action_taken", "denial_reason_1"),
}

# Staging rules, in the order they are checked, and the label of the first one a row fails.
REJECT_METRO = "metro not in lookup"
REJECT_ACTION = "action not decided"
REJECT_PURPOSE = "purpose not home purchase"


def metro_codes(lookup: DataFrame) -> DataFrame:
    return lookup.select("msa_md").where(F.col("msa_md").isNotNull()).distinct()


def decided_purchase_filter(df: DataFrame) -> DataFrame:
    """Keeps originated or denied home-purchase applications; NULLs drop out.

    The purpose test compares raw text and reaches the Parquet scan. The action is
    read as an integer without failing, so a rejected row never stops the job.
    """
    action = F.col("action_taken").try_cast("long")
    return df.where(
        (F.col("loan_purpose") == F.lit(S.PURPOSE_HOME_PURCHASE))
        & action.isin(S.ACTION_ORIGINATED, S.ACTION_DENIED)
    )


def keep_target_metros(df: DataFrame, lookup: DataFrame, code_col: str = "derived_msa_md") -> DataFrame:
    """Semi join on the metro code read as an integer; the small code list is broadcast."""
    codes = metro_codes(lookup).withColumnRenamed("msa_md", "_code")
    return df.join(codes, F.col(code_col).try_cast("long") == F.col("_code"), "left_semi")


def select_extract(df: DataFrame, **allowed) -> DataFrame:
    """Limits raw rows to chosen values per column, e.g. ``activity_year=["2022"]``.

    The tests compare raw text, so they reach the Parquet scan as pushed filters.
    """
    for column, values in allowed.items():
        df = df.where(F.col(column).isin([str(v) for v in values]))
    return df


def cast_applications(kept: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The named columns, year and action cast to long and the amount to double.

    Year and amount are cast strictly: a value that cannot be read fails the job.
    The metro code is renamed ``msa_md``; all other columns keep their raw text.
    """
    typed = {
        "activity_year": C.strict_cast("activity_year", "long", "activity_year"),
        "msa_md": F.col("derived_msa_md").try_cast("long"),
        "action_taken": F.col("action_taken").try_cast("long"),
        "loan_amount": C.strict_cast("loan_amount", "double", "loan_amount"),
    }
    return kept.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in columns])


def stage_applications(
    rows: DataFrame,
    lookup: DataFrame,
    columns: Sequence[str] = STAGED_COLUMNS,
    deduplicate: bool = False,
) -> DataFrame:
    """Typed, filtered and classified applications.

    Keeps rows whose metro code is in the lookup, whose action is 1 (originated)
    or 3 (denied) and whose purpose is exactly '1' (home purchase). Year and
    amount are cast strictly, and only on kept rows: a bad value on a kept row
    fails the job, one on a rejected row never does.

    ``race_group`` is a catch-all: anything but exactly White and Not Hispanic or
    Latino is 'Minority', including NULL and unreported values.

    ``columns`` names the result's columns: staged ones, and raw ones (lender, lineage,
    pricing) for analyses of the kept rows. With ``deduplicate`` the rows are landed rows
    that may repeat a line; the repeats are removed after filtering, so only kept rows
    shuffle, with no more than the line's key and what ``columns`` needs.
    """
    kept = keep_target_metros(decided_purchase_filter(rows), lookup)
    inputs = list(dict.fromkeys(i for c in columns for i in DERIVED_FROM.get(c, (c,))))
    if deduplicate:
        raw = ["derived_msa_md" if c == "msa_md" else c for c in inputs]
        kept = deduplicate_lines(kept.select(*dict.fromkeys([*raw, "source_file", "line_no"])))
    derived = {"race_group": C.race_group, "is_collateral_denial": C.collateral_denial_flag}
    return cast_applications(kept, inputs).select(*[derived[c]().alias(c) if c in derived else F.col(c) for c in columns])


def staging_rejects(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Loaded rows rejected by staging, per year (as text) and first failed rule."""
    codes = metro_codes(lookup).withColumnRenamed("msa_md", "_code")
    tagged = rows.join(codes, F.col("derived_msa_md").try_cast("long") == F.col("_code"), "left")
    action = F.col("action_taken").try_cast("long")
    reason = (
        F.when(F.col("_code").isNull(), F.lit(REJECT_METRO))
        .when(action.isNull() | ~action.isin(S.ACTION_ORIGINATED, S.ACTION_DENIED), F.lit(REJECT_ACTION))
        .when(F.col("loan_purpose").isNull() | (F.col("loan_purpose") != F.lit(S.PURPOSE_HOME_PURCHASE)), F.lit(REJECT_PURPOSE))
    )
    return (
        tagged.select("activity_year", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("activity_year", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# ---------------------------------------------------------------- demographics

DEMOGRAPHIC_STAGED_COLUMNS = [
    "census_tract", "state_abbr", "tract_name", "total_population", "median_household_income",
    "median_home_value", "white_alone", "black_alone", "hispanic_latino", "minority_pct",
]


def cast_demographics(raw: DataFrame) -> DataFrame:
    """Renames census variable codes to measure names and casts them to long.

    The tract id is padded back to 11 characters; values pass unchanged,
    negative no-estimate placeholders included. ``minority_pct`` uses only race:
    (race total - white alone) / race total, NULL when the total is 0 or missing.
    """
    return raw.select(
        C.pad_tract_id("census_tract").alias("census_tract"),
        F.col("state_abbr"),
        F.col("tract_name"),
        F.col("B01003_001E").cast("long").alias("total_population"),
        F.col("B19013_001E").cast("long").alias("median_household_income"),
        F.col("B25077_001E").cast("long").alias("median_home_value"),
        F.col("B02001_002E").cast("long").alias("white_alone"),
        F.col("B02001_003E").cast("long").alias("black_alone"),
        F.col("B03003_003E").cast("long").alias("hispanic_latino"),
        C.minority_share("B02001_001E", "B02001_002E").alias("minority_pct"),
    )


def filter_populated_tracts(df: DataFrame, population: str = "B01003_001E") -> DataFrame:
    """Drops tracts whose population is zero, negative or NULL."""
    return df.where(F.col(population) > 0)


def stage_demographics(raw: DataFrame) -> DataFrame:
    """Populated tracts with typed estimates and the tract's minority share."""
    return cast_demographics(filter_populated_tracts(raw))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the staged rows, built on the ingested-rows fragment.

STAGED_CTE = INGESTED_ROWS_CTE + """,
kept AS (
  SELECT * FROM ingested
  WHERE TRY_CAST(derived_msa_md AS BIGINT) IN (SELECT msa_md FROM metro_lookup)
    AND TRY_CAST(action_taken AS BIGINT) IN (1, 3)
    AND loan_purpose = '1'),
staged AS (
  SELECT CAST(activity_year AS BIGINT) AS activity_year, census_tract,
         TRY_CAST(derived_msa_md AS BIGINT) AS msa_md, TRY_CAST(action_taken AS BIGINT) AS action_taken,
         denial_reason_1, derived_race, derived_ethnicity, CAST(loan_amount AS DOUBLE) AS loan_amount,
         loan_purpose, loan_type,
         CASE WHEN derived_race = 'White' AND derived_ethnicity = 'Not Hispanic or Latino'
              THEN 'White Non-Hispanic' ELSE 'Minority' END AS race_group,
         coalesce(TRY_CAST(action_taken AS BIGINT) = 3 AND denial_reason_1 = '4', false) AS is_collateral_denial,
         lei, income, debt_to_income_ratio, loan_to_value_ratio, interest_rate, property_value, derived_sex, source_file, line_no,
         denial_reason_2, denial_reason_3, denial_reason_4
  FROM kept)
"""

STAGED_APPLICATIONS_SQL = "WITH " + STAGED_CTE + """
SELECT activity_year, census_tract, msa_md, action_taken, denial_reason_1, derived_race, derived_ethnicity,
       loan_amount, loan_purpose, loan_type, race_group, is_collateral_denial
FROM staged
"""

STAGING_REJECTS_SQL = "WITH " + INGESTED_ROWS_CTE + """,
tagged AS (
  SELECT activity_year,
    CASE WHEN derived_msa_md IS NULL OR TRY_CAST(derived_msa_md AS BIGINT) IS NULL
              OR TRY_CAST(derived_msa_md AS BIGINT) NOT IN (SELECT msa_md FROM metro_lookup WHERE msa_md IS NOT NULL)
           THEN 'metro not in lookup'
         WHEN TRY_CAST(action_taken AS BIGINT) IS NULL OR TRY_CAST(action_taken AS BIGINT) NOT IN (1, 3)
           THEN 'action not decided'
         WHEN loan_purpose IS NULL OR loan_purpose <> '1' THEN 'purpose not home purchase' END AS reason
  FROM ingested)
SELECT activity_year, reason, count(*) AS rows FROM tagged WHERE reason IS NOT NULL GROUP BY ALL
"""

DEMOGRAPHICS_RAW_CTE = """
usable_payloads AS (
  SELECT request_id, state_fips, requested_at, json_transform(body, '[["VARCHAR"]]') AS arr
  FROM acs_payloads
  WHERE http_status = 200 AND coalesce(CASE WHEN body IS NOT NULL AND json_valid(body) THEN
      json_type(body) = 'ARRAY' AND json_array_length(body) >= 1 AND json_type(body, '$[0]') = 'ARRAY' END, false)),
current_payloads AS (
  SELECT * FROM usable_payloads
  QUALIFY row_number() OVER (PARTITION BY state_fips ORDER BY requested_at DESC, request_id DESC) = 1),
payload_cells AS (
  SELECT p.request_id, p.state_fips, i - 1 AS row_number, p.arr[1] AS header, p.arr[i] AS r
  FROM current_payloads p, LATERAL (SELECT unnest(generate_series(2, len(p.arr))) AS i)),
named_cells AS (
  SELECT request_id, state_fips, row_number,
    r[list_position(header, 'NAME')] AS "NAME",
    r[list_position(header, 'B01003_001E')] AS B01003_001E, r[list_position(header, 'B19013_001E')] AS B19013_001E,
    r[list_position(header, 'B25077_001E')] AS B25077_001E, r[list_position(header, 'B02001_001E')] AS B02001_001E,
    r[list_position(header, 'B02001_002E')] AS B02001_002E, r[list_position(header, 'B02001_003E')] AS B02001_003E,
    r[list_position(header, 'B03003_001E')] AS B03003_001E, r[list_position(header, 'B03003_003E')] AS B03003_003E,
    r[list_position(header, 'state')] AS state, r[list_position(header, 'county')] AS county,
    r[list_position(header, 'tract')] AS tract
  FROM payload_cells),
state_abbrs AS (SELECT state_fips, min(state_abbr) AS state_abbr FROM metro_lookup GROUP BY state_fips),
demographics_raw AS (
  SELECT n.state || n.county || n.tract AS census_tract, a.state_abbr, n."NAME" AS tract_name,
         n.state, n.county, n.tract,
         CAST(B01003_001E AS BIGINT) AS B01003_001E, CAST(B19013_001E AS BIGINT) AS B19013_001E,
         CAST(B25077_001E AS BIGINT) AS B25077_001E, CAST(B02001_001E AS BIGINT) AS B02001_001E,
         CAST(B02001_002E AS BIGINT) AS B02001_002E, CAST(B02001_003E AS BIGINT) AS B02001_003E,
         CAST(B03003_001E AS BIGINT) AS B03003_001E, CAST(B03003_003E AS BIGINT) AS B03003_003E
  FROM named_cells n LEFT JOIN state_abbrs a ON a.state_fips = n.state),
demographics AS (
  SELECT lpad(census_tract, 11, '0') AS census_tract, state_abbr, tract_name,
         B01003_001E AS total_population, B19013_001E AS median_household_income,
         B25077_001E AS median_home_value, B02001_002E AS white_alone, B02001_003E AS black_alone,
         B03003_003E AS hispanic_latino,
         (B02001_001E - B02001_002E)::DOUBLE / NULLIF(B02001_001E, 0) AS minority_pct
  FROM demographics_raw WHERE B01003_001E > 0)
"""

DEMOGRAPHICS_RAW_SQL = "WITH " + DEMOGRAPHICS_RAW_CTE + "SELECT * FROM demographics_raw"
STAGED_DEMOGRAPHICS_SQL = "WITH " + DEMOGRAPHICS_RAW_CTE + "SELECT * FROM demographics"
