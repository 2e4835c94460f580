"""Column lists, codes and default parameters shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Data columns of the raw application table, in table order. Every one is text.
RAW_DATA_COLUMNS = [
    "activity_year", "lei", "derived_msa_md", "state_code", "census_tract",
    "derived_loan_product_type", "derived_ethnicity", "derived_race", "derived_sex",
    "action_taken", "loan_type", "loan_purpose", "loan_amount", "loan_to_value_ratio",
    "interest_rate", "property_value", "income", "debt_to_income_ratio", "applicant_age",
    "applicant_ethnicity_1", "applicant_ethnicity_5", "denial_reason_1", "denial_reason_2",
    "denial_reason_3", "denial_reason_4",
]
# Lineage columns carried with every landed application row.
RAW_LINEAGE_COLUMNS = ["source_file", "line_no", "landed_at"]
RAW_COLUMNS = RAW_DATA_COLUMNS + RAW_LINEAGE_COLUMNS

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_DATA_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Cell values that mean "missing" in application extracts.
NULL_MARKERS = ("NA", "")

# The header token every good application extract carries on its first line.
HEADER_TOKEN = "activity_year"

# An extract is one requested piece of one year's download for one metro code.
EXTRACT_KEY = ["activity_year", "msa_md", "extract_part"]

# Census variables fetched per tract, in request order:
# population, median household income, median home value, race total,
# white alone, black alone, Hispanic-origin total, Hispanic or Latino.
ESTIMATE_CODES = [
    "B01003_001E", "B19013_001E", "B25077_001E", "B02001_001E",
    "B02001_002E", "B02001_003E", "B03003_001E", "B03003_003E",
]
# Cells of a census payload row besides the estimates.
PAYLOAD_ID_COLUMNS = ["NAME", "state", "county", "tract"]
PAYLOAD_COLUMNS = ["NAME"] + ESTIMATE_CODES + ["state", "county", "tract"]

DEMOGRAPHICS_COLUMNS = ["census_tract", "state_abbr", "tract_name", "state", "county", "tract"] + ESTIMATE_CODES

# Codes of the staged applications.
ACTION_ORIGINATED = 1
ACTION_DENIED = 3
PURPOSE_HOME_PURCHASE = "1"
WHITE_RACE = "White"
NOT_HISPANIC = "Not Hispanic or Latino"
GROUP_WHITE = "White Non-Hispanic"
GROUP_MINORITY = "Minority"
RACE_GROUPS = [GROUP_MINORITY, GROUP_WHITE]
COLLATERAL_REASON = "4"

# First-denial-reason codes counted by the tract mart: code, counter column, report label.
REASONS = [
    ("1", "dti_denials", "Debt-to-Income"),
    ("2", "employment_denials", "Employment"),
    ("3", "credit_history_denials", "Credit History"),
    ("4", "collateral_denials", "Collateral"),
    ("5", "insufficient_cash_denials", "Insufficient Cash"),
]
# Report order of the five reasons.
REPORT_REASON_ORDER = ["Collateral", "Debt-to-Income", "Credit History", "Employment", "Insufficient Cash"]

MIN_APPLICATIONS = 10

# Opportunity score weights for the denial, collateral, volume and minority ranks.
DEFAULT_WEIGHTS = (0.3, 0.3, 0.2, 0.2)

# Tract types split at a minority share of one half; exactly one half is White-Majority.
MINORITY_MAJORITY = "Minority-Majority"
WHITE_MAJORITY = "White-Majority"
UNCLASSIFIED = "Unclassified"
MAJORITY_THRESHOLD = 0.5

TOP_K = 50
EARTH_RADIUS_KM = 6371.0

TRACT_DENIAL_COLUMNS = [
    "census_tract", "msa_md", "total_applications", "total_denials", "total_originated",
    "denial_rate", "collateral_denial_pct", "minority_denials", "white_denials",
    "minority_collateral_denials", "white_collateral_denials", "dti_denials",
    "credit_history_denials", "collateral_denials", "employment_denials",
    "insufficient_cash_denials",
]
COUNTER_COLUMNS = [
    "total_applications", "total_denials", "total_originated", "collateral_flagged",
    "minority_denials", "white_denials", "minority_collateral_denials",
    "white_collateral_denials", "dti_denials", "credit_history_denials",
    "collateral_denials", "employment_denials", "insufficient_cash_denials",
]

SCORE_COLUMNS = [
    "census_tract", "msa_md", "total_applications", "denial_rate", "collateral_denial_pct",
    "minority_denials", "white_denials", "minority_collateral_denials",
    "white_collateral_denials", "dti_denials", "credit_history_denials",
    "collateral_denials", "employment_denials", "insufficient_cash_denials",
    "total_population", "median_household_income", "median_home_value", "minority_pct",
    "state_abbr", "tract_name", "denial_rate_rank", "collateral_rank", "volume_rank",
    "minority_rank", "opportunity_score",
]

# Rank column -> measure it ranks.
RANKED_MEASURES = {
    "denial_rate_rank": "denial_rate",
    "collateral_rank": "collateral_denial_pct",
    "volume_rank": "total_applications",
    "minority_rank": "minority_pct",
}
