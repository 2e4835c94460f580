"""Every query that SQL can state is compared with its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import folder
from tractscope import queries as Q
from tractscope.plans import analysis as A
from tractscope.plans import demographics as D
from tractscope.plans import geo as G
from tractscope.plans import ingest as I
from tractscope.plans import lenders as LN
from tractscope.plans import marts as M
from tractscope.plans import reports as R
from tractscope.plans import screening as SC
from tractscope.plans import staging as ST
from tractscope.sources import tables as T
from tractscope.streaming import applications as STR

PAIRS = {
    "validate_extracts": (Q.validate_extracts, I.VALIDATE_EXTRACTS_SQL),
    "extract_row_counts": (Q.extract_row_counts, I.EXTRACT_ROW_COUNTS_SQL),
    "normalize_null_markers": (Q.normalize_null_markers, I.NORMALIZE_NULL_MARKERS_SQL),
    "header_signatures": (Q.header_signatures, I.HEADER_SIGNATURES_SQL),
    "duplicate_extract_loads": (Q.duplicate_extract_loads, I.DUPLICATE_EXTRACT_LOADS_SQL),
    "extract_reconciliation": (Q.extract_reconciliation, I.EXTRACT_RECONCILIATION_SQL),
    "ingest_applications": (Q.ingest_applications, I.INGESTED_ROWS_SQL),
    "reload_application_year": (Q.reload_application_year, I.INGESTED_ROWS_SQL),
    "application_csv_roundtrip": (Q.application_csv_roundtrip, I.INGESTED_ROWS_SQL),
    "stage_applications": (Q.stage_applications, ST.STAGED_APPLICATIONS_SQL),
    "staging_rejects": (Q.staging_rejects, ST.STAGING_REJECTS_SQL),
    "ingest_demographics": (Q.ingest_demographics, ST.DEMOGRAPHICS_RAW_SQL),
    "upsert_demographics": (Q.upsert_demographics, ST.DEMOGRAPHICS_RAW_SQL),
    "demographics_csv_roundtrip": (Q.demographics_csv_roundtrip, ST.DEMOGRAPHICS_RAW_SQL),
    "stage_demographics": (Q.stage_demographics, ST.STAGED_DEMOGRAPHICS_SQL),
    "tract_denials": (Q.tract_denials, M.TRACT_DENIALS_SQL),
    "transform_marts": (Q.transform_marts, M.TRACT_DENIALS_SQL),
    "upsert_tract_denials": (Q.upsert_tract_denials, M.TRACT_DENIALS_SQL),
    "tract_denials_by_year": (Q.tract_denials_by_year, M.TRACT_DENIALS_BY_YEAR_SQL),
    "opportunity_scores": (Q.opportunity_scores, M.OPPORTUNITY_SCORES_SQL),
    "full_refresh": (Q.full_refresh, M.OPPORTUNITY_SCORES_SQL),
    "metro_opportunity_scores": (Q.metro_opportunity_scores, M.METRO_OPPORTUNITY_SCORES_SQL),
    "check_metro_coverage": (Q.check_metro_coverage, M.CHECK_METRO_COVERAGE_SQL),
    "tracts_lost_at_join": (Q.tracts_lost_at_join, M.TRACTS_LOST_AT_JOIN_SQL),
    "custom_weight_scores": (Q.custom_weight_scores, M.CUSTOM_WEIGHT_SCORES_SQL),
    "metro_names": (Q.metro_names, R.METRO_NAMES_SQL),
    "metro_catalog": (Q.metro_catalog, R.METRO_CATALOG_SQL),
    "metro_summary": (Q.metro_summary, R.METRO_SUMMARY_SQL),
    "top_tracts": (Q.top_tracts, R.TOP_TRACTS_SQL),
    "top_tracts_by_metro": (Q.top_tracts_by_metro, R.TOP_TRACTS_BY_METRO_SQL),
    "map_points": (Q.map_points, R.MAP_POINTS_SQL),
    "tracts_without_centroid": (Q.tracts_without_centroid, R.TRACTS_WITHOUT_CENTROID_SQL),
    "denial_reason_mix": (Q.denial_reason_mix, R.DENIAL_REASON_MIX_SQL),
    "tract_type_counts": (Q.tract_type_counts, R.TRACT_TYPE_COUNTS_SQL),
    "demographic_comparison": (Q.demographic_comparison, R.DEMOGRAPHIC_COMPARISON_SQL),
    "score_distribution": (Q.score_distribution, R.SCORE_DISTRIBUTION_SQL),
    "score_heat_grid": (Q.score_heat_grid, R.SCORE_HEAT_GRID_SQL),
    "landing_monitor": (Q.landing_monitor, STR.LANDING_MONITOR_SQL),
    "streaming_ingest_applications": (Q.streaming_ingest_applications, I.INGESTED_ROWS_SQL),
    "streaming_tract_denials": (Q.streaming_tract_denials, M.TRACT_DENIALS_SQL),
    "tract_neighbors": (Q.tract_neighbors, G.TRACT_NEIGHBORS_SQL),
    "column_null_profile": (Q.column_null_profile, I.COLUMN_NULL_PROFILE_SQL),
    "payload_quality": (Q.payload_quality, D.PAYLOAD_QUALITY_SQL),
    "parse_census_payloads": (Q.parse_census_payloads, D.PARSE_CENSUS_PAYLOADS_SQL),
    "acs_placeholder_values": (Q.acs_placeholder_values, D.ACS_PLACEHOLDER_VALUES_SQL),
    "read_centroids": (Q.read_centroids, T.READ_CENTROIDS_SQL),
    "tract_denial_trend": (Q.tract_denial_trend, A.TRACT_DENIAL_TREND_SQL),
    "metro_year_summary": (Q.metro_year_summary, A.METRO_YEAR_SUMMARY_SQL),
    "county_denials": (Q.county_denials, A.COUNTY_DENIALS_SQL),
    "reason_mix_by_race": (Q.reason_mix_by_race, A.REASON_MIX_BY_RACE_SQL),
    "tract_reason_shares": (Q.tract_reason_shares, A.TRACT_REASON_SHARES_SQL),
    "all_reason_counts": (Q.all_reason_counts, A.ALL_REASON_COUNTS_SQL),
    "race_denial_gap": (Q.race_denial_gap, A.RACE_DENIAL_GAP_SQL),
    "race_gap_by_metro": (Q.race_gap_by_metro, A.RACE_GAP_BY_METRO_SQL),
    "applicant_group_denials": (Q.applicant_group_denials, A.APPLICANT_GROUP_DENIALS_SQL),
    "unknown_tract_applications": (Q.unknown_tract_applications, A.UNKNOWN_TRACT_APPLICATIONS_SQL),
    "malformed_tract_ids": (Q.malformed_tract_ids, A.MALFORMED_TRACT_IDS_SQL),
    "smoothed_denial_rates": (Q.smoothed_denial_rates, A.SMOOTHED_DENIAL_RATES_SQL),
    "lender_denial_rates": (Q.lender_denial_rates, A.LENDER_DENIAL_RATES_SQL),
    "lender_market_share": (Q.lender_market_share, A.LENDER_MARKET_SHARE_SQL),
    "lender_tract_reach": (Q.lender_tract_reach, A.LENDER_TRACT_REACH_SQL),
    "income_band_denials": (Q.income_band_denials, A.INCOME_BAND_DENIALS_SQL),
    "dti_band_denials": (Q.dti_band_denials, A.DTI_BAND_DENIALS_SQL),
    "exempt_reporting_by_lender": (Q.exempt_reporting_by_lender, A.EXEMPT_REPORTING_BY_LENDER_SQL),
    "rate_disparity": (Q.rate_disparity, A.RATE_DISPARITY_SQL),
    "appraisal_gap": (Q.appraisal_gap, A.APPRAISAL_GAP_SQL),
    "loan_amount_profile": (Q.loan_amount_profile, A.LOAN_AMOUNT_PROFILE_SQL),
    "tract_score_history": (Q.tract_score_history, A.TRACT_SCORE_HISTORY_SQL),
    "denial_reason_trend": (Q.denial_reason_trend, A.DENIAL_REASON_TREND_SQL),
    "metro_report": (Q.metro_report, R.METRO_TRACTS_SQL),
    "mart_drift": (Q.mart_drift, M.MART_DRIFT_SQL),
    "tract_denials_by_lender_size": (Q.tract_denials_by_lender_size, LN.TRACT_DENIALS_BY_LENDER_SIZE_SQL),
    "adjusted_denial_gap": (Q.adjusted_denial_gap, LN.ADJUSTED_DENIAL_GAP_SQL),
    "export_application_extract": (Q.export_application_extract, I.EXPORTED_ROWS_SQL),
    "unmet_demand": (Q.unmet_demand, SC.UNMET_DEMAND_SQL),
    "lender_redlining_screen": (Q.lender_redlining_screen, SC.LENDER_REDLINING_SCREEN_SQL),
    "denial_hot_spots": (Q.denial_hot_spots, SC.DENIAL_HOT_SPOTS_SQL),
    "score_backtest": (Q.score_backtest, SC.SCORE_BACKTEST_SQL),
    "lender_coverage_gaps": (Q.lender_coverage_gaps, A.LENDER_COVERAGE_GAPS_SQL),
}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, name, data):
    fn, sql = PAIRS[name]
    where = folder(data)
    assert_same_rows(fn(spark, where), sql, where)
