"""Named queries: one function per query, each taking ``(spark, folder)``.

Queries that read the staged rows in several branches write them once below
the checkpoint folder first, so the input is scanned and de-duplicated once.
Every call computes from the input tables; only ``full_refresh`` resumes
finished steps of an earlier run.

``folder`` holds the input tables as Parquet (``lar_applications``,
``extract_files``, ``acs_payloads``, ``tract_centroids``, ``metro_lookup``).
Every query reads them whole and returns a DataFrame; nothing is collected.
Queries whose job stores tables write them below the checkpoint folder
(``spark.checkpoint.dir``), in a place derived from ``folder``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractscope import jobs
from tractscope.pipeline import Inputs
from tractscope.plans import analysis as A
from tractscope.plans import demographics as D
from tractscope.plans import geo as G
from tractscope.plans import ingest as I
from tractscope.plans import lenders as LN
from tractscope.plans import marts as M
from tractscope.plans import model as MD
from tractscope.plans import reports as R
from tractscope.plans import screening as SC
from tractscope.plans import staging as ST
from tractscope.session import materialize, warehouse_for
from tractscope.sources import tables
from tractscope.streaming import applications as STR

log = logging.getLogger("tractscope.queries")


def _demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Staged tracts from the payloads of ``folder``, written once for the steps that read them."""
    return materialize(Inputs(spark, folder).demographics())


def _scores(spark: SparkSession, folder: str, metro: str | None) -> tuple[DataFrame, DataFrame]:
    """The score mart and the metro lookup, both limited to one named metro if one is given."""
    scores, lookup = jobs.opportunity_scores_job(spark, folder), Inputs(spark, folder).lookup
    if metro is None:
        return scores, lookup
    return R.filter_metro(scores, lookup, metro), lookup.where(F.col("short_name") == metro)


def _lenders_and_scores(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Staged applications with their lender, written once, and the scores counted from those rows."""
    t = Inputs(spark, folder)
    kept = materialize(t.staged([*M.MART_INPUTS, "lei"]))
    return kept, materialize(M.opportunity_scores(M.tract_denials(kept), t.demographics()))


def _denials(spark: SparkSession, folder: str) -> DataFrame:
    """The tract mart of ``folder``, written once for the steps that read it."""
    return materialize(Inputs(spark, folder).tract_denials())


# ---------------------------------------------------------------- ingestion and files

def validate_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return I.validate_extracts(Inputs(spark, folder).extract_files)


def extract_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return I.extract_row_counts(t.applications, t.extract_files)


def normalize_null_markers(spark: SparkSession, folder: str) -> DataFrame:
    return I.normalize_null_markers(Inputs(spark, folder).applications)


def header_signatures(spark: SparkSession, folder: str) -> DataFrame:
    return I.header_signatures(Inputs(spark, folder).extract_files)


def duplicate_extract_loads(spark: SparkSession, folder: str) -> DataFrame:
    return I.duplicate_extract_loads(Inputs(spark, folder).applications)


def extract_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return I.extract_reconciliation(t.applications, t.extract_files)


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return I.column_null_profile(t.applications, t.extract_files)


def ingest_applications(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.ingest_applications_job(spark, folder)


def reload_application_year(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.reload_years_job(spark, folder, ["2022", "2023", "2023"])


def application_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.application_csv_roundtrip_job(spark, folder)


def export_application_extract(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.export_application_extract_job(spark, folder)


# ---------------------------------------------------------------- census payloads

def payload_quality(spark: SparkSession, folder: str) -> DataFrame:
    return D.payload_quality(Inputs(spark, folder).payloads)


def parse_census_payloads(spark: SparkSession, folder: str) -> DataFrame:
    payloads = Inputs(spark, folder).payloads
    D.report_unusable_payloads(payloads)
    return D.parse_census_payloads(payloads)


def ingest_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.ingest_demographics_job(spark, folder)


def upsert_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.upsert_demographics_job(spark, folder)


def acs_placeholder_values(spark: SparkSession, folder: str) -> DataFrame:
    return D.acs_placeholder_values(Inputs(spark, folder).demographics_raw())


def demographics_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.demographics_csv_roundtrip_job(spark, folder)


def read_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return tables.centroids(Inputs(spark, folder).centroid_table)


# ---------------------------------------------------------------- staging and marts

def stage_applications(spark: SparkSession, folder: str) -> DataFrame:
    return tables.register_view(Inputs(spark, folder).staged(), "stg_applications")


def stage_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return tables.register_view(Inputs(spark, folder).demographics(), "stg_demographics")


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return ST.staging_rejects(t.loaded(["activity_year", "derived_msa_md", "action_taken", "loan_purpose"]), t.lookup)


def tract_denials(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.tract_denials_job(spark, folder)


def opportunity_scores(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.opportunity_scores_job(spark, folder)


def metro_opportunity_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return M.metro_opportunity_scores(_denials(spark, folder), _demographics(spark, folder), t.lookup)


def check_metro_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    denials = _denials(spark, folder)
    # Records the run as failed (and logs the codes) when any code is missing.
    jobs.run_coverage_check(spark, t.lookup, denials, warehouse_for(spark, folder))
    return M.check_metro_coverage(t.lookup, denials)


def transform_marts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.transform_marts_job(spark, folder)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.full_refresh_job(spark, folder)


def tract_denials_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return M.tract_denials(Inputs(spark, folder).staged([*M.MART_INPUTS, "activity_year"]), by_year=True)


def upsert_tract_denials(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.upsert_tract_denials_job(spark, folder)


def mart_drift(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.mart_drift_job(spark, folder)


def tracts_lost_at_join(spark: SparkSession, folder: str) -> DataFrame:
    raw = materialize(Inputs(spark, folder).demographics_raw())
    return M.tracts_lost_at_join(_denials(spark, folder), raw, ST.stage_demographics(raw))


def custom_weight_scores(spark: SparkSession, folder: str) -> DataFrame:
    return M.custom_weight_scores(jobs.opportunity_scores_job(spark, folder))


def approx_percentile_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return M.approximate_opportunity_scores(_denials(spark, folder), _demographics(spark, folder))


# ---------------------------------------------------------------- reports

def metro_names(spark: SparkSession, folder: str) -> DataFrame:
    return R.metro_names(Inputs(spark, folder).lookup)


def metro_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return R.metro_catalog(Inputs(spark, folder).lookup)


def metro_summary(spark: SparkSession, folder: str, metro: str | None = None) -> DataFrame:
    return R.metro_summary(*_scores(spark, folder, metro))


def top_tracts(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_tracts(jobs.opportunity_scores_job(spark, folder))


def top_tracts_by_metro(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return R.top_tracts_by_metro(jobs.opportunity_scores_job(spark, folder), t.lookup)


def map_points(spark: SparkSession, folder: str, metro: str | None = None) -> DataFrame:
    scores, lookup = _scores(spark, folder, metro)
    return R.map_points(scores, Inputs(spark, folder).centroids(), lookup)


def tracts_without_centroid(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return R.tracts_without_centroid(jobs.opportunity_scores_job(spark, folder), t.centroids(), t.lookup)


def denial_reason_mix(spark: SparkSession, folder: str, metro: str | None = None) -> DataFrame:
    return R.denial_reason_mix(*_scores(spark, folder, metro))


def metro_report(spark: SparkSession, folder: str, metro: str | None = None) -> DataFrame:
    return jobs.metro_report_job(spark, folder, metro)


def tract_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return R.tract_type_counts(jobs.opportunity_scores_job(spark, folder), t.lookup)


def demographic_comparison(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return R.demographic_comparison(jobs.opportunity_scores_job(spark, folder), t.lookup)


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return R.score_distribution(jobs.opportunity_scores_job(spark, folder), t.lookup)


def score_heat_grid(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return R.score_heat_grid(R.map_points(jobs.opportunity_scores_job(spark, folder), t.centroids(), t.lookup))


# ---------------------------------------------------------------- analyses

# What nearly every analysis of staged applications reads. Each names its other columns,
# so that no more than those are read and shuffled.
BASE = ("msa_md", "action_taken")
TRACT = ("census_tract", *BASE)


def tract_denial_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.tract_denial_trend(Inputs(spark, folder).staged([*TRACT, "activity_year", "is_collateral_denial"]))


def metro_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return A.metro_year_summary(t.staged([*TRACT, "activity_year", "is_collateral_denial"]), t.lookup)


def county_denials(spark: SparkSession, folder: str) -> DataFrame:
    return A.county_denials(Inputs(spark, folder).staged([*TRACT, "is_collateral_denial"]))


def reason_mix_by_race(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return A.reason_mix_by_race(t.staged([*BASE, "denial_reason_1", "race_group"]), t.lookup)


def tract_reason_shares(spark: SparkSession, folder: str) -> DataFrame:
    return A.tract_reason_shares(_denials(spark, folder))


def all_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.all_reason_counts(Inputs(spark, folder).staged([*BASE, "denial_reason_1", "denial_reason_2", "denial_reason_3", "denial_reason_4"]))


def race_denial_gap(spark: SparkSession, folder: str) -> DataFrame:
    return A.race_denial_gap(Inputs(spark, folder).staged([*TRACT, "race_group"]))


def race_gap_by_metro(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return A.race_gap_by_metro(t.staged([*BASE, "race_group", "is_collateral_denial"]), t.lookup)


def applicant_group_denials(spark: SparkSession, folder: str) -> DataFrame:
    return A.applicant_group_denials(Inputs(spark, folder).staged([*BASE, "derived_race", "derived_ethnicity", "derived_sex"]))


def unknown_tract_applications(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return A.unknown_tract_applications(t.staged(TRACT), t.demographics_raw())


def malformed_tract_ids(spark: SparkSession, folder: str) -> DataFrame:
    return A.malformed_tract_ids(Inputs(spark, folder).loaded(["derived_msa_md", "census_tract"]))


def smoothed_denial_rates(spark: SparkSession, folder: str) -> DataFrame:
    staged = materialize(Inputs(spark, folder).staged(M.MART_INPUTS))
    return A.smoothed_denial_rates(staged, M.tract_denials(staged))


def lender_denial_rates(spark: SparkSession, folder: str) -> DataFrame:
    return A.lender_denial_rates(Inputs(spark, folder).staged([*BASE, "lei", "is_collateral_denial"]))


def lender_market_share(spark: SparkSession, folder: str) -> DataFrame:
    kept = materialize(Inputs(spark, folder).staged([*M.MART_INPUTS, "lei"]))
    return A.lender_market_share(kept, M.tract_denials(kept))


def lender_tract_reach(spark: SparkSession, folder: str) -> DataFrame:
    return A.lender_tract_reach(*_lenders_and_scores(spark, folder), Inputs(spark, folder).lookup)


def tract_denials_by_lender_size(spark: SparkSession, folder: str) -> DataFrame:
    return LN.tract_denials_by_lender_size(materialize(Inputs(spark, folder).staged([*M.MART_INPUTS, "lei"])))


def adjusted_denial_gap(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    risk = ["income", "debt_to_income_ratio", "loan_to_value_ratio", "loan_type"]
    return LN.adjusted_denial_gap(t.staged([*BASE, *risk, "race_group", "is_collateral_denial"]), t.lookup)


def lender_site_plan(spark: SparkSession, folder: str, sites: int = 10, distance_km: float = 5.0) -> DataFrame:
    return LN.lender_site_plan(jobs.opportunity_scores_job(spark, folder), Inputs(spark, folder).centroids(), sites, distance_km)


def income_band_denials(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return A.income_band_denials(t.staged([*BASE, "income", "race_group"]), t.lookup)


def dti_band_denials(spark: SparkSession, folder: str) -> DataFrame:
    return A.dti_band_denials(Inputs(spark, folder).staged([*BASE, "debt_to_income_ratio", "denial_reason_1"]))


def exempt_reporting_by_lender(spark: SparkSession, folder: str) -> DataFrame:
    fields = ["lei", "activity_year", "loan_to_value_ratio", "debt_to_income_ratio", "property_value", "interest_rate"]
    return A.exempt_reporting_by_lender(Inputs(spark, folder).loaded(fields))


def rate_disparity(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return A.rate_disparity(t.staged([*BASE, "interest_rate", "race_group"]), t.lookup)


def appraisal_gap(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return A.appraisal_gap(t.staged(["census_tract", "msa_md", "property_value", "is_collateral_denial"]), t.demographics())


def loan_amount_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.loan_amount_profile(materialize(Inputs(spark, folder).staged([*TRACT, "loan_amount"])))


def approx_loan_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_loan_amount_quantiles(Inputs(spark, folder).staged(["msa_md", "loan_amount"]))


def approx_distinct_lenders(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_lenders(Inputs(spark, folder).staged(["census_tract", "msa_md", "lei"]))


def denial_reason_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return A.denial_reason_trend(t.staged([*BASE, "activity_year", "denial_reason_1"]), t.lookup)


def lender_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return A.lender_coverage_gaps(*_lenders_and_scores(spark, folder), Inputs(spark, folder).lookup)


def tract_score_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return M.tract_score_history(t.staged([*M.MART_INPUTS, "activity_year"]), t.demographics())


# ---------------------------------------------------------------- spatial

def tract_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    scores = jobs.opportunity_scores_job(spark, folder)
    points = R.map_points(scores, t.centroids(), t.lookup)
    return G.tract_neighbors(R.top_tracts_by_metro(scores, t.lookup), points)


def opportunity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return G.opportunity_clusters(R.map_points(jobs.opportunity_scores_job(spark, folder), t.centroids(), t.lookup))


# ---------------------------------------------------------------- streaming

def _stream_places(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    root = warehouse_for(spark, folder, "stream")
    return f"{root}/{name}", f"{root}/_checkpoints/{name}"


def streaming_ingest_applications(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    target, checkpoint = _stream_places(spark, folder, "raw_applications")
    return STR.ingest_stream(spark, STR.read_application_stream(spark, folder), t.extract_files, target, checkpoint)


def streaming_tract_denials(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    target, checkpoint = _stream_places(spark, folder, "tract_counters")
    return STR.tract_denial_stream(spark, STR.read_application_stream(spark, folder), t.extract_files, t.lookup, target, checkpoint)


def landing_monitor(spark: SparkSession, folder: str) -> DataFrame:
    target, checkpoint = _stream_places(spark, folder, "landing")
    return STR.landing_stream(spark, STR.read_application_stream(spark, folder), target, checkpoint)


# ---------------------------------------------------------------- screens

def unmet_demand(spark: SparkSession, folder: str) -> DataFrame:
    return SC.unmet_demand(materialize(Inputs(spark, folder).staged([*M.MART_INPUTS, "lei", *[c for c in SC.APPLICANT if c != "census_tract"]])))


def lender_redlining_screen(spark: SparkSession, folder: str) -> DataFrame:
    return SC.lender_redlining_screen(Inputs(spark, folder).staged([*TRACT, "lei"]), _demographics(spark, folder), Inputs(spark, folder).lookup)


def denial_hot_spots(spark: SparkSession, folder: str, distance_km: float = 5.0, least_z: float = 1.96) -> DataFrame:
    t = Inputs(spark, folder)
    scores = jobs.opportunity_scores_job(spark, folder)
    return SC.denial_hot_spots(R.map_points(scores, t.centroids(), t.lookup), scores, distance_km, least_z)


def score_backtest(spark: SparkSession, folder: str) -> DataFrame:
    kept = materialize(Inputs(spark, folder).staged([*M.MART_INPUTS, "activity_year"]))
    return SC.score_backtest(M.tract_score_history(kept, _demographics(spark, folder)), kept)


def score_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    return SC.score_uncertainty(jobs.opportunity_scores_job(spark, folder))


# ---------------------------------------------------------------- model

def denial_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    kept = t.staged(MD.MODEL_INPUTS)
    path = warehouse_for(spark, folder, "models") + "/denial_propensity"
    log.info("the fitted model goes to %s", path)
    return MD.train_and_score(kept, model_path=path).scored
