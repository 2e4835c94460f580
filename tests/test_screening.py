"""Screens and the denial model over a few made-up applications."""

from __future__ import annotations

from tractscope.plans import model as MD
from tractscope.plans import screening as SC


def _applications(spark, loans):
    """Staged applications of one tract; each of ``loans`` is a lender, an action and an income."""
    schema = "lei string, action_taken long, income string, activity_year long, census_tract string, msa_md long, derived_race string"
    rows = spark.createDataFrame([(*x, 2022, "03009017900", 18340, "White") for x in loans], schema)
    return rows.selectExpr(
        "*", "'Not Hispanic or Latino' AS derived_ethnicity", "'Male' AS derived_sex", "'35-44' AS applicant_age",
        "'White Non-Hispanic' AS race_group", "false AS is_collateral_denial", "CAST(NULL AS STRING) AS denial_reason_1",
    )


def test_like_applicants_come_together_before_their_lenders_are_sorted(spark):
    kept = _applications(spark, [("a", 3, "50"), ("b", 1, "50"), ("a", 3, "60"), ("a", 1, "60"), ("a", 3, None), ("b", 1, None)])
    demand = SC.unmet_demand(kept, minimum=1)
    row = demand.first()
    assert (row.served_denials, row.unmet_denials, row.untraceable_denials) == (1, 1, 1)
    # Below the first step that looks for the least lender, rows are dealt out before the table is reached.
    steps = demand._jdf.queryExecution().executedPlan().toString().split("partial_min(lei")[1].splitlines()[1:]
    first = next(s for s in steps if "Exchange" in s or "Scan" in s)
    assert "Exchange hashpartitioning(activity_year" in first


def test_applications_are_scored_once(spark):
    loans = [(f"lender {i % 3}", 3 if i * 7 % 10 < 4 else 1, str(20 + i * 13 % 90)) for i in range(60)]
    kept = _applications(spark, loans).selectExpr(
        "'a.csv' AS source_file", "monotonically_increasing_id() AS line_no", "2022 + CAST(income AS INT) % 2 AS activity_year", "action_taken", "msa_md",
        "lei", "'1' AS loan_type", "'Conventional' AS derived_loan_product_type", "'<20%' AS debt_to_income_ratio", "applicant_age",
        "CAST(income AS DOUBLE) * 3000 AS loan_amount", "income", "'80' AS loan_to_value_ratio", "'300000' AS property_value",
    )
    fitted = MD.train_and_score(kept)
    denied = {r.line_no: r.action_taken == 3 for r in kept.where("activity_year = 2023").collect()}
    scores = {r.line_no: r.denial_probability for r in fitted.scored.collect()}
    assert scores.keys() == denied.keys()
    pairs = [(scores[a], scores[b]) for a in denied for b in denied if denied[a] and not denied[b]]
    assert abs(fitted.auc - sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)) < 1e-9
    # The result reads stored scores and doesn't apply the model again.
    assert "UDF" not in fitted.scored._jdf.queryExecution().optimizedPlan().toString()
