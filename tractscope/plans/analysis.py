"""Analyses of staged applications and the marts: trends, gaps, lenders, bands.

Every analysis is one or two groupings over staged rows or the marts. Groupings
on a key that may be hot (one lender holds about a tenth of all rows) rely on
Spark's partial aggregation, which combines rows per key inside each task
before the shuffle, so a hot key sends one row per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractscope import schemas as S
from tractscope.functions import columns as C
from tractscope.operators.joins import null_safe_join
from tractscope.plans.marts import SCORES_CTE, TRACT_DENIALS_CTE
from tractscope.plans.staging import DEMOGRAPHICS_RAW_CTE, STAGED_CTE
from tractscope.plans.reports import metro_of_codes, metro_skeleton

def denied() -> Column:
    return F.col("action_taken") == F.lit(S.ACTION_DENIED)


def originated() -> Column:
    return F.col("action_taken") == F.lit(S.ACTION_ORIGINATED)


def _rate(num: str, den: str) -> Column:
    return C.safe_ratio(num, den)


def _zero(c: str) -> Column:
    """A count column with 0 where a left join found no group."""
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def tract_denial_trend(staged: DataFrame, minimum: int = S.MIN_APPLICATIONS, first: int = 2022, second: int = 2023) -> DataFrame:
    """Change in denial rate and collateral share between two years, per (tract, code)."""
    yearly = staged.where(F.col("census_tract").isNotNull() & F.col("activity_year").isin(first, second)).groupBy(
        "census_tract", "msa_md"
    ).agg(
        *[
            agg
            for y in (first, second)
            for agg in (
                C.count_where(F.col("activity_year") == y).alias(f"applications_{y}"),
                C.count_where((F.col("activity_year") == y) & denied()).alias(f"_den_{y}"),
                C.count_where((F.col("activity_year") == y) & F.col("is_collateral_denial")).alias(f"_col_{y}"),
            )
        ]
    )
    out = yearly.where((F.col(f"applications_{first}") >= minimum) & (F.col(f"applications_{second}") >= minimum))
    return out.select(
        "census_tract", "msa_md", f"applications_{first}", f"applications_{second}",
        _rate(f"_den_{first}", f"applications_{first}").alias(f"denial_rate_{first}"),
        _rate(f"_den_{second}", f"applications_{second}").alias(f"denial_rate_{second}"),
        (_rate(f"_den_{second}", f"applications_{second}") - _rate(f"_den_{first}", f"applications_{first}")).alias("rate_change"),
        _rate(f"_col_{first}", f"_den_{first}").alias(f"collateral_pct_{first}"),
        _rate(f"_col_{second}", f"_den_{second}").alias(f"collateral_pct_{second}"),
    )


def metro_year_summary(staged: DataFrame, lookup: DataFrame, years: Sequence[int] = (2022, 2023)) -> DataFrame:
    """Per metro name and year: volume, denials, originations, rates and tracts touched.

    Distinct tracts are counted after grouping by (metro, year, tract), so the
    count needs no single-task distinct set.
    """
    named = staged.join(metro_of_codes(lookup), "msa_md")
    per_tract = named.groupBy("short_name", "activity_year", "census_tract").agg(
        F.count(F.lit(1)).alias("_a"), C.count_where(denied()).alias("_d"), C.count_where(originated()).alias("_o"),
        C.count_where(F.col("is_collateral_denial")).alias("_c"),
    )
    per_metro = per_tract.groupBy("short_name", "activity_year").agg(
        F.sum("_a").cast("long").alias("applications"), F.sum("_d").cast("long").alias("denials"),
        F.sum("_o").cast("long").alias("originated"), F.sum("_c").cast("long").alias("collateral_denials"),
        F.count("census_tract").alias("tracts"),
    )
    skeleton = metro_skeleton(lookup).select("short_name", F.explode(F.array(*[F.lit(int(y)).cast("long") for y in years])).alias("activity_year"))
    out = skeleton.join(per_metro, ["short_name", "activity_year"], "left")
    out = out.select(
        "short_name", "activity_year",
        *[_zero(c) for c in ("applications", "denials", "originated", "collateral_denials", "tracts")],
    )
    return out.select(
        "short_name", "activity_year", "applications", "denials", "originated", "collateral_denials",
        _rate("denials", "applications").alias("denial_rate"),
        _rate("collateral_denials", "denials").alias("collateral_denial_pct"),
        "tracts",
    )


def county_denials(staged: DataFrame) -> DataFrame:
    """Staged applications rolled up to counties (first five digits of valid tract ids)."""
    valid = staged.where(C.is_tract_code("census_tract")).withColumn("county_fips", F.substring("census_tract", 1, 5))
    per_tract = valid.groupBy("county_fips", "msa_md", "census_tract").agg(
        F.count(F.lit(1)).alias("_a"), C.count_where(denied()).alias("_d"), C.count_where(F.col("is_collateral_denial")).alias("_c")
    )
    out = per_tract.groupBy("county_fips", "msa_md").agg(
        F.sum("_a").cast("long").alias("applications"), F.sum("_d").cast("long").alias("denials"),
        F.sum("_c").cast("long").alias("collateral_denials"), F.count(F.lit(1)).alias("tracts"),
    )
    return out.select(
        "county_fips", "msa_md", "applications", "denials", "collateral_denials",
        _rate("denials", "applications").alias("denial_rate"),
        _rate("collateral_denials", "denials").alias("collateral_denial_pct"),
        "tracts",
    )


def _reason_skeleton(lookup: DataFrame, group_col: str, groups: Sequence[str]) -> DataFrame:
    combos = F.array(*[
        F.struct(F.lit(g).alias(group_col), F.lit(label).alias("denial_reason"), F.lit(code).alias("_code"))
        for g in groups
        for label in S.REPORT_REASON_ORDER
        for code, _, lab in S.REASONS
        if lab == label
    ])
    return metro_skeleton(lookup).select("short_name", F.inline(combos))


def reason_mix_by_race(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per metro and applicant race group, each of five first reasons as a share of their total."""
    codes = [code for code, _, _ in S.REASONS]
    counts = (
        staged.where(denied() & F.col("denial_reason_1").isin(*codes))
        .join(metro_of_codes(lookup), "msa_md")
        .groupBy("short_name", "race_group", F.col("denial_reason_1").alias("_code"))
        .agg(F.count(F.lit(1)).alias("denials"))
    )
    skeleton = _reason_skeleton(lookup, "race_group", S.RACE_GROUPS)
    out = skeleton.join(counts, ["short_name", "race_group", "_code"], "left").withColumn("denials", _zero("denials"))
    total = F.sum("denials").over(Window.partitionBy("short_name", "race_group"))
    return out.select(
        "short_name", "race_group", "denial_reason", "denials",
        F.when(total > 0, F.lit(100.0) * F.col("denials") / total).otherwise(F.lit(0.0)).alias("percentage"),
    )


def tract_reason_shares(denials: DataFrame) -> DataFrame:
    """Each tract's five first-reason counters as percentages of their sum."""
    names = ["dti_denials", "employment_denials", "credit_history_denials", "collateral_denials", "insufficient_cash_denials"]
    s = None
    for n in names:
        s = F.col(n) if s is None else s + F.col(n)
    out = denials.withColumn("reasoned_denials", s.cast("long"))
    pct = {
        "dti_pct": "dti_denials", "employment_pct": "employment_denials", "credit_history_pct": "credit_history_denials",
        "collateral_pct": "collateral_denials", "insufficient_cash_pct": "insufficient_cash_denials",
    }
    return out.select(
        "census_tract", "msa_md", "reasoned_denials",
        (F.col("total_denials") - F.col("reasoned_denials")).alias("unreasoned_denials"),
        *[
            F.when(F.col("reasoned_denials") > 0, F.lit(100.0) * F.col(c) / F.col("reasoned_denials")).otherwise(F.lit(0.0)).alias(p)
            for p, c in pct.items()
        ],
    )


def all_reason_counts(kept: DataFrame) -> DataFrame:
    """Per code and reason '1'..'9': denials citing it in any of four fields, and first."""
    reason_cols = ["denial_reason_1", "denial_reason_2", "denial_reason_3", "denial_reason_4"]
    denied_rows = kept.where(denied())
    aggs = []
    for code in [str(i) for i in range(1, 10)]:
        aggs.append(C.count_where(C.any_equal(reason_cols, code)).alias(f"_any{code}"))
        aggs.append(C.count_where(F.col("denial_reason_1") == F.lit(code)).alias(f"_first{code}"))
    wide = denied_rows.groupBy("msa_md").agg(*aggs)
    parts = ", ".join(f"'{i}', _any{i}, _first{i}" for i in range(1, 10))
    return wide.selectExpr("msa_md", f"stack(9, {parts}) as (reason_code, any_position, first_position)")


def race_denial_gap(staged: DataFrame, minimum: int = S.MIN_APPLICATIONS) -> DataFrame:
    """Per tract with enough applications: minority and white non-Hispanic denial rates and their gap."""
    m = F.col("race_group") == F.lit(S.GROUP_MINORITY)
    w = F.col("race_group") == F.lit(S.GROUP_WHITE)
    out = staged.groupBy("census_tract", "msa_md").agg(
        F.count(F.lit(1)).alias("_n"), C.count_where(m).alias("minority_applications"), C.count_where(w).alias("white_applications"),
        C.count_where(m & denied()).alias("_md"), C.count_where(w & denied()).alias("_wd"),
    ).where(F.col("_n") >= minimum)
    mr = _rate("_md", "minority_applications")
    wr = _rate("_wd", "white_applications")
    return out.select(
        "census_tract", "msa_md", "minority_applications", "white_applications",
        mr.alias("minority_denial_rate"), wr.alias("white_denial_rate"), (mr - wr).alias("rate_gap"),
    )


def race_gap_by_metro(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per metro and race group: denial and collateral rates, and the gap to the other group."""
    per = staged.join(metro_of_codes(lookup), "msa_md").groupBy("short_name", "race_group").agg(
        F.count(F.lit(1)).alias("applications"), C.count_where(denied()).alias("denials"),
        C.count_where(F.col("is_collateral_denial")).alias("collateral_denials"),
    )
    skeleton = metro_skeleton(lookup).select("short_name", F.explode(F.array(*[F.lit(g) for g in S.RACE_GROUPS])).alias("race_group"))
    out = skeleton.join(per, ["short_name", "race_group"], "left").select(
        "short_name", "race_group", _zero("applications"), _zero("denials"), _zero("collateral_denials")
    )
    out = out.withColumn("denial_rate", _rate("denials", "applications")).withColumn(
        "collateral_rate", _rate("collateral_denials", "applications")
    )
    other = F.sum(F.col("denial_rate")).over(Window.partitionBy("short_name")) - F.col("denial_rate")
    both = F.count(F.col("denial_rate")).over(Window.partitionBy("short_name")) == 2
    return out.withColumn("rate_gap", F.when(both & F.col("denial_rate").isNotNull(), F.col("denial_rate") - other))


def applicant_group_denials(staged: DataFrame) -> DataFrame:
    """Denial rate per code by derived race, ethnicity and sex labels, exactly as text."""
    return staged.groupBy("msa_md", "derived_race", "derived_ethnicity", "derived_sex").agg(
        F.count(F.lit(1)).alias("applications"), C.count_where(denied()).alias("denials")
    ).withColumn("denial_rate", _rate("denials", "applications"))


def unknown_tract_applications(staged: DataFrame, demographics_raw: DataFrame) -> DataFrame:
    """Staged applications whose tract id matches no census tract (exact text)."""
    known = demographics_raw.select("census_tract").where(F.col("census_tract").isNotNull()).distinct()
    rows = staged.where(F.col("census_tract").isNotNull()).join(known, "census_tract", "left_anti")
    return rows.groupBy("msa_md", "census_tract").agg(
        F.count(F.lit(1)).alias("applications"), C.count_where(denied()).alias("denials")
    )


def malformed_tract_ids(loaded: DataFrame) -> DataFrame:
    """Loaded applications whose tract id is not eleven ASCII digits, per code and value."""
    bad = loaded.where(F.col("census_tract").isNotNull() & ~C.is_tract_code("census_tract"))
    return bad.groupBy("derived_msa_md", "census_tract").agg(F.count(F.lit(1)).alias("rows"))


def smoothed_denial_rates(staged: DataFrame, denials: DataFrame, k: float = 20.0) -> DataFrame:
    """Each tract's denial rate shrunk toward its code's rate with a prior of k applications."""
    metro = staged.groupBy("msa_md").agg(_rate_expr().alias("metro_rate"))
    out = denials.join(metro, "msa_md", "left")
    smoothed = (F.col("total_denials") + F.lit(float(k)) * F.col("metro_rate")) / (F.col("total_applications") + F.lit(float(k)))
    return out.select(
        "census_tract", "msa_md", "total_applications", "denial_rate", "metro_rate",
        smoothed.alias("smoothed_rate"), (smoothed - F.col("denial_rate")).alias("shrinkage"),
    )


def _rate_expr() -> Column:
    return C.safe_ratio(C.count_where(denied()), F.count(F.lit(1)))


def lender_denial_rates(kept: DataFrame) -> DataFrame:
    """Per lender and code: volume, denials, denial rate and collateral share; NULL lender kept."""
    out = kept.groupBy("lei", "msa_md").agg(
        F.count(F.lit(1)).alias("applications"), C.count_where(denied()).alias("denials"),
        C.count_where(F.col("is_collateral_denial")).alias("collateral_denials"),
    )
    return out.select(
        "lei", "msa_md", "applications", "denials", "collateral_denials",
        _rate("denials", "applications").alias("denial_rate"),
        _rate("collateral_denials", "denials").alias("collateral_denial_pct"),
    )


def originations_by_lender(kept: DataFrame, *also: str) -> DataFrame:
    """Originated loans ``_n`` per tract, metro code and lender, and per further columns ``also``.

    Few loans share a tract and a lender. Counting before the shuffle would hardly save rows, and
    each task would hold a group for nearly every loan it reads. So the loans are dealt out first.
    """
    keys = ["census_tract", "msa_md", "lei", *also]
    loans = kept.where(originated() & F.col("lei").isNotNull()).select(*keys)
    return loans.repartition(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def lender_market_share(kept: DataFrame, denials: DataFrame) -> DataFrame:
    """Per mart tract: lenders of originated loans, the leading one, its share and the HHI.

    Two groupings: originations per (tract, lender), then per tract. The leader
    is the lender with most originations, ties to the smallest id.
    """
    per_tract = originations_by_lender(kept).groupBy("census_tract", "msa_md").agg(
        F.sum("_n").cast("long").alias("originations"),
        F.count(F.lit(1)).alias("lenders"),
        F.min(F.struct((-F.col("_n")).alias("n"), "lei")).alias("_top"),
        F.sum(F.col("_n") * F.col("_n")).cast("double").alias("_sq"),
    )
    keys = denials.select("census_tract", "msa_md")
    out = null_safe_join(keys, per_tract, ["census_tract", "msa_md"], "left")
    has = F.coalesce(F.col("originations"), F.lit(0)) > 0
    return out.select(
        "census_tract", "msa_md",
        F.coalesce(F.col("originations"), F.lit(0)).cast("long").alias("originations"),
        F.coalesce(F.col("lenders"), F.lit(0)).cast("long").alias("lenders"),
        F.when(has, F.col("_top.lei")).alias("top_lei"),
        F.when(has, -F.col("_top.n") / F.col("originations")).alias("top_share"),
        F.when(has, F.col("_sq") / (F.col("originations").cast("double") * F.col("originations"))).alias("hhi"),
    )


def lender_tract_reach(kept: DataFrame, scores: DataFrame, lookup: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Per lender and metro: originations, those in high-opportunity tracts, and tracts served."""
    high = scores.where(F.col("opportunity_score") >= threshold).select("census_tract", "msa_md").distinct().withColumn("_high", F.lit(True))
    per_tract = originations_by_lender(kept.join(metro_of_codes(lookup), "msa_md"), "short_name")
    tagged = null_safe_join(per_tract, high, ["census_tract", "msa_md"], "left")
    is_high = F.coalesce(F.col("_high"), F.lit(False))
    out = tagged.groupBy("lei", "short_name").agg(
        F.sum("_n").cast("long").alias("originations"),
        F.coalesce(F.sum(F.when(is_high, F.col("_n"))), F.lit(0)).cast("long").alias("high_tract_originations"),
        C.count_where(is_high).alias("high_tracts_served"),
    )
    return out.withColumn("high_tract_share", _rate("high_tract_originations", "originations"))


# Applicant income bands in thousands of dollars: label and lower bound, ascending.
INCOME_BANDS = [("<50", 0), ("50-99", 50), ("100-149", 100), ("150+", 150)]


def income_band(income: Column, bands: Sequence[tuple[str, int]] = INCOME_BANDS) -> Column:
    """Band label of an income in thousands; 'unknown' for negative or unreadable values."""
    value = F.when(C.is_signed_integer(income), income.try_cast("long"))
    expr = F.when(value.isNull() | (value < F.lit(bands[0][1])), F.lit("unknown"))
    for i in range(len(bands) - 1, -1, -1):
        label, low = bands[i]
        expr = expr.when(value >= F.lit(low), F.lit(label))
    return expr.otherwise(F.lit("unknown"))


def income_band_denials(kept: DataFrame, lookup: DataFrame) -> DataFrame:
    """Denial rates by applicant income band and race group within each metro."""
    rows = kept.join(metro_of_codes(lookup), "msa_md").withColumn("income_band", income_band(F.col("income")))
    out = rows.groupBy("short_name", "income_band", "race_group").agg(
        F.count(F.lit(1)).alias("applications"), C.count_where(denied()).alias("denials")
    )
    return out.withColumn("denial_rate", _rate("denials", "applications"))


def dti_band_denials(kept: DataFrame) -> DataFrame:
    """Denial rate and debt-to-income denials per reported debt-to-income value and code."""
    out = kept.groupBy("msa_md", "debt_to_income_ratio").agg(
        F.count(F.lit(1)).alias("applications"), C.count_where(denied()).alias("denials"),
        C.count_where(denied() & (F.col("denial_reason_1") == F.lit("1"))).alias("dti_denials"),
    )
    return out.withColumn("denial_rate", _rate("denials", "applications"))


def exempt_reporting_by_lender(loaded: DataFrame) -> DataFrame:
    """Per lender and year: rows, and how many carry 'Exempt' in four pricing fields."""
    fields = {
        "ltv_exempt": "loan_to_value_ratio", "dti_exempt": "debt_to_income_ratio",
        "property_value_exempt": "property_value", "rate_exempt": "interest_rate",
    }
    out = loaded.groupBy("lei", "activity_year").agg(
        F.count(F.lit(1)).alias("rows"),
        *[C.count_where(F.col(c) == F.lit("Exempt")).alias(name) for name, c in fields.items()],
        C.count_where(C.any_equal(list(fields.values()), "Exempt")).alias("_any"),
    )
    return out.select(
        "lei", "activity_year", "rows", *fields, _rate("_any", "rows").alias("any_exempt_share"),
    )


def rate_disparity(kept: DataFrame, lookup: DataFrame) -> DataFrame:
    """Mean interest rate of originated loans per metro and race group, and the gap."""
    rated = kept.where(originated() & C.is_plain_decimal("interest_rate")).join(metro_of_codes(lookup), "msa_md")
    per = rated.groupBy("short_name", "race_group").agg(
        F.count(F.lit(1)).alias("loans"), F.avg(F.col("interest_rate").cast("double")).alias("mean_rate")
    )
    skeleton = metro_skeleton(lookup).select("short_name", F.explode(F.array(*[F.lit(g) for g in S.RACE_GROUPS])).alias("race_group"))
    out = skeleton.join(per, ["short_name", "race_group"], "left").select("short_name", "race_group", _zero("loans"), "mean_rate")
    w = Window.partitionBy("short_name")
    other = F.sum("mean_rate").over(w) - F.col("mean_rate")
    both = F.count("mean_rate").over(w) == 2
    return out.withColumn("rate_gap", F.when(both & F.col("mean_rate").isNotNull(), F.col("mean_rate") - other))


def appraisal_gap(kept: DataFrame, demographics: DataFrame) -> DataFrame:
    """Reported property values against the tract's census median home value."""
    valued = kept.where(C.is_plain_decimal("property_value")).withColumn("_pv", F.col("property_value").cast("double")).where(F.col("_pv") > 0)
    homes = demographics.where(F.col("median_home_value") > 0).select("census_tract", "median_home_value")
    joined = valued.join(homes, "census_tract")
    out = joined.groupBy("census_tract", "msa_md").agg(
        F.count(F.lit(1)).alias("valued_applications"), F.avg("_pv").alias("mean_property_value"),
        F.first("median_home_value").alias("median_home_value"),
        C.count_where(F.col("is_collateral_denial")).alias("collateral_denials"),
    )
    return out.select(
        "census_tract", "msa_md", "valued_applications", "mean_property_value", "median_home_value",
        (F.col("mean_property_value") / F.col("median_home_value")).alias("value_ratio"),
        "collateral_denials", _rate("collateral_denials", "valued_applications").alias("collateral_rate"),
    )


def loan_amount_profile(staged: DataFrame, minimum: int = S.MIN_APPLICATIONS) -> DataFrame:
    """Per tract with enough applications: min, lower median, max and mean amount, and mean originated amount.

    The lower median is the amount at position ceil(n / 2) of the n non-NULL
    amounts. Amounts are counted
    per (tract, amount) first, then a running count over a tract's distinct
    amounts finds the median, so a large tract never buffers its rows in one place.
    """
    keys = ["census_tract", "msa_md"]
    stats = staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("applications"), F.min("loan_amount").alias("min_amount"),
        F.max("loan_amount").alias("max_amount"), F.avg("loan_amount").alias("mean_amount"),
        F.avg(F.when(originated(), F.col("loan_amount"))).alias("originated_mean_amount"),
    ).where(F.col("applications") >= minimum)
    amounts = staged.where(F.col("loan_amount").isNotNull()).groupBy(*keys, "loan_amount").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(F.col("loan_amount").asc_nulls_first())
    running = amounts.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*keys))
    )
    median = running.where(F.col("_cum") >= F.ceil(F.col("_n") / 2)).groupBy(*keys).agg(F.min("loan_amount").alias("median_amount"))
    out = null_safe_join(stats, median, keys, "left")
    return out.select(*keys, "applications", "min_amount", "median_amount", "max_amount", "mean_amount", "originated_mean_amount")


def approx_loan_amount_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of amounts per code (rank error about 1/accuracy)."""
    q = F.percentile_approx("loan_amount", [0.5, 0.9, 0.99], accuracy)
    out = staged.groupBy("msa_md").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("msa_md", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def approx_distinct_lenders(kept: DataFrame, minimum: int = S.MIN_APPLICATIONS, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct lenders per mart tract, from a HyperLogLog++ sketch per group."""
    out = kept.groupBy("census_tract", "msa_md").agg(
        F.count(F.lit(1)).alias("total_applications"), F.approx_count_distinct("lei", rsd).alias("approx_lenders")
    )
    return out.where(F.col("total_applications") >= minimum)


def denial_reason_trend(staged: DataFrame, lookup: DataFrame, years: Sequence[int] = (2022, 2023)) -> DataFrame:
    """Per metro and year, each of five first denial reasons as a share of their total.

    Shows whether, say, collateral (appraisal) denials grow between years. Every
    metro gets ten rows per year, with 0 where a metro-year has no such denials.
    """
    codes = [code for code, _, _ in S.REASONS]
    counts = (
        staged.where(denied() & F.col("denial_reason_1").isin(*codes) & F.col("activity_year").isin(*years))
        .join(metro_of_codes(lookup), "msa_md")
        .groupBy("short_name", "activity_year", F.col("denial_reason_1").alias("_code"))
        .agg(F.count(F.lit(1)).alias("denials"))
    )
    combos = F.array(*[
        F.struct(F.lit(int(y)).cast("long").alias("activity_year"), F.lit(label).alias("denial_reason"), F.lit(code).alias("_code"))
        for y in years
        for label in S.REPORT_REASON_ORDER
        for code, _, lab in S.REASONS
        if lab == label
    ])
    skeleton = metro_skeleton(lookup).select("short_name", F.inline(combos))
    out = skeleton.join(counts, ["short_name", "activity_year", "_code"], "left").withColumn("denials", _zero("denials"))
    total = F.sum("denials").over(Window.partitionBy("short_name", "activity_year"))
    return out.select(
        "short_name", "activity_year", "denial_reason", "denials",
        F.when(total > 0, F.lit(100.0) * F.col("denials") / total).otherwise(F.lit(0.0)).alias("percentage"),
    )


def lender_coverage_gaps(kept: DataFrame, scores: DataFrame, lookup: DataFrame, threshold: float = 0.7) -> DataFrame:
    """High-opportunity tracts with how many lenders originate there.

    One row per scored tract with a score of at least ``threshold``: its
    applications, originations, distinct originating lenders and applications
    per lender (NULL with no lender). Few lenders behind many applications mark
    a tract a new lender could serve.
    """
    high = scores.where(F.col("opportunity_score") >= threshold).select(
        "census_tract", "msa_md", "opportunity_score", "total_applications"
    )
    per_tract = originations_by_lender(kept).groupBy("census_tract", "msa_md").agg(
        F.sum("_n").cast("long").alias("originations"), F.count(F.lit(1)).alias("lenders")
    )
    out = null_safe_join(high, per_tract, ["census_tract", "msa_md"], "left").join(metro_of_codes(lookup), "msa_md", "left")
    return out.select(
        "census_tract", "msa_md", "short_name", "opportunity_score", "total_applications",
        _zero("originations"), _zero("lenders"),
        C.safe_ratio("total_applications", F.when(F.col("lenders") > 0, F.col("lenders"))).alias("applications_per_lender"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the analyses, built on the staged-rows and mart fragments.

_METROS = """,
codes AS (SELECT DISTINCT msa_md, short_name FROM metro_lookup),
metros AS (SELECT DISTINCT short_name FROM metro_lookup)
"""
ANALYSIS_CTE = TRACT_DENIALS_CTE + _METROS

TRACT_DENIAL_TREND_SQL = "WITH " + ANALYSIS_CTE + """,
y AS (
  SELECT census_tract, msa_md,
    count(*) FILTER (WHERE activity_year = 2022) AS a22, count(*) FILTER (WHERE activity_year = 2023) AS a23,
    count(*) FILTER (WHERE activity_year = 2022 AND action_taken = 3) AS d22,
    count(*) FILTER (WHERE activity_year = 2023 AND action_taken = 3) AS d23,
    count(*) FILTER (WHERE activity_year = 2022 AND is_collateral_denial) AS c22,
    count(*) FILTER (WHERE activity_year = 2023 AND is_collateral_denial) AS c23
  FROM staged WHERE census_tract IS NOT NULL GROUP BY ALL)
SELECT census_tract, msa_md, a22 AS applications_2022, a23 AS applications_2023,
       d22::DOUBLE / a22 AS denial_rate_2022, d23::DOUBLE / a23 AS denial_rate_2023,
       d23::DOUBLE / a23 - d22::DOUBLE / a22 AS rate_change,
       c22::DOUBLE / NULLIF(d22, 0) AS collateral_pct_2022, c23::DOUBLE / NULLIF(d23, 0) AS collateral_pct_2023
FROM y WHERE a22 >= 10 AND a23 >= 10
"""

METRO_YEAR_SUMMARY_SQL = "WITH " + ANALYSIS_CTE + """,
agg AS (
  SELECT c.short_name, s.activity_year, count(*) AS applications,
         count(*) FILTER (WHERE action_taken = 3) AS denials, count(*) FILTER (WHERE action_taken = 1) AS originated,
         count(*) FILTER (WHERE is_collateral_denial) AS collateral_denials, count(DISTINCT census_tract) AS tracts
  FROM staged s JOIN codes c USING (msa_md) GROUP BY ALL)
SELECT m.short_name, y.activity_year, coalesce(a.applications, 0) AS applications, coalesce(a.denials, 0) AS denials,
       coalesce(a.originated, 0) AS originated, coalesce(a.collateral_denials, 0) AS collateral_denials,
       a.denials::DOUBLE / NULLIF(a.applications, 0) AS denial_rate,
       a.collateral_denials::DOUBLE / NULLIF(a.denials, 0) AS collateral_denial_pct,
       coalesce(a.tracts, 0) AS tracts
FROM metros m CROSS JOIN (VALUES (2022::BIGINT), (2023::BIGINT)) y(activity_year)
LEFT JOIN agg a ON a.short_name = m.short_name AND a.activity_year = y.activity_year
"""

COUNTY_DENIALS_SQL = "WITH " + ANALYSIS_CTE + """
SELECT substr(census_tract, 1, 5) AS county_fips, msa_md, count(*) AS applications,
       count(*) FILTER (WHERE action_taken = 3) AS denials, count(*) FILTER (WHERE is_collateral_denial) AS collateral_denials,
       (count(*) FILTER (WHERE action_taken = 3))::DOUBLE / count(*) AS denial_rate,
       (count(*) FILTER (WHERE is_collateral_denial))::DOUBLE / NULLIF(count(*) FILTER (WHERE action_taken = 3), 0) AS collateral_denial_pct,
       count(DISTINCT census_tract) AS tracts
FROM staged WHERE regexp_full_match(census_tract, '[0-9]{11}') GROUP BY ALL
"""

REASON_MIX_BY_RACE_SQL = "WITH " + ANALYSIS_CTE + """,
counts AS (
  SELECT c.short_name, s.race_group, s.denial_reason_1 AS code, count(*) AS n
  FROM staged s JOIN codes c USING (msa_md)
  WHERE s.action_taken = 3 AND s.denial_reason_1 IN ('1', '2', '3', '4', '5') GROUP BY ALL),
skeleton AS (
  SELECT m.short_name, g.race_group, r.denial_reason, r.code
  FROM metros m, (VALUES ('Minority'), ('White Non-Hispanic')) g(race_group),
       (VALUES ('Collateral', '4'), ('Debt-to-Income', '1'), ('Credit History', '3'), ('Employment', '2'), ('Insufficient Cash', '5')) r(denial_reason, code)),
joined AS (
  SELECT k.short_name, k.race_group, k.denial_reason, coalesce(c.n, 0) AS denials
  FROM skeleton k LEFT JOIN counts c USING (short_name, race_group, code))
SELECT short_name, race_group, denial_reason, denials,
  CASE WHEN sum(denials) OVER (PARTITION BY short_name, race_group) > 0
       THEN 100.0 * denials / sum(denials) OVER (PARTITION BY short_name, race_group) ELSE 0.0 END AS percentage
FROM joined
"""

TRACT_REASON_SHARES_SQL = "WITH " + ANALYSIS_CTE + """,
s AS (SELECT *, dti_denials + employment_denials + credit_history_denials + collateral_denials + insufficient_cash_denials AS r
      FROM tract_denials)
SELECT census_tract, msa_md, r AS reasoned_denials, total_denials - r AS unreasoned_denials,
  CASE WHEN r > 0 THEN 100.0 * dti_denials / r ELSE 0.0 END AS dti_pct,
  CASE WHEN r > 0 THEN 100.0 * employment_denials / r ELSE 0.0 END AS employment_pct,
  CASE WHEN r > 0 THEN 100.0 * credit_history_denials / r ELSE 0.0 END AS credit_history_pct,
  CASE WHEN r > 0 THEN 100.0 * collateral_denials / r ELSE 0.0 END AS collateral_pct,
  CASE WHEN r > 0 THEN 100.0 * insufficient_cash_denials / r ELSE 0.0 END AS insufficient_cash_pct
FROM s
"""

ALL_REASON_COUNTS_SQL = "WITH " + ANALYSIS_CTE + """,
d AS (SELECT * FROM staged WHERE action_taken = 3)
SELECT d.msa_md, c.code AS reason_code,
  count(*) FILTER (WHERE coalesce(denial_reason_1 = c.code, false) OR coalesce(denial_reason_2 = c.code, false)
                      OR coalesce(denial_reason_3 = c.code, false) OR coalesce(denial_reason_4 = c.code, false)) AS any_position,
  count(*) FILTER (WHERE denial_reason_1 = c.code) AS first_position
FROM d CROSS JOIN (SELECT i::VARCHAR AS code FROM range(1, 10) t(i)) c GROUP BY ALL
"""

RACE_DENIAL_GAP_SQL = "WITH " + ANALYSIS_CTE + """,
g AS (
  SELECT census_tract, msa_md,
    count(*) FILTER (WHERE race_group = 'Minority') AS ma, count(*) FILTER (WHERE race_group = 'White Non-Hispanic') AS wa,
    count(*) FILTER (WHERE race_group = 'Minority' AND action_taken = 3) AS md,
    count(*) FILTER (WHERE race_group = 'White Non-Hispanic' AND action_taken = 3) AS wd
  FROM staged GROUP BY ALL)
SELECT t.census_tract, t.msa_md, g.ma AS minority_applications, g.wa AS white_applications,
  g.md::DOUBLE / NULLIF(g.ma, 0) AS minority_denial_rate, g.wd::DOUBLE / NULLIF(g.wa, 0) AS white_denial_rate,
  g.md::DOUBLE / NULLIF(g.ma, 0) - g.wd::DOUBLE / NULLIF(g.wa, 0) AS rate_gap
FROM tract_denials t JOIN g ON t.census_tract IS NOT DISTINCT FROM g.census_tract AND t.msa_md = g.msa_md
"""

RACE_GAP_BY_METRO_SQL = "WITH " + ANALYSIS_CTE + """,
agg AS (
  SELECT c.short_name, s.race_group, count(*) AS applications, count(*) FILTER (WHERE action_taken = 3) AS denials,
         count(*) FILTER (WHERE is_collateral_denial) AS collateral_denials
  FROM staged s JOIN codes c USING (msa_md) GROUP BY ALL),
per_group AS (
  SELECT m.short_name, g.race_group, coalesce(a.applications, 0) AS applications, coalesce(a.denials, 0) AS denials,
         coalesce(a.collateral_denials, 0) AS collateral_denials,
         a.denials::DOUBLE / NULLIF(a.applications, 0) AS denial_rate,
         a.collateral_denials::DOUBLE / NULLIF(a.applications, 0) AS collateral_rate
  FROM metros m CROSS JOIN (VALUES ('Minority'), ('White Non-Hispanic')) g(race_group)
  LEFT JOIN agg a ON a.short_name = m.short_name AND a.race_group = g.race_group)
SELECT f.*, f.denial_rate - o.denial_rate AS rate_gap
FROM per_group f JOIN per_group o ON o.short_name = f.short_name AND o.race_group <> f.race_group
"""

APPLICANT_GROUP_DENIALS_SQL = "WITH " + ANALYSIS_CTE + """
SELECT msa_md, derived_race, derived_ethnicity, derived_sex, count(*) AS applications,
       count(*) FILTER (WHERE action_taken = 3) AS denials,
       (count(*) FILTER (WHERE action_taken = 3))::DOUBLE / count(*) AS denial_rate
FROM staged GROUP BY ALL
"""

UNKNOWN_TRACT_APPLICATIONS_SQL = "WITH " + ANALYSIS_CTE + """
SELECT msa_md, census_tract, count(*) AS applications, count(*) FILTER (WHERE action_taken = 3) AS denials
FROM staged
WHERE census_tract IS NOT NULL
  AND census_tract NOT IN (SELECT census_tract FROM demographics_raw WHERE census_tract IS NOT NULL)
GROUP BY ALL
"""

MALFORMED_TRACT_IDS_SQL = "WITH " + ANALYSIS_CTE + """
SELECT derived_msa_md, census_tract, count(*) AS rows FROM ingested
WHERE census_tract IS NOT NULL AND NOT regexp_full_match(census_tract, '[0-9]{11}') GROUP BY ALL
"""

SMOOTHED_DENIAL_RATES_SQL = "WITH " + ANALYSIS_CTE + """,
mr AS (SELECT msa_md, (count(*) FILTER (WHERE action_taken = 3))::DOUBLE / count(*) AS metro_rate FROM staged GROUP BY ALL)
SELECT t.census_tract, t.msa_md, t.total_applications, t.denial_rate, mr.metro_rate,
       (t.total_denials + 20.0::DOUBLE * mr.metro_rate) / (t.total_applications + 20.0::DOUBLE) AS smoothed_rate,
       (t.total_denials + 20.0::DOUBLE * mr.metro_rate) / (t.total_applications + 20.0::DOUBLE) - t.denial_rate AS shrinkage
FROM tract_denials t LEFT JOIN mr USING (msa_md)
"""

LENDER_DENIAL_RATES_SQL = "WITH " + ANALYSIS_CTE + """
SELECT lei, msa_md, count(*) AS applications, count(*) FILTER (WHERE action_taken = 3) AS denials,
       count(*) FILTER (WHERE is_collateral_denial) AS collateral_denials,
       (count(*) FILTER (WHERE action_taken = 3))::DOUBLE / count(*) AS denial_rate,
       (count(*) FILTER (WHERE is_collateral_denial))::DOUBLE / NULLIF(count(*) FILTER (WHERE action_taken = 3), 0) AS collateral_denial_pct
FROM staged GROUP BY ALL
"""

LENDER_MARKET_SHARE_SQL = "WITH " + ANALYSIS_CTE + """,
pl AS (SELECT census_tract, msa_md, lei, count(*) AS n FROM staged WHERE action_taken = 1 AND lei IS NOT NULL GROUP BY ALL),
pt AS (
  SELECT census_tract, msa_md, sum(n) AS originations, count(*) AS lenders, max(n) AS top_n,
         sum(n * n)::DOUBLE AS sq
  FROM pl GROUP BY ALL),
leader AS (
  SELECT pl.census_tract, pl.msa_md, min(pl.lei) AS top_lei
  FROM pl JOIN pt ON pl.census_tract IS NOT DISTINCT FROM pt.census_tract AND pl.msa_md = pt.msa_md AND pl.n = pt.top_n
  GROUP BY ALL)
SELECT t.census_tract, t.msa_md, coalesce(pt.originations, 0)::BIGINT AS originations, coalesce(pt.lenders, 0) AS lenders,
       leader.top_lei, pt.top_n::DOUBLE / pt.originations AS top_share, pt.sq / (pt.originations::DOUBLE * pt.originations) AS hhi
FROM tract_denials t
LEFT JOIN pt ON t.census_tract IS NOT DISTINCT FROM pt.census_tract AND t.msa_md = pt.msa_md
LEFT JOIN leader ON t.census_tract IS NOT DISTINCT FROM leader.census_tract AND t.msa_md = leader.msa_md
"""

INCOME_BAND_DENIALS_SQL = "WITH " + ANALYSIS_CTE + """,
b AS (
  SELECT c.short_name, s.race_group, s.action_taken,
    CASE WHEN NOT coalesce(regexp_full_match(s.income, '-?[0-9]+'), false) THEN 'unknown'
         WHEN TRY_CAST(s.income AS BIGINT) IS NULL OR TRY_CAST(s.income AS BIGINT) < 0 THEN 'unknown'
         WHEN TRY_CAST(s.income AS BIGINT) >= 150 THEN '150+'
         WHEN TRY_CAST(s.income AS BIGINT) >= 100 THEN '100-149'
         WHEN TRY_CAST(s.income AS BIGINT) >= 50 THEN '50-99'
         ELSE '<50' END AS income_band
  FROM staged s JOIN codes c USING (msa_md))
SELECT short_name, income_band, race_group, count(*) AS applications, count(*) FILTER (WHERE action_taken = 3) AS denials,
       (count(*) FILTER (WHERE action_taken = 3))::DOUBLE / count(*) AS denial_rate
FROM b GROUP BY ALL
"""

DTI_BAND_DENIALS_SQL = "WITH " + ANALYSIS_CTE + """
SELECT msa_md, debt_to_income_ratio, count(*) AS applications, count(*) FILTER (WHERE action_taken = 3) AS denials,
       count(*) FILTER (WHERE action_taken = 3 AND denial_reason_1 = '1') AS dti_denials,
       (count(*) FILTER (WHERE action_taken = 3))::DOUBLE / count(*) AS denial_rate
FROM staged GROUP BY ALL
"""

EXEMPT_REPORTING_BY_LENDER_SQL = "WITH " + ANALYSIS_CTE + """
SELECT lei, activity_year, count(*) AS rows,
  count(*) FILTER (WHERE loan_to_value_ratio = 'Exempt') AS ltv_exempt,
  count(*) FILTER (WHERE debt_to_income_ratio = 'Exempt') AS dti_exempt,
  count(*) FILTER (WHERE property_value = 'Exempt') AS property_value_exempt,
  count(*) FILTER (WHERE interest_rate = 'Exempt') AS rate_exempt,
  (count(*) FILTER (WHERE coalesce(loan_to_value_ratio = 'Exempt', false) OR coalesce(debt_to_income_ratio = 'Exempt', false)
      OR coalesce(property_value = 'Exempt', false) OR coalesce(interest_rate = 'Exempt', false)))::DOUBLE / count(*) AS any_exempt_share
FROM ingested GROUP BY ALL
"""

RATE_DISPARITY_SQL = "WITH " + ANALYSIS_CTE + """,
agg AS (
  SELECT c.short_name, s.race_group, count(*) AS loans, avg(CAST(s.interest_rate AS DOUBLE)) AS mean_rate
  FROM staged s JOIN codes c USING (msa_md)
  WHERE s.action_taken = 1 AND regexp_full_match(s.interest_rate, '[0-9]+(\\.[0-9]+)?') GROUP BY ALL),
per_group AS (
  SELECT m.short_name, g.race_group, coalesce(a.loans, 0) AS loans, a.mean_rate
  FROM metros m CROSS JOIN (VALUES ('Minority'), ('White Non-Hispanic')) g(race_group)
  LEFT JOIN agg a ON a.short_name = m.short_name AND a.race_group = g.race_group)
SELECT f.*, f.mean_rate - o.mean_rate AS rate_gap
FROM per_group f JOIN per_group o ON o.short_name = f.short_name AND o.race_group <> f.race_group
"""

APPRAISAL_GAP_SQL = "WITH " + ANALYSIS_CTE + """,
v AS (
  SELECT s.census_tract, s.msa_md, CAST(s.property_value AS DOUBLE) AS pv, s.is_collateral_denial, d.median_home_value
  FROM staged s JOIN demographics d ON d.census_tract = s.census_tract
  WHERE regexp_full_match(s.property_value, '[0-9]+(\\.[0-9]+)?') AND CAST(s.property_value AS DOUBLE) > 0
    AND d.median_home_value > 0)
SELECT census_tract, msa_md, count(*) AS valued_applications, avg(pv) AS mean_property_value,
       any_value(median_home_value) AS median_home_value, avg(pv) / any_value(median_home_value) AS value_ratio,
       count(*) FILTER (WHERE is_collateral_denial) AS collateral_denials,
       (count(*) FILTER (WHERE is_collateral_denial))::DOUBLE / count(*) AS collateral_rate
FROM v GROUP BY ALL
"""

LOAN_AMOUNT_PROFILE_SQL = "WITH " + ANALYSIS_CTE + """,
p AS (
  SELECT census_tract, msa_md, count(*) AS applications, min(loan_amount) AS min_amount,
         quantile_disc(loan_amount, 0.5) AS median_amount, max(loan_amount) AS max_amount, avg(loan_amount) AS mean_amount,
         avg(loan_amount) FILTER (WHERE action_taken = 1) AS originated_mean_amount
  FROM staged GROUP BY ALL)
SELECT p.* FROM tract_denials t JOIN p ON t.census_tract IS NOT DISTINCT FROM p.census_tract AND t.msa_md = p.msa_md
"""

LENDER_TRACT_REACH_SQL = "WITH " + SCORES_CTE + _METROS + """,
high AS (SELECT DISTINCT census_tract, msa_md FROM scores WHERE opportunity_score >= 0.7),
o AS (
  SELECT s.lei, c.short_name, s.census_tract, s.msa_md,
         EXISTS (SELECT 1 FROM high h WHERE h.census_tract = s.census_tract AND h.msa_md = s.msa_md) AS is_high
  FROM staged s JOIN codes c USING (msa_md) WHERE s.action_taken = 1 AND s.lei IS NOT NULL)
SELECT lei, short_name, count(*) AS originations, count(*) FILTER (WHERE is_high) AS high_tract_originations,
       count(DISTINCT CASE WHEN is_high THEN census_tract || '|' || msa_md::VARCHAR END) AS high_tracts_served,
       (count(*) FILTER (WHERE is_high))::DOUBLE / count(*) AS high_tract_share
FROM o GROUP BY ALL
"""

TRACT_SCORE_HISTORY_SQL = "WITH " + STAGED_CTE + "," + DEMOGRAPHICS_RAW_CTE + """,
yearly AS (
  SELECT activity_year, census_tract, msa_md, count(*) AS total_applications,
    (count(*) FILTER (WHERE action_taken = 3))::DOUBLE / count(*) AS denial_rate,
    (count(*) FILTER (WHERE is_collateral_denial))::DOUBLE / NULLIF(count(*) FILTER (WHERE action_taken = 3), 0) AS collateral_denial_pct
  FROM staged WHERE activity_year IN (2022, 2023) GROUP BY ALL HAVING count(*) >= 10),
joined AS (SELECT y.*, d.minority_pct FROM yearly y JOIN demographics d USING (census_tract)),
ranked AS (
  SELECT *,
    percent_rank() OVER (PARTITION BY activity_year ORDER BY denial_rate ASC NULLS FIRST) AS r1,
    percent_rank() OVER (PARTITION BY activity_year ORDER BY collateral_denial_pct ASC NULLS FIRST) AS r2,
    percent_rank() OVER (PARTITION BY activity_year ORDER BY total_applications ASC NULLS FIRST) AS r3,
    percent_rank() OVER (PARTITION BY activity_year ORDER BY minority_pct ASC NULLS FIRST) AS r4
  FROM joined),
scored AS (
  SELECT *, floor((0.3::DOUBLE * r1 + 0.3::DOUBLE * r2 + 0.2::DOUBLE * r3 + 0.2::DOUBLE * r4) * 1000 + 0.5) / 1000 AS s
  FROM ranked)
SELECT census_tract, msa_md, max(s) FILTER (WHERE activity_year = 2022) AS score_2022,
       max(s) FILTER (WHERE activity_year = 2023) AS score_2023,
       max(s) FILTER (WHERE activity_year = 2023) - max(s) FILTER (WHERE activity_year = 2022) AS score_change
FROM scored GROUP BY ALL
"""

DENIAL_REASON_TREND_SQL = "WITH " + ANALYSIS_CTE + """,
counts AS (
  SELECT c.short_name, s.activity_year, s.denial_reason_1 AS code, count(*) AS n
  FROM staged s JOIN codes c USING (msa_md)
  WHERE s.action_taken = 3 AND s.denial_reason_1 IN ('1', '2', '3', '4', '5') AND s.activity_year IN (2022, 2023)
  GROUP BY ALL),
skeleton AS (
  SELECT m.short_name, y.activity_year, r.denial_reason, r.code
  FROM metros m, (VALUES (2022::BIGINT), (2023::BIGINT)) y(activity_year),
       (VALUES ('Collateral', '4'), ('Debt-to-Income', '1'), ('Credit History', '3'), ('Employment', '2'), ('Insufficient Cash', '5')) r(denial_reason, code)),
joined AS (
  SELECT k.short_name, k.activity_year, k.denial_reason, coalesce(c.n, 0) AS denials
  FROM skeleton k LEFT JOIN counts c USING (short_name, activity_year, code))
SELECT short_name, activity_year, denial_reason, denials,
  CASE WHEN sum(denials) OVER (PARTITION BY short_name, activity_year) > 0
       THEN 100.0 * denials / sum(denials) OVER (PARTITION BY short_name, activity_year) ELSE 0.0 END AS percentage
FROM joined
"""

LENDER_COVERAGE_GAPS_SQL = "WITH " + SCORES_CTE + _METROS + """,
pl AS (SELECT census_tract, msa_md, lei, count(*) AS n FROM staged WHERE action_taken = 1 AND lei IS NOT NULL GROUP BY ALL),
pt AS (SELECT census_tract, msa_md, sum(n)::BIGINT AS originations, count(*) AS lenders FROM pl GROUP BY ALL)
SELECT s.census_tract, s.msa_md, c.short_name, s.opportunity_score, s.total_applications,
       coalesce(pt.originations, 0)::BIGINT AS originations, coalesce(pt.lenders, 0) AS lenders,
       s.total_applications::DOUBLE / NULLIF(pt.lenders, 0) AS applications_per_lender
FROM scores s
LEFT JOIN pt ON pt.census_tract = s.census_tract AND pt.msa_md = s.msa_md
LEFT JOIN codes c ON c.msa_md = s.msa_md
WHERE s.opportunity_score >= 0.7
"""
