"""A denial propensity model trained on one year and applied to the next.

The model sees only underwriting and loan attributes: amount, income, loan to
value, property value, debt-to-income band, loan type and product, applicant
age band, lender and metro code. Race, ethnicity, sex, the outcome itself,
interest rate and denial reasons are never features. Training, scoring and the
AUC are Spark ML jobs, so they run over the whole year on the cluster.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractscope import schemas as S
from tractscope.session import materialize

log = logging.getLogger("tractscope.model")

# Features allowed in the model: categorical codes and bands, and numeric values.
CATEGORICAL_FEATURES = ["loan_type", "derived_loan_product_type", "debt_to_income_ratio", "applicant_age", "msa_code", "lei"]
NUMERIC_FEATURES = ["log_amount", "log_income", "income_known", "ltv", "ltv_known", "log_property_value", "value_known"]
# Columns the model must never see.
EXCLUDED_COLUMNS = [
    "derived_race", "derived_ethnicity", "derived_sex", "applicant_ethnicity_1", "applicant_ethnicity_5",
    "race_group", "action_taken", "interest_rate", "denial_reason_1", "denial_reason_2", "denial_reason_3",
    "denial_reason_4",
]


# Staged columns that the label and the features are computed from, and the line's key.
MODEL_INPUTS = [
    "source_file", "line_no", "activity_year", "action_taken", "msa_md", "lei", "loan_type", "derived_loan_product_type",
    "debt_to_income_ratio", "applicant_age", "loan_amount", "income", "loan_to_value_ratio", "property_value",
]


def _number(c: str):
    return F.when(F.col(c).rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), F.col(c).cast("double"))


def model_features(kept: DataFrame) -> DataFrame:
    """Adds the label and the numeric features; keeps the lineage key for scoring."""
    income = _number("income")
    ltv = _number("loan_to_value_ratio")
    value = _number("property_value")
    return kept.select(
        "source_file", "line_no", "activity_year",
        F.when(F.col("action_taken") == S.ACTION_DENIED, 1.0).otherwise(0.0).alias("label"),
        F.coalesce(F.col("loan_type"), F.lit("missing")).alias("loan_type"),
        F.coalesce(F.col("derived_loan_product_type"), F.lit("missing")).alias("derived_loan_product_type"),
        F.coalesce(F.col("debt_to_income_ratio"), F.lit("missing")).alias("debt_to_income_ratio"),
        F.coalesce(F.col("applicant_age"), F.lit("missing")).alias("applicant_age"),
        F.col("msa_md").cast("string").alias("msa_code"),
        F.coalesce(F.col("lei"), F.lit("missing")).alias("lei"),
        F.log1p(F.greatest(F.coalesce(F.col("loan_amount"), F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.log1p(F.greatest(F.coalesce(income, F.lit(0.0)), F.lit(0.0))).alias("log_income"),
        F.when(income.isNotNull(), 1.0).otherwise(0.0).alias("income_known"),
        F.log1p(F.greatest(F.coalesce(ltv, F.lit(0.0)), F.lit(0.0))).alias("ltv"),
        F.when(ltv.isNotNull(), 1.0).otherwise(0.0).alias("ltv_known"),
        F.log1p(F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(0.0))).alias("log_property_value"),
        F.when(value.isNotNull(), 1.0).otherwise(0.0).alias("value_known"),
    )


def build_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES], outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_vec" for c in CATEGORICAL_FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


@dataclass
class DenialModel:
    model: PipelineModel
    auc: float
    scored: DataFrame


def train_and_score(kept: DataFrame, train_year: int = 2022, score_year: int = 2023, model_path: str | None = None) -> DenialModel:
    """Fits on ``train_year`` rows only, scores every ``score_year`` row, reports the AUC."""
    # Fitting reads the rows many times; written once, they are staged once.
    data = materialize(model_features(kept))
    train = data.where(F.col("activity_year") == train_year)
    test = data.where(F.col("activity_year") == score_year)
    model = build_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    # The AUC and the result both read the scores; written once, each row is scored once.
    scored = materialize(
        model.transform(test).select(
            "source_file", "line_no", "label",
            vector_to_array("rawPrediction")[1].alias("margin"), vector_to_array("probability")[1].alias("denial_probability"),
        )
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="margin", labelCol="label", metricName="areaUnderROC").evaluate(scored)
    log.info("denial model ROC AUC on %s: %.4f", score_year, auc)
    return DenialModel(model, auc, scored.select("source_file", "line_no", "denial_probability"))
