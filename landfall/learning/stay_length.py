"""Predict length of stay from features known on arrival, using ridge regression on the log-transformed target."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.learning.features import (
    CONVERGENCE_PARAMS,
    TEST_START_DATE,
    build_categorical_columns,
    fit_categorical_pipeline,
    with_feature_tokens,
)
from landfall.sources.scratch import materialize
from landfall.star.facts import AGE_EXPR, get_completed_stays

FEATURES = {
    "visa_class": "visa_type",
    "origin": "country_code",
    "mode": "i94model",
    "age_band": f"({AGE_EXPR}) DIV 5",
}
MAX_STAY_DAYS = 365

_REG_STRENGTH = 2.0


def train(facts: DataFrame) -> PipelineModel | None:
    """Fit the model on completed stays of up to a year. Return None if there are none."""
    examples = _filter_valid_stays(facts).withColumns(
        build_categorical_columns(FEATURES)
    )
    # Least squares on the mean of each feature combination, weighted by count, is equivalent to fitting individual rows.
    train_df = examples.groupBy(*FEATURES).agg(
        F.expr("avg(log1p(stay_days)) AS label"), F.expr("count(*) AS weight")
    )
    train_df = materialize(train_df, "examples")
    total_weight, has_label_variance = train_df.agg(
        F.sum("weight"), F.expr("min(label) < max(label)")
    ).first()
    if not total_weight:
        return None
    regression = LinearRegression(
        solver="l-bfgs",
        weightCol="weight",
        regParam=_REG_STRENGTH / total_weight if has_label_variance else 0.0,
        standardization=False,
        **CONVERGENCE_PARAMS,
    )
    return fit_categorical_pipeline(regression, train_df, FEATURES)


def score(facts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_days`` to the facts, clamped between 0 and ``MAX_STAY_DAYS``."""
    scored = model.transform(
        with_feature_tokens(
            facts.withColumns(build_categorical_columns(FEATURES)), FEATURES
        )
    )
    return scored.selectExpr(
        *facts.columns,
        f"least(greatest(expm1(prediction), 0), {MAX_STAY_DAYS}) AS predicted_days",
    )


def predict_later(
    facts: DataFrame, model_path: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Train on arrivals before ``test_from``, save the model for ``PipelineModel.load``, and score the test set."""
    output_columns = ("cicid", "arrival_date", "visa_type", "stay_days")
    test_df = _filter_valid_stays(facts.filter(f"arrival_date >= DATE '{test_from}'"))
    model = train(facts.filter(f"arrival_date < DATE '{test_from}'"))
    if model is None:
        return test_df.selectExpr(
            *output_columns, "double(NULL) AS predicted_days"
        ).filter("false")
    model.save(model_path)
    return score(test_df, model).select(*output_columns, "predicted_days")


def _filter_valid_stays(facts: DataFrame) -> DataFrame:
    return get_completed_stays(facts).filter(f"stay_days <= {MAX_STAY_DAYS}")
