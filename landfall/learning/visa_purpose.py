"""Classify trips as business, pleasure or student using multinomial logistic regression."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.learning.features import (
    CONVERGENCE_PARAMS,
    TEST_START_DATE,
    build_categorical_columns,
    fit_categorical_pipeline,
    with_feature_tokens,
)
from landfall.operators.grouping import count_by
from landfall.sources.scratch import materialize
from landfall.star.facts import AGE_EXPR, VISA_PURPOSES

FEATURES = {
    "origin": "country_code",
    "age_band": f"({AGE_EXPR}) DIV 4",
    "generation": f"({AGE_EXPR}) DIV 16",
    "sex": "upper(gender)",
    "mode": "i94model",
    "weekday": "weekday(arrival_date)",
}
PROBABILITY_COLUMNS = tuple(
    f"p_{purpose.lower()}" for purpose in VISA_PURPOSES.values()
)

_HAS_LABEL = f"visa IN ({', '.join(map(str, VISA_PURPOSES))})"
_REG_STRENGTH = 1.0
_MIN_PROBABILITY = 1e-9


def train(facts: DataFrame) -> PipelineModel | None:
    """Fit the model on facts with a known visa purpose. Return None if there are none."""
    examples = facts.filter(_HAS_LABEL).withColumns(
        {**build_categorical_columns(FEATURES), "label": F.expr("visa - 1")}
    )
    train_df = materialize(
        count_by(examples, *FEATURES, "label", name="weight"), "examples"
    )
    (total_weight,) = train_df.agg(F.sum("weight")).first()
    if not total_weight:
        return None
    # Add one featureless example per class so that classes missing from the training data get a nonzero probability.
    prior = facts.sparkSession.range(0, len(PROBABILITY_COLUMNS), 1, 1).selectExpr(
        "double(id) AS label", "1L AS weight"
    )
    regression = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=_REG_STRENGTH / total_weight,
        standardization=False,
        **CONVERGENCE_PARAMS,
    )
    return fit_categorical_pipeline(
        regression, train_df.unionByName(prior, allowMissingColumns=True), FEATURES
    )


def score(facts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a probability column for each visa purpose. The probabilities are strictly positive and sum to 1."""
    scored = model.transform(
        with_feature_tokens(
            facts.withColumns(build_categorical_columns(FEATURES)), FEATURES
        )
    )
    scale = 1 - len(PROBABILITY_COLUMNS) * _MIN_PROBABILITY
    prob_exprs = (
        f"{_MIN_PROBABILITY}D + {scale}D * chances[{index}] AS {name}"
        for index, name in enumerate(PROBABILITY_COLUMNS)
    )
    return scored.withColumn("chances", vector_to_array("probability")).selectExpr(
        *facts.columns, *prob_exprs
    )


def predict_later(
    facts: DataFrame, model_path: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Train on arrivals before ``test_from``, save the model for ``PipelineModel.load``, and score the test set."""
    output_columns = ("cicid", "arrival_date", "visa")
    test_df = facts.filter(f"{_HAS_LABEL} AND arrival_date >= DATE '{test_from}'")
    model = train(facts.filter(f"arrival_date < DATE '{test_from}'"))
    if model is None:
        return test_df.selectExpr(
            *output_columns,
            *(f"double(NULL) AS {name}" for name in PROBABILITY_COLUMNS),
        ).filter("false")
    model.save(model_path)
    return score(test_df, model).select(*output_columns, *PROBABILITY_COLUMNS)
