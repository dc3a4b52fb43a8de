"""Anomaly detection for data entry errors: field values that are unlikely given the rest of the record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import decode
from landfall.learning.features import build_categorical_columns
from landfall.operators.grouping import count_by
from landfall.operators.joins import join_summary
from landfall.sources.scratch import materialize
from landfall.star.facts import AGE_EXPR, STAY_DAYS_EXPR

FIELDS = {
    "origin": "country_code",
    "port": "iata_code",
    "mode": "i94model",
    "destination": "State",
    "purpose": "visa",
    "visa_class": "visa_type",
    "carrier": "airline",
    "sex": "gender",
    "age": f"coalesce(string(({AGE_EXPR}) DIV 10 * 10), if(birth_year IS NULL OR arrival_date IS NULL, NULL, 'impossible'))",
    "stay": f"if(departure_date < arrival_date, 'negative', string(bigint(pow(2, floor(log2({STAY_DAYS_EXPR} + 1)))) - 1))",
}

# Maps each field to its most informative parent, forming a dependency tree rooted at origin.
PARENT_FIELDS = {
    "origin": None,
    "purpose": "origin",
    "carrier": "origin",
    "port": "carrier",
    "mode": "port",
    "destination": "port",
    "visa_class": "purpose",
    "age": "purpose",
    "sex": "purpose",
    "stay": "visa_class",
}

# Minimum weight of a field's marginal distribution when it is interpolated with the conditional one.
_MIN_PRIOR = 1e-4


def score_records(facts: DataFrame) -> DataFrame:
    """Add each record's total surprisal in bits (``surprise``) and the ``score`` and name of its most anomalous field.

    A field's surprisal is the negative log of its value's leave-one-out probability given its parent field, smoothed
    towards the leave-one-out marginal. Its anomaly score is the excess over the mean surprisal for that parent value:
    a student visa on a holiday trip is anomalous, while another small port for a large airline is not. Sort by
    ``score`` to find likely data entry errors.

    A value that occurs only once carries no information about its child fields and would mask their anomalies. It is
    penalized by the maximum it could mask, so replacing a value with an unseen one never lowers the surprisal.
    """
    features = facts.withColumns(build_categorical_columns(FIELDS))
    surprisals = materialize(_compute_surprisal(features), "surprises")
    for field, parent in PARENT_FIELDS.items():
        scores = surprisals.filter(f"field = '{field}'").select(
            F.col("value").alias(field),
            *([F.col("given").alias(parent)] if parent else []),
            F.struct(
                "oddness",
                "field",
                F.lit(parent).cast("string").alias("given_field"),
                "surprise",
            ).alias("about"),
        )
        features = features.join(scores, scores.columns[:-1], "left").withColumnRenamed(
            "about", f"about_{field}"
        )
    score_columns = [f"about_{field}" for field in PARENT_FIELDS]
    return features.withColumn("oddest", F.greatest(*score_columns)).selectExpr(
        *facts.columns,
        f"{' + '.join(f'{column}.surprise' for column in score_columns)} AS surprise",
        "oddest.oddness AS score",
        "oddest.field AS odd_field",
        "oddest.given_field",
    )


def _compute_surprisal(features: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{field}', {parent or repr('')}, {field}"
        for field, parent in PARENT_FIELDS.items()
    )
    unpivoted = features.selectExpr(
        f"stack({len(PARENT_FIELDS)}, {stack_args}) AS (field, given, value)"
    )
    counts = materialize(
        count_by(unpivoted, *unpivoted.columns, name="facts"), "frequencies"
    )
    loo_count = F.sum("facts") - 1
    distinct_count = F.count("*").alias("variety")
    stats = join_summary(
        counts, counts.groupBy("field").agg(loo_count.alias("of_field")), ["field"]
    )
    stats = join_summary(
        stats,
        counts.groupBy("field", "value").agg(loo_count.alias("of_value")),
        ["field", "value"],
    )
    stats = join_summary(
        stats,
        counts.groupBy("field", "given").agg(
            loo_count.alias("of_given"), distinct_count
        ),
        ["field", "given"],
    )

    pseudocounts = {
        field: 0.5 * _MIN_PRIOR ** list(PARENT_FIELDS.values()).count(field)
        for field in PARENT_FIELDS
    }
    marginal = F.greatest("of_value", decode("field", pseudocounts)) / F.expr(
        "greatest(of_field, 1)"
    )
    # Witten-Bell smoothing (1991): the more distinct values seen with a parent value, the likelier an unseen one is.
    prior_weight = F.expr(f"greatest(variety / (of_given + variety), {_MIN_PRIOR}D)")
    probability = prior_weight * marginal + (1 - prior_weight) * F.expr(
        "(facts - 1) / greatest(of_given, 1)"
    )
    stats = stats.select(*counts.columns, (-F.log2(probability)).alias("surprise"))
    mean_surprisal = stats.groupBy("field", "given").agg(
        F.expr("sum(facts * surprise) / sum(facts) AS usual")
    )
    return join_summary(stats, mean_surprisal, ["field", "given"]).withColumn(
        "oddness", F.expr("surprise - usual")
    )
