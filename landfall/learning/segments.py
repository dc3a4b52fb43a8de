"""Segment travellers by origin, age, purpose, season and length of stay."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.learning.clustering import assign_clusters
from landfall.operators.cleaning import project
from landfall.operators.grouping import count_by
from landfall.operators.joins import join_summary
from landfall.sources.scratch import materialize
from landfall.star.facts import AGE_EXPR, STAY_DAYS_EXPR, VISA_PURPOSES
from landfall.star.immigrants import visa_purpose

# Map each bucket's inclusive lower bound to its label.
AGE_GROUPS = {
    0: "under 18",
    18: "18 to 29",
    30: "30 to 44",
    45: "45 to 59",
    60: "60 and over",
}
STAY_GROUPS = {
    0: "a few days",
    4: "about a week",
    10: "a few weeks",
    31: "a few months",
    91: "over three months",
}
SEASONS = ("winter", "spring", "summer", "autumn")

_FEATURE_COLUMNS = ("country_code", "age_group", "visa_for", "season", "stay_group")


def segment_travellers(facts: DataFrame, countries: DataFrame, k: int = 8) -> DataFrame:
    """Return each fact's features, ``segment_id`` and a ``segment`` name built from the segment's top feature values."""
    travellers = _with_segment_features(facts)
    segments = materialize(
        _cluster_feature_combinations(travellers, countries, k).drop("weight"),
        "segments",
    )
    return join_summary(travellers, segments, _FEATURE_COLUMNS).select(
        "cicid",
        "arrival_date",
        "country_code",
        "country_of_origin",
        *_FEATURE_COLUMNS[1:],
        "segment_id",
        "segment",
    )


def profile_segments(facts: DataFrame, countries: DataFrame, k: int = 8) -> DataFrame:
    """Return the arrival count, share and ``lift`` of each feature value within each segment.

    Lift is the value's share of the segment divided by its share of all arrivals.
    """
    return (
        _count_feature_values(
            _cluster_feature_combinations(_with_segment_features(facts), countries, k),
            ["segment_id", "segment"],
        )
        .withColumn(
            "share",
            F.expr("arrivals / sum(arrivals) OVER (PARTITION BY trait, segment_id)"),
        )
        .withColumn(
            "lift",
            F.expr(
                "share * sum(arrivals) OVER (PARTITION BY trait) / sum(arrivals) OVER (PARTITION BY trait, value)"
            ),
        )
    )


def _with_segment_features(facts: DataFrame) -> DataFrame:
    return project(
        facts,
        "cicid",
        "arrival_date",
        "country_code",
        age_group=_bucketize_sql(AGE_EXPR, AGE_GROUPS),
        visa_for=visa_purpose(),
        season=f"get({_array_sql(SEASONS)}, int(month(arrival_date) % 12 DIV 3))",
        stay_group=_bucketize_sql(STAY_DAYS_EXPR, STAY_GROUPS),
    )


def _cluster_feature_combinations(
    travellers: DataFrame, countries: DataFrame, k: int
) -> DataFrame:
    """Cluster the distinct feature combinations, weighted by arrival count."""
    combinations = count_by(travellers, *_FEATURE_COLUMNS, name="weight").withColumns(
        {
            "age": F.expr(_scale_bucket_sql("age_group", AGE_GROUPS)),
            "stay": F.expr(_scale_bucket_sql("stay_group", STAY_GROUPS)),
        }
    )
    # Hundreds of one-hot encoded countries would all be equidistant, so encode each by its average travel behaviour.
    origin_features = combinations.groupBy("country_code").agg(
        F.expr("sum(weight * stay) / sum(weight) AS origin_stay"),
        F.expr(
            "sum(weight * int(visa_for = 'Pleasure')) / sum(weight) AS origin_pleasure"
        ),
    )
    points = join_summary(combinations, origin_features, ["country_code"]).join(
        countries, "country_code", "left"
    )
    season_angle = f"array_position({_array_sql(SEASONS)}, season) * pi() / 2"
    feature_exprs = [
        *(f"0.8 * int(visa_for = '{purpose}')" for purpose in VISA_PURPOSES.values()),
        *(
            f"0.25 * coalesce({trig_fn}({season_angle}), 0)"
            for trig_fn in ("sin", "cos")
        ),
        *("age", "stay", "origin_stay", "origin_pleasure"),
    ]
    clustered = assign_clusters(
        materialize(points, "traits"), feature_exprs, k, tolerance=0.01
    ).selectExpr(
        *_FEATURE_COLUMNS,
        "country AS country_of_origin",
        "weight",
        "cluster_id AS segment_id",
    )
    return clustered.join(_build_segment_names(clustered), "segment_id")


def _build_segment_names(clustered: DataFrame) -> DataFrame:
    purpose, age, stay, season = (
        f"coalesce(min_by(value, struct(-arrivals, value)) FILTER (WHERE trait = '{feature}'), 'unknown')"
        for feature in ("visa_for", "age_group", "stay_group", "season")
    )
    name_expr = f"concat({purpose}, ', aged ', {age}, ', staying ', {stay}, ', mostly ', {season}) AS segment"
    return (
        _count_feature_values(clustered, ["segment_id"])
        .groupBy("segment_id")
        .agg(F.expr(name_expr))
    )


def _count_feature_values(clustered: DataFrame, keys: list[str]) -> DataFrame:
    unpivoted = clustered.unpivot(
        [*keys, "weight"],
        ["country_of_origin", *_FEATURE_COLUMNS[1:]],
        "trait",
        "value",
    )
    return unpivoted.groupBy(*keys, "trait", "value").agg(
        F.expr("sum(weight) AS arrivals")
    )


def _array_sql(values: Iterable[str]) -> str:
    return f"array({', '.join(map(repr, values))})"


def _bucketize_sql(expr: str, buckets: dict[int, str]) -> str:
    return f"CASE {' '.join(f'WHEN {expr} >= {lower} THEN {label!r}' for lower, label in reversed(buckets.items()))} END"


def _scale_bucket_sql(column: str, buckets: dict[int, str]) -> str:
    """Return SQL that scales a bucket's index to [0, 1], using 0.5 for nulls."""
    return f"coalesce((array_position({_array_sql(buckets.values())}, {column}) - 1) / {len(buckets) - 1}, 0.5)"
