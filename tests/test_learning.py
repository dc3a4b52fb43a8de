"""Models outperform simple baselines on held-out arrivals, without leaking them into training."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from landfall.learning import (
    anomalies,
    destination,
    forecast,
    queries,
    stay_length,
    visa_purpose,
)
from landfall.learning.city_regression import fit_city_arrivals, fit_least_squares
from landfall.learning.clustering import assign_clusters
from landfall.learning.features import CONVERGENCE_PARAMS, get_latest_version_path
from landfall.star import Star
from landfall.star.facts import build_facts
from landfall.statements import statement
from tests.compare import assert_same_rows, connect
from tests.samples import arrival, to_sas_date, to_dataframe

OCTOBER = "2016-10-01"
NOVEMBER_STAY = {
    "arrdate": to_sas_date("2016-11-01"),
    "depdate": to_sas_date("2016-11-03"),
}


@pytest.fixture(params=["small_data", "medium_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def split(facts_pdf: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return (
        facts_pdf[facts_pdf.arrival_date < OCTOBER],
        facts_pdf[facts_pdf.arrival_date >= OCTOBER],
    )


def test_visa_purpose_gives_unseen_class_nonzero_probability_and_saves_model(
    spark, tmp_path
):
    unseen_record = arrival(
        2, i94visa=3.0, i94cit=None, gender="?", biryear=None, **NOVEMBER_STAY
    )
    facts_df = build_facts(
        to_dataframe(
            spark,
            "arrivals",
            [*(arrival(n, i94visa=1.0) for n in range(50)), unseen_record],
        )
    )
    (prediction,) = visa_purpose.predict_later(facts_df, f"{tmp_path}/model").collect()
    assert (
        prediction.p_business > prediction.p_student > 0
        and prediction.p_student == pytest.approx(prediction.p_pleasure)
    )

    rescored_df = visa_purpose.score(
        facts_df.where("visa = 3"), PipelineModel.load(f"{tmp_path}/model")
    )
    assert_same_rows(rescored_df.select(prediction.__fields__), [prediction])


@pytest.mark.parametrize("days", [0, 10])
def test_stay_length_predicts_constant_from_single_training_row_and_saves_model(
    spark, tmp_path, days
):
    train_record = arrival(1, depdate=to_sas_date("2016-01-10") + days)
    facts_df = build_facts(
        to_dataframe(
            spark,
            "arrivals",
            [train_record, arrival(2, visatype="new", **NOVEMBER_STAY)],
        )
    )
    assert stay_length.predict_later(
        facts_df, f"{tmp_path}/model"
    ).first().predicted_days == pytest.approx(days)
    rescored_df = stay_length.score(facts_df, PipelineModel.load(f"{tmp_path}/model"))
    assert [row.predicted_days for row in rescored_df.collect()] == pytest.approx(
        [days, days]
    )


@pytest.mark.parametrize("train", [visa_purpose.train, stay_length.train])
def test_training_converges_with_one_feature_per_origin(spark, small_data, train):
    facts_df = Star.in_folder(spark, small_data).facts
    facts_df = facts_df.where(
        "visa IN (1, 2, 3) AND datediff(departure_date, arrival_date) BETWEEN 0 AND 365"
    )
    vectorizer, regression = train(facts_df).stages
    assert 15 < regression.summary.totalIterations < CONVERGENCE_PARAMS["maxIter"]
    origin_count = facts_df.select("country_code").distinct().count()
    assert (
        sum(feature.startswith("origin=") for feature in vectorizer.vocabulary)
        == origin_count
    )


def test_each_run_saves_new_model_version(spark, small_data, tmp_path):
    for _ in range(2):
        queries.impute_destination_state(spark, small_data, str(tmp_path))
    versions = sorted(map(str, (tmp_path / "destination_model").iterdir()))
    assert (
        len(versions) == 2
        and get_latest_version_path(spark, f"{tmp_path}/destination_model")
        == versions[1]
    )


def test_city_regression_prints_and_saves_coefficients(
    spark, small_data, tmp_path, capsys
):
    queries.city_arrivals_regression(spark, small_data, str(tmp_path))
    coefficients = dict(
        spark.read.parquet(f"{tmp_path}/city_regression_coefficients").collect()
    )
    assert (
        len(coefficients) == 4
        and repr(coefficients["intercept"]) in capsys.readouterr().err
    )


def test_country_prediction_overrides_port_prediction_only_with_sufficient_margin(
    spark,
):
    train_rows = (
        [("AAA", 1, "XX")] * 30
        + [("AAA", 2, "YY")] * 9
        + [("AAA", 3, "YY")] * 2
        + [(None, 2, "ZZ")] * 40
    )
    model = destination.train(
        spark.createDataFrame(
            train_rows, "iata_code string, country_code int, State string"
        )
    )
    expected = [
        ("AAA", 2, "YY"),
        ("AAA", 3, "XX"),
        ("AAA", None, "XX"),
        ("NEW", 2, "ZZ"),
        (None, 1, "ZZ"),
    ]
    input_df = spark.createDataFrame(
        [row[:2] for row in expected], "iata_code string, country_code int"
    )
    assert_same_rows(destination.score(input_df, model), expected)


def test_forecast_does_not_leak_data_from_forecast_horizon(spark, small_data):
    facts_df = Star.in_folder(spark, small_data).facts
    history_only_forecast_df = forecast.forecast_ports(
        facts_df.where(F.col("arrival_date") < forecast.FORECAST_START_DATE)
    )
    assert_same_rows(
        history_only_forecast_df.drop("actual"),
        forecast.forecast_ports(facts_df).drop("actual"),
    )


@pytest.mark.parametrize(
    "values", [[3.0], [0.0, 1.0, 2.0], [0.0, 1e-3, 2e-3, 3e-3, 4e-3, 100.0]]
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, values):
    points_df = spark.createDataFrame(
        [(value, 1) for value in values * 20], "x double, weight int"
    )
    assignments = set(
        assign_clusters(points_df, ["x"], k=5).select("x", "cluster_id").collect()
    )
    assert len(assignments) == len(values)
    assert {cluster for _, cluster in assignments} == set(range(min(len(values), 5)))


def test_clustering_is_independent_of_row_order(spark):
    points_df = spark.range(0, 300, 1, 3).selectExpr(
        "id * id % 101 AS x", "id % 17 AS y", "1 AS weight"
    )
    shuffled_df = points_df.repartition(5).sortWithinPartitions(F.desc("y"))
    assert_same_rows(
        assign_clusters(points_df, ["x", "y"], k=4),
        assign_clusters(shuffled_df, ["x", "y"], k=4),
    )


def test_least_squares_handles_collinear_and_constant_features(spark):
    coefs = fit_least_squares(spark.range(10), "3 + 6 * id", ["id", "2 * id", "5"])
    assert coefs["id"] + 2 * coefs["2 * id"] == pytest.approx(6) and coefs[
        "intercept"
    ] + 5 * coefs["5"] == pytest.approx(3)


@pytest.mark.parametrize(
    "predict",
    [visa_purpose.predict_later, stay_length.predict_later, destination.impute],
)
def test_holdout_rows_do_not_leak_into_training(spark, tmp_path, predict):
    train_rows = [
        arrival(
            n, i94visa=1.0 + n % 3, i94cit=n % 4, depdate=to_sas_date("2016-02-01") + n
        )
        for n in range(20)
    ]
    conflicting_rows = [
        arrival(100 + n, i94visa=3.0, i94addr="ZZ", **NOVEMBER_STAY) for n in range(50)
    ]
    baseline_df, with_conflicts_df = (
        predict(
            build_facts(
                to_dataframe(
                    spark,
                    "arrivals",
                    [*train_rows, arrival(99, **NOVEMBER_STAY), *holdout_rows],
                )
            ),
            f"{tmp_path}/{name}",
        )
        for name, holdout_rows in (("alone", []), ("among others", conflicting_rows))
    )
    assert_same_rows(with_conflicts_df.where("cicid = 99"), baseline_df)


def test_unknown_origins_increase_anomaly_score_and_rank_in_top_percentile(
    spark, medium_data
):
    facts_df = Star.in_folder(spark, medium_data).facts
    is_injected = F.expr("cicid % 601 = 0")
    corrupted_df = facts_df.withColumn(
        "country_code",
        F.when(is_injected, F.hash(*facts_df.columns)).otherwise(facts_df.country_code),
    )
    baseline_surprise = (
        anomalies.score_records(facts_df)
        .where(is_injected)
        .toPandas()
        .groupby("cicid")
        .surprise.max()
    )
    scored_pdf = anomalies.score_records(corrupted_df).toPandas()
    injected_pdf = scored_pdf[scored_pdf.cicid % 601 == 0]
    assert (
        len(injected_pdf) > 30
        and set(injected_pdf.odd_field) == {"origin"}
        and injected_pdf.score.min() >= scored_pdf.score.quantile(0.99)
    )
    assert (injected_pdf.groupby("cicid").surprise.max() > baseline_surprise).all()
