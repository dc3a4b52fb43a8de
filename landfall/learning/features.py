"""Shared model utilities: the time-based train/test split, one-hot encoding and versioned model paths."""

import time
from collections.abc import Mapping
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.filesystem import Location

# Models are trained on arrivals before this date and tested on the rest.
TEST_START_DATE = date(2016, 10, 1)

# Stop when the relative loss improvement is below tol. Spark also needs maxIter, which is set too high to be reached.
CONVERGENCE_PARAMS = {"tol": 1e-6, "maxIter": 100_000}


def build_categorical_columns(features: Mapping[str, str]) -> dict[str, Column]:
    """Convert SQL feature expressions to string columns, treating null as a separate category."""
    return {
        name: F.expr(f"coalesce(string({expr}), 'unknown')")
        for name, expr in features.items()
    }


def with_feature_tokens(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add ``traits``, an array of the row's categorical features as ``name=value`` tokens."""
    tokens = F.array(*(F.concat(F.lit(f"{name}="), name) for name in features))
    return df.withColumn("traits", F.array_compact(tokens))


def fit_categorical_pipeline(
    estimator: Estimator, df: DataFrame, features: Mapping[str, str]
) -> PipelineModel:
    """Fit the estimator on one-hot encoded features. Unseen categories are ignored at prediction time."""
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=2**31 - 1
    )
    return Pipeline(stages=[vectorizer, estimator]).fit(
        with_feature_tokens(df, features)
    )


def make_version_path(models_dir: str) -> str:
    """Return a new version path under ``models_dir`` that sorts after all earlier versions."""
    return f"{models_dir}/version-{time.time_ns()}"


def get_latest_version_path(spark: SparkSession, models_dir: str) -> str:
    """Return the path of the most recently saved model in ``models_dir``."""
    return Location(spark, models_dir).children()[-1].path
