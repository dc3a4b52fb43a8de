"""Data profiling and drift detection for monthly arrival data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from landfall.functions import digits_date, month_start, sas_date, trimmed_or_null
from landfall.operators.cleaning import project
from landfall.operators.distinct import deduplicate_rows
from landfall.operators.grouping import count_by, with_share

DRIFT_COLUMNS = ("iata_code", "country_code", "visa_type", "State")


def profile_columns(df: DataFrame, by: str) -> DataFrame:
    """Compute the missing count, exact distinct count and numeric range of all other columns per value of ``by``.

    Columns are unpivoted and counted by value, so profiling all of them takes one scan and one large shuffle.
    """
    fields = [field for field in df.schema if field.name != by]
    stack_args = ", ".join(
        (
            f"{position}, nanvl(double(`{field.name}`), NULL), string(NULL)"
            if isinstance(field.dataType, NumericType)
            else f"{position}, double(NULL), string(`{field.name}`)"
        )
        for position, field in enumerate(fields)
    )
    unpivoted = df.selectExpr(
        by, f"stack({len(fields)}, {stack_args}) AS (position, number, text)"
    )
    column_name = F.lit([field.name for field in fields])[F.col("position")]
    return (
        count_by(unpivoted, by, "position", "number", "text", name="cells")
        .groupBy(by, "position")
        .agg(
            F.expr("sum(cells) AS records"),
            F.expr("sum(if(number IS NULL AND text IS NULL, cells, 0)) AS missing"),
            F.expr("count(number) + count(text) AS distinct_values"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
        )
        .withColumn("position", column_name)
        .withColumnRenamed("position", "column_name")
    )


def compute_filing_lag(arrivals: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarize the days between arrival and filing for deduplicated raw records, per port and arrival month."""
    dated_records = (
        deduplicate_rows(arrivals)
        .withColumn("arrived", sas_date("arrdate"))
        .filter("arrived IS NOT NULL")
    )
    lags = project(
        dated_records,
        port=trimmed_or_null("i94port"),
        arrival_month=month_start("arrived"),
        lag=F.datediff(digits_date("dtadfile", "YYYYMMDD"), "arrived"),
    )
    return lags.groupBy("port", "arrival_month").agg(
        F.expr("count(*) AS records"),
        F.expr("count_if(lag IS NULL) AS undated"),
        F.expr(f"count_if(lag > {late_after_days}) AS late"),
        F.expr("avg(lag) AS mean_lag"),
        F.expr("max(lag) AS max_lag"),
    )


def compute_monthly_drift(
    facts: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute each column's month-over-month total variation distance and counts of added and removed values."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in columns)
    unpivoted = facts.filter("arrival_date IS NOT NULL").select(
        month_start("arrival_date").alias("month"),
        F.expr(f"stack({len(columns)}, {stack_args}) AS (column_name, value)"),
    )
    shares = with_share(
        count_by(unpivoted, "month", "column_name", "value"), "month", "column_name"
    )
    # Emit each share twice: once for its own month and once as the baseline for the next month.
    comparison_expr = "stack(2, month, share, 0D, add_months(month, 1), 0D, share) AS (arrival_month, now, before)"
    return (
        shares.selectExpr("column_name", "value", comparison_expr)
        .groupBy("arrival_month", "column_name", "value")
        .agg(F.expr("sum(now) AS now"), F.expr("sum(before) AS before"))
        .groupBy("arrival_month", "column_name")
        .agg(
            F.expr("least(sum(abs(now - before)) / 2, 1D) AS distance"),
            F.expr("count_if(before = 0) AS new_values"),
            F.expr("count_if(now = 0) AS lost_values"),
            F.expr("max(now) > 0 AND max(before) > 0 AS comparable"),
        )
        .filter("comparable")
        .drop("comparable")
    )
