"""Reports on length of stay, overstays, departures and repeat visits."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import digits_date, month_start, sas_date, whole_number
from landfall.operators.cleaning import project
from landfall.operators.distinct import deduplicate_rows
from landfall.operators.grouping import count_by, fill_series, cumulative_window
from landfall.operators.quantiles import build_histogram, nearest_rank_percentile
from landfall.reports.periods import REPORTING_YEAR, date_sequence
from landfall.star.facts import MISSING_VALUE, get_completed_stays

YEAR_END = date(REPORTING_YEAR, 12, 31)
DEPARTURE_CUTOFF_DATE = date(REPORTING_YEAR + 1, 6, 30)

# A valid visit has an arrival date and is either still open or ends on or after that date.
_VALID_VISIT_FILTER = "arrival_date IS NOT NULL AND (departure_date IS NULL OR departure_date >= arrival_date)"


def stay_lengths(facts: DataFrame) -> DataFrame:
    """Compute the mean, exact median, exact 90th percentile and maximum length of stay per country and visa type."""
    keys = ["country_code", "visa_type"]
    return (
        build_histogram(get_completed_stays(facts), keys, "stay_days")
        .groupBy(*keys)
        .agg(
            F.expr("sum(frequency) AS stays"),
            F.expr("sum(frequency * stay_days) / sum(frequency) AS mean_days"),
            nearest_rank_percentile("stay_days", 50).alias("median_days"),
            nearest_rank_percentile("stay_days", 90).alias("p90_days"),
            F.expr("max(stay_days) AS max_days"),
        )
    )


def overstay_rates(
    arrivals: DataFrame, as_of: date = DEPARTURE_CUTOFF_DATE
) -> DataFrame:
    """Compute the overstay rate per country and visa type among visitors due to leave before ``as_of``.

    An overstay is a late departure or no departure by ``as_of``. Stays without a fixed end date are excluded.
    Uses raw records because the fact table omits the admitted-until date.
    """
    visits = project(
        deduplicate_rows(arrivals),
        country_code=whole_number("i94cit"),
        visa_type=f"coalesce(visatype, '{MISSING_VALUE}')",
        admitted_until=digits_date("dtaddto", "MMDDYYYY"),
        departed=sas_date("depdate"),
    )
    return (
        visits.filter(f"admitted_until < DATE '{as_of}'")
        .groupBy("country_code", "visa_type")
        .agg(
            F.expr("count(*) AS due"),
            F.expr(
                f"count_if(departed > admitted_until AND departed <= DATE '{as_of}') AS left_late"
            ),
            F.expr(
                f"count_if(departed IS NULL OR departed > DATE '{as_of}') AS no_departure"
            ),
        )
        .selectExpr("*", "(left_late + no_departure) / due AS overstay_rate")
    )


def visitors_present(facts: DataFrame, year: int = REPORTING_YEAR) -> DataFrame:
    """Count arrivals, departures and visitors present per destination state for each day of the year.

    Each visit is unpivoted into two events rather than exploded into one row per day. The number present is the
    running sum of those events, with events before the year carried into the balance of its first day.
    """
    events = facts.filter(_VALID_VISIT_FILTER).selectExpr(
        "State AS destination",
        "stack(2, arrival_date, 1, departure_date, -1) AS (day, change)",
    )
    clamped_date = (
        f"least(greatest(day, DATE '{year:04}-01-01'), DATE '{year:04}-12-31')"
    )
    daily_counts = (
        events.withColumn("calendar_date", F.expr(clamped_date))
        .groupBy("destination", "calendar_date")
        .agg(
            F.expr("count_if(day = calendar_date AND change > 0) AS arrived"),
            F.expr("count_if(day = calendar_date AND change < 0) AS departed"),
            F.expr("sum(change) FILTER (WHERE day <= calendar_date) AS balance"),
        )
    )
    series = fill_series(
        daily_counts, ["destination"], "calendar_date", date_sequence(year, "day")
    )
    present_count = F.sum("balance").over(
        cumulative_window(["destination"], "calendar_date")
    )
    return series.withColumn("present", present_count).drop("balance")


def repeat_visit_gaps(arrivals: DataFrame) -> DataFrame:
    """Return admission numbers used on multiple days, with the minimum and maximum gap between consecutive trips.

    Uses raw records for their full-precision admission numbers. Each window partition holds only distinct dates, so
    its size is bounded by the number of calendar days.
    """
    trips = project(
        arrivals, admission_number=whole_number("admnum"), day=sas_date("arrdate")
    )
    return (
        trips.filter("admission_number > 0 AND day IS NOT NULL")
        .distinct()
        .withColumn(
            "gap",
            F.expr(
                "datediff(day, lag(day) OVER (PARTITION BY admission_number ORDER BY day))"
            ),
        )
        .groupBy("admission_number")
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("min(day) AS first_arrival"),
            F.expr("max(day) AS last_arrival"),
            F.expr("min(gap) AS min_gap_days"),
            F.expr("max(gap) AS max_gap_days"),
        )
        .filter("trips > 1")
    )


def departure_cohorts(facts: DataFrame, max_months: int = 12) -> DataFrame:
    """Compute monthly departures and their cumulative share per visa type and arrival month, up to ``max_months``."""
    cohort_keys = ["visa_type", "arrival_month"]
    elapsed_months = "12 * (year(departure_date) - year(arrival_date)) + month(departure_date) - month(arrival_date)"
    # Open stays and departures after max_months share an overflow bucket that counts only towards the cohort size.
    visits = project(
        facts.filter(_VALID_VISIT_FILTER),
        "visa_type",
        arrival_month=month_start("arrival_date"),
        months_later=f"least({elapsed_months}, {max_months + 1})",
    )
    counts = count_by(visits, *visits.columns, name="departed")
    cohort_size = F.sum("departed").over(Window.partitionBy(*cohort_keys))
    return project(
        fill_series(
            counts,
            cohort_keys,
            "months_later",
            F.expr(f"sequence(0, {max_months + 1})"),
        ),
        *visits.columns,
        cohort_size=cohort_size,
        departed="departed",
        departed_share=F.sum("departed").over(
            cumulative_window(cohort_keys, "months_later")
        )
        / cohort_size,
    ).filter(f"months_later <= {max_months}")


def survival_curve(facts: DataFrame, as_of: date = YEAR_END) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for length of stay, per visa type.

    Stays still open on ``as_of`` are right-censored: they count as at risk up to that date.
    """
    durations = (
        facts.filter(f"{_VALID_VISIT_FILTER} AND arrival_date <= DATE '{as_of}'")
        .groupBy(
            "visa_type",
            F.expr(
                f"datediff(least(departure_date, DATE '{as_of}'), arrival_date) AS stay_days"
            ),
        )
        .agg(
            F.expr("count(*) AS stays"),
            F.expr(f"count_if(departure_date <= DATE '{as_of}') AS ended"),
        )
    )
    return (
        durations.withColumn(
            "at_risk",
            F.sum("stays").over(cumulative_window(["visa_type"], F.desc("stay_days"))),
        )
        .filter("ended > 0")
        .withColumn(
            "survival",
            F.product(F.expr("1 - ended / at_risk")).over(
                cumulative_window(["visa_type"], "stay_days")
            ),
        )
        .select("visa_type", "stay_days", "at_risk", "ended", "survival")
    )
