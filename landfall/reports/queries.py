"""Entry points that run each report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from landfall.reports import cities, marts, origins, ports, stays
from landfall.sources.inputs import read_input
from landfall.sources.parquet import save_table
from landfall.sources.scratch import resolve_output_path
from landfall.star import Star


def visa_purpose_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count business, pleasure and student arrivals per port of entry."""
    return ports.visa_purposes(Star.in_folder(spark, data_dir).immigrants)


def airline_share_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top airline and the airline market concentration for each port."""
    return ports.airline_shares(Star.in_folder(spark, data_dir).facts)


def busiest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each port's top three flights by arrivals, with the peak day of each flight."""
    return ports.busiest_flights(Star.in_folder(spark, data_dir).facts)


def port_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily arrivals per port, with a 7-day moving average and a surge flag."""
    return ports.daily_trend(Star.in_folder(spark, data_dir).facts)


def onward_travel_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each port's visitors who travel on to another state."""
    star = Star.in_folder(spark, data_dir)
    return ports.onward_travel(star.facts, star.inputs.read("iata_cities"))


def port_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's nearest other port of entry and the total arrivals at other ports within 300 km."""
    star = Star.in_folder(spark, data_dir)
    return ports.catchment(star.facts, star.locations)


def top_origins_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries of origin for each port of entry."""
    return origins.top_origins_by_port(Star.in_folder(spark, data_dir).immigrants)


def origin_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly arrivals, month-over-month growth and the year-to-date total per country of origin."""
    return origins.monthly_trend(Star.in_folder(spark, data_dir).immigrants)


def age_gender_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age and gender distribution of arrivals per country of origin."""
    return origins.age_gender_distribution(Star.in_folder(spark, data_dir).immigrants)


def citizenship_residence_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals by country of citizenship and country of residence."""
    star = Star.in_folder(spark, data_dir)
    return origins.residence_flows(star.inputs.read("arrivals"), star.countries)


def origin_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between countries of origin from their arrivals per port."""
    return origins.similarity(Star.in_folder(spark, data_dir).facts)


def visa_types_by_city_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visa types of arrivals at each city's airports."""
    star = Star.in_folder(spark, data_dir)
    return cities.visa_types_by_city(star.facts, star.cities)


def city_arrival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrivals at each city's airports relative to its population."""
    star = Star.in_folder(spark, data_dir)
    return cities.city_arrival_rates(star.facts, star.cities_by_state)


def city_demographic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate arrivals with entry city demographics for each visa purpose."""
    star = Star.in_folder(spark, data_dir)
    return cities.demographic_correlation(star.facts, star.cities_by_state)


def state_arrival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrivals per destination state relative to the population of its cities."""
    star = Star.in_folder(spark, data_dir)
    return cities.state_arrival_rates(star.facts, star.inputs.read("city_demographics"))


def visitors_and_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the gender and age of visitors and city residents, per destination state and visa purpose."""
    star = Star.in_folder(spark, data_dir)
    return cities.compare_visitor_resident_demographics(
        star.facts, star.inputs.read("city_demographics")
    )


def origin_city_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize entry city demographics per country of origin and visa purpose."""
    star = Star.in_folder(spark, data_dir)
    return cities.entry_city_demographics_by_origin(
        star.immigrants, star.cities_by_state
    )


def stay_length_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length-of-stay statistics, including exact percentiles, per country and visa type."""
    return stays.stay_lengths(Star.in_folder(spark, data_dir).facts)


def overstay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and rate of late or unrecorded departures per country and visa type."""
    return stays.overstay_rates(read_input(spark, data_dir, "arrivals"))


def visitors_present_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors present in each destination state on each day of the year."""
    return stays.visitors_present(Star.in_folder(spark, data_dir).facts)


def repeat_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admission numbers used for multiple trips, with the gaps between those trips."""
    return stays.repeat_visit_gaps(read_input(spark, data_dir, "arrivals"))


def departure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative departure rate by months since arrival, per visa type and monthly arrival cohort."""
    return stays.departure_cohorts(Star.in_folder(spark, data_dir).facts)


def stay_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the length-of-stay survival curve per visa type, treating open stays as right-censored."""
    return stays.survival_curve(Star.in_folder(spark, data_dir).facts)


def state_mode_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count air, sea and land arrivals per destination state and month."""
    return marts.state_mode_crosstab(Star.in_folder(spark, data_dir).facts)


def arrival_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish arrival totals for every combination of origin, port, purpose and gender."""
    cube_df = marts.arrival_cube(Star.in_folder(spark, data_dir).immigrants)
    return save_table(cube_df, resolve_output_path(spark, output, "arrival_cube"))


def wide_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a denormalized table with one row per arrival, including its country, airport and city."""
    star = Star.in_folder(spark, data_dir)
    wide_df = marts.wide_arrivals(
        star.facts, star.countries, star.locations, star.cities_by_state
    )
    return save_table(wide_df, resolve_output_path(spark, output, "wide_arrivals"))


def frequent_arrival_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of origin, port, destination, visa type, airline and gender with support >= 1/500."""
    return marts.arrival_patterns(Star.in_folder(spark, data_dir).facts)
