"""Graph analytics queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from landfall.graphs.metros import assign_metro_areas
from landfall.graphs.network import rank_network
from landfall.graphs.travellers import days_present, link_travellers
from landfall.sources.inputs import read_input
from landfall.star import Star


def traveller_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve admission numbers to travellers by linking them transitively on shared file numbers."""
    return link_travellers(read_input(spark, data_dir, "arrivals"))


def traveller_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days each traveller spent in the country during the year, merging overlapping stays."""
    return days_present(read_input(spark, data_dir, "arrivals"))


def airport_metro_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports within 50 km of one another into metro areas and count arrivals per area."""
    star = Star.in_folder(spark, data_dir)
    return assign_metro_areas(star.facts, star.locations)


def travel_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank origins, ports and destination states by PageRank in the travel graph."""
    return rank_network(Star.in_folder(spark, data_dir).facts)
