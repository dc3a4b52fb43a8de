"""Star schema tables as lazy DataFrames, built from raw inputs or read from a published lake."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.distinct import deduplicate_rows
from landfall.sources.inputs import Inputs
from landfall.star.airports import build_airports, build_airport_locations
from landfall.star.cities import build_cities, match_cities_by_state
from landfall.star.facts import clean_records
from landfall.star.immigrants import build_immigrants, build_country_lookup
from landfall.star.lake import Lake


class Star:
    """Wires inputs to table builders. Nothing is read or computed until a table is used.

    If a ``published`` lake is given, the four tables are read from it. This avoids deduplicating for every report,
    but excludes data delivered since the last publish.
    """

    def __init__(self, inputs: Inputs, published: Lake | None = None):
        self.inputs = inputs
        self._published = published

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, lake_root: str | None = None
    ) -> "Star":
        """Create a star schema from the inputs in ``data_dir``, or from the published lake at ``lake_root``."""
        return cls(
            Inputs.in_folder(spark, data_dir),
            Lake(spark, lake_root) if lake_root else None,
        )

    def table(self, name: str) -> DataFrame:
        """Return one of the four tables by its published name."""
        if self._published:
            return self._published.read(name)
        read = self.inputs.read
        builders = {
            "immigration": lambda: deduplicate_rows(self.records),
            "immigrant": lambda: build_immigrants(self.records, read("country_codes")),
            "airport": lambda: build_airports(read("airports")),
            "city": lambda: build_cities(
                read("city_demographics"), read("iata_cities")
            ),
        }
        return builders[name]()

    @cached_property
    def records(self) -> DataFrame:
        """All input records mapped to the fact columns, including duplicates."""
        return clean_records(self.inputs.read("arrivals"))

    @cached_property
    def facts(self) -> DataFrame:
        """The fact table, with one row per distinct cleaned record."""
        return self.table("immigration")

    @cached_property
    def immigrants(self) -> DataFrame:
        """Arrivals that match the country lookup, with origin and visa purpose labels."""
        return self.table("immigrant")

    @cached_property
    def airports(self) -> DataFrame:
        """Airports with an accepted IATA code."""
        return self.table("airport")

    @cached_property
    def cities(self) -> DataFrame:
        """Cities joined to airports on city name."""
        return self.table("city")

    @cached_property
    def cities_by_state(self) -> DataFrame:
        """One row per city and airport code, with numeric demographic metrics."""
        return match_cities_by_state(
            self.inputs.read("city_demographics"), self.inputs.read("iata_cities")
        )

    @cached_property
    def locations(self) -> DataFrame:
        """One coordinate pair per well-formed airport code."""
        return build_airport_locations(self.inputs.read("airports"))

    @cached_property
    def countries(self) -> DataFrame:
        """The country lookup, with one name per code."""
        return build_country_lookup(self.inputs.read("country_codes"))
