"""Read the data lake's raw inputs with their declared schemas."""

import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from landfall import schemas
from landfall.functions.dates import parse_day_count
from landfall.sources import delimited
from landfall.sources.filesystem import Location
from landfall.sources.swap import DatasetSwap

INPUT_SCHEMAS = {
    "arrivals": schemas.ARRIVALS,
    "arrival_revisions": schemas.REVISIONS,
    "sas_files": schemas.SAS_FILES,
    "airports": schemas.AIRPORTS,
    "city_demographics": schemas.DEMOGRAPHICS,
    "iata_cities": schemas.IATA_CITIES,
    "country_codes": schemas.COUNTRY_CODES,
    "airport_csv": schemas.TEXT_LINES,
    "demographics_csv": schemas.TEXT_LINES,
}
LOOKUP_FILES = {
    "airports": delimited.AIRPORT_FILE,
    "city_demographics": delimited.DEMOGRAPHICS_FILE,
    "iata_cities": delimited.IATA_CITIES_FILE,
    "country_codes": delimited.COUNTRY_CODES_FILE,
}

_SAS_DATE_COLUMNS = ("arrdate", "depdate")
# Matches the first path segment that contains a wildcard or is a month partition. The dataset root precedes it.
_PARTITION_OR_GLOB_PATTERN = re.compile(r"/(?:i94mon=|[^/]*[*?\[{])")


class Inputs:
    """Reader for named inputs, each a file, directory or glob on local or object storage. Unused inputs need not exist.

    The four lookups are read as CSV unless their location ends in ``.parquet``. Everything else is Parquet.
    Landed records keep their month partition column however the path is specified, and SAS dates stored as strings
    are converted to numeric day counts.
    """

    def __init__(self, spark: SparkSession, locations: Mapping[str, str]):
        self.spark = spark
        self._locations = {
            name: location.rstrip("/") for name, location in locations.items()
        }

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        """Create a reader for a data directory that stores each input as ``<name>.parquet``."""
        return cls(
            spark, {name: f"{data_dir}/{name}.parquet" for name in INPUT_SCHEMAS}
        )

    def read(self, name: str) -> DataFrame:
        """Read an input as a batch DataFrame."""
        location = self._location(name)
        if name in LOOKUP_FILES and not location.endswith(".parquet"):
            return delimited.read_delimited(self.spark, location, LOOKUP_FILES[name])
        df = self._scan(location, INPUT_SCHEMAS[name])
        file_schema = _stored_schema(df)
        return (
            df
            if file_schema == df.schema
            else _conform_to_schema(self._scan(location, file_schema), name)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet input as a stream of existing and newly arriving files."""
        location = self._location(name)
        _check_no_swap_in_progress(self.spark, location)
        file_schema = _stored_schema(self._scan(location, INPUT_SCHEMAS[name]))
        reader = self.spark.readStream.schema(file_schema).options(
            **self._options(location)
        )
        if Location(self.spark, location).is_file():
            # A file stream source requires a directory or glob, so use a glob that matches only this file.
            location = f"{location[:-1]}[{location[-1]}]"
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return _conform_to_schema(reader.parquet(location), name)

    def _scan(self, location: str, schema: StructType) -> DataFrame:
        if options := self._options(location):
            return (
                self.spark.read.schema(schema)
                .options(**options)
                .parquet(location)
                .selectExpr(*schema.names)
            )
        return DatasetSwap(self.spark, location).read(schema)

    def _options(self, location: str) -> dict[str, str]:
        """Return the reader options needed for partition discovery when the location is below the dataset root."""
        match = _PARTITION_OR_GLOB_PATTERN.search(location)
        if not match:
            return {}
        base_path = location[: match.start() + 1]
        _check_no_swap_in_progress(self.spark, base_path)
        return {"basePath": base_path, "ignoreInvalidPartitionPaths": "true"}

    def _location(self, name: str) -> str:
        if name not in self._locations:
            raise ValueError(f"no location was given for the input {name}")
        return self._locations[name]


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input from a data directory."""
    return Inputs.in_folder(spark, data_dir).read(name)


def _stored_schema(df: DataFrame) -> StructType:
    """Return the schema of ``df``, with SAS date columns typed as strings if its first file stores them that way."""
    files = df._jdf.inputFiles() if _SAS_DATE_COLUMNS[0] in df.columns else []
    string_cols = (
        Location(df.sparkSession, unquote(files[0])).text_columns(_SAS_DATE_COLUMNS)
        if len(files)
        else []
    )
    return StructType(
        [
            StructField(f.name, StringType()) if f.name in string_cols else f
            for f in df.schema
        ]
    )


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    string_cols = [
        column
        for column, dtype in df.dtypes
        if column in _SAS_DATE_COLUMNS and dtype == "string"
    ]
    return df.withColumns(
        {column: parse_day_count(column) for column in string_cols}
    ).select(INPUT_SCHEMAS[name].names)


def _check_no_swap_in_progress(spark: SparkSession, dataset_path: str) -> None:
    if DatasetSwap(spark, dataset_path).is_under_way():
        raise RuntimeError(
            f"{dataset_path} is being rewritten; wait for that job, or run it again if it was stopped"
        )
