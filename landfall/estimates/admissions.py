"""Approximate distinct counts of admission numbers per port, using persisted monthly HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructType

from landfall.functions import trimmed_or_null, whole_number
from landfall.operators.cleaning import project
from landfall.operators.grouping import cumulative_window
from landfall.sources.parquet import ParquetTable

# 2 ** 14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14

_SKETCH_SCHEMA = (
    StructType()
    .add("port", StringType())
    .add("report_month", IntegerType())
    .add("sketch", BinaryType())
)


class AdmissionSketches:
    """Parquet-backed store with one HyperLogLog sketch per port and reporting month."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ParquetTable(spark, path, _SKETCH_SCHEMA, "report_month").create()

    def add_months(self, arrivals: DataFrame) -> None:
        """Build sketches for the months in ``arrivals`` and overwrite those partitions. No other month is read."""
        admissions = project(
            arrivals.filter("i94mon BETWEEN 1 AND 12 AND i94mon = rint(i94mon)"),
            port=trimmed_or_null("i94port"),
            report_month=whole_number("i94mon", "int"),
            number=whole_number("admnum"),
        )
        sketch = F.hll_sketch_agg("number", SKETCH_BITS).alias("sketch")
        self.table.replace_partitions(
            admissions.filter("number > 0").groupBy("port", "report_month").agg(sketch)
        )

    def estimates(self) -> DataFrame:
        """Estimate monthly and year-to-date counts of distinct admission numbers per port."""
        ytd_sketch = F.hll_union_agg("sketch").over(
            cumulative_window(["port"], "report_month")
        )
        return project(
            self.table.read(),
            "port",
            "report_month",
            month_estimate=F.hll_sketch_estimate("sketch"),
            to_date_estimate=F.hll_sketch_estimate(ytd_sketch),
        )
