"""Data lake exports for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.sampling import stratified_sample
from landfall.operators.sorting import compute_range_boundaries, sort_with_rank
from landfall.sources.parquet import save_table

ROWS_PER_FILE = 4_000_000


def export_sorted(
    facts: DataFrame,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Write the facts with their ``sort_position``, sorted by ascending record ID across files in file name order.

    A first pass estimates the file boundaries. If the facts are expensive to compute, set ``sized_like`` to a cheaper
    DataFrame with a similar ID distribution for that pass, such as the records before deduplication.
    """
    boundaries = compute_range_boundaries(
        facts if sized_like is None else sized_like, "cicid", rows_per_file
    )
    return save_table(sort_with_rank(facts, "cicid", boundaries), path)


def preview(df: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the first ``num_rows`` rows, ordered by all columns with nulls last so the result is deterministic."""
    return df.orderBy(*map(F.asc_nulls_last, df.columns)).limit(num_rows)


def build_development_sample(
    arrivals: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a deterministic stratified sample of the distinct raw records that covers every month and port."""
    return stratified_sample(arrivals, ["i94mon", "i94port"], one_in, seed)
