"""Validation of incoming SAS files before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall import schemas
from landfall.operators.joins import join_summary
from landfall.sources import sas
from landfall.sources.scratch import materialize


def catalog_files(files: DataFrame, piece_bytes: int = sas.PIECE_BYTES) -> DataFrame:
    """Return one row per file with its readability, record count, schema drift and the file it duplicates, if any.

    Duplicates are detected by SHA-256 digest, so file contents are never compared directly.
    """
    expected_columns = f"array({', '.join(map(repr, schemas.ARRIVALS.names))})"
    metadata_exprs = {
        "records": "records",
        "column_count": "size(columns)",
        "missing_columns": f"array_join(array_sort(array_except({expected_columns}, columns)), ',')",
        "extra_columns": f"array_join(array_sort(array_except(columns, {expected_columns})), ',')",
    }
    verified = sas.verify_files(files, piece_bytes).selectExpr(
        "file_name",
        "size_bytes",
        "problem IS NULL AS readable",
        *(
            f"if(problem IS NULL, {expr}, NULL) AS {name}"
            for name, expr in metadata_exprs.items()
        ),
        "digest",
    )
    verified = materialize(verified, "catalog")
    canonical_files = verified.groupBy("digest").agg(
        F.expr("min(file_name) AS copy_of")
    )
    catalog = join_summary(verified, canonical_files, ["digest"]).drop("digest")
    return catalog.withColumn("copy_of", F.nullif("copy_of", "file_name"))
