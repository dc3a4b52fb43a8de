"""Quality labels for a subset of the documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_valid_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one ``quality`` label (1 good, 0 bad) per labelled ``doc_id`` in ``docs``.

    Other values are ignored. Conflicting labels for a document resolve to the minimum.
    """
    deduped_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    return deduped_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
