"""Select documents similar to a target corpus by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's importance weight
is its likelihood ratio under the two generative models. Adding Gumbel noise to the log weights and taking the top ``k``
samples ``k`` documents without replacement, in proportion to their weights.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import sum_segments
from landfall.llm.batches import Columns, annotate, slice_batches
from landfall.llm.labels import get_valid_labels
from landfall.llm.ngrams import hash_token_ngrams
from landfall.llm.ordering import bounded_sample, kth_largest, uniform
from landfall.llm.texts import TextBuffer
from landfall.sources.scratch import saved_briefly

# Fixed-point resolution for summing log ratios, so a document's weight is identical in every pass.
_RESOLUTION = 2.0**-24


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    bits: int = 16,
    smoothing: float = 10.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``log_weight``, ``sample_key`` (log weight plus Gumbel noise) and a ``kept`` flag for the top ``k`` rows.

    ``k`` is ``share`` times the number of non-blank documents, rounded up. ``target`` only needs a ``text`` column.
    ``smoothing`` is added to each of the ``2 ** bits`` target buckets, and proportionally to the raw buckets, to
    limit the influence of rare n-grams.

    Null or blank texts get a null weight and are not kept. The noise depends on seed, id and text, so duplicate rows
    tie, and all rows tied with the ``k``-th are kept. An empty target gives a uniform sample.
    """
    if not 0 <= share <= 1 or smoothing <= 0:
        raise ValueError(
            "the share must lie between 0 and 1, and the smoothing must be positive"
        )
    target_counts = count_ngram_buckets(target, bits)
    raw_counts = count_ngram_buckets(docs, bits)
    log_ratios = np.log(
        (target_counts + smoothing)
        / (raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1)) + smoothing)
    )
    quantized_log_ratios = np.rint(log_ratios / _RESOLUTION).astype(np.int64)

    def compute_log_weights(texts: pa.Array) -> Columns:
        ngrams = hash_token_ngrams(TextBuffer(texts), bits)
        total = sum(
            sum_segments(quantized_log_ratios[buckets], bounds)
            for buckets, bounds in ngrams
        )
        return {
            "log_weight": pa.array(
                total * _RESOLUTION, mask=np.diff(ngrams[0].bounds) == 0
            )
        }

    noise = -F.log(-F.log(uniform(F.lit(seed), F.col("doc_id"), F.col("text"))))
    scored = annotate(docs, compute_log_weights, "log_weight double").withColumn(
        "sample_key", F.col("log_weight") + noise
    )
    # Recomputing the weights is cheaper than shuffling the texts to join them to their keys.
    with saved_briefly(scored.select("sample_key").dropna(), "sample-keys") as keys:
        k = math.ceil(round(share * keys.count(), 6))
        cutoff = kth_largest(keys, k) if k else math.inf
    return scored.withColumn(
        "kept", F.coalesce(F.col("sample_key") >= cutoff, F.lit(False))
    )


def resample_towards_labels(
    docs: DataFrame, labels: DataFrame, max_target: int = 500_000, seed: int = 0
) -> DataFrame:
    """Run :func:`resample`, using the documents whose ``quality`` in ``labels`` is 1 as the target.

    The target model is fitted on a hash-based sample of at most ``max_target`` of them. The cap lets their ids be
    broadcast, so no text is shuffled. The raw model is always fitted on all documents.

    The sampling fraction is the positive rate among labelled documents plus two standard errors, so that a small
    label set does not cause good documents to be dropped. Null labels are ignored; with no labels, every text is kept.
    """
    valid_labels = get_valid_labels(docs, labels)
    n_labels, positive_rate = valid_labels.agg(F.count("*"), F.avg("quality")).first()
    share = (
        min(
            positive_rate
            + 2 * math.sqrt(positive_rate * (1 - positive_rate) / n_labels),
            1.0,
        )
        if n_labels
        else 1.0
    )
    target_ids = bounded_sample(
        valid_labels.filter("quality = 1").select("doc_id"), "doc_id", max_target, seed
    )
    return resample(
        docs,
        docs.select("doc_id", "text").join(F.broadcast(target_ids), "doc_id"),
        share,
        seed=seed,
    )


def count_ngram_buckets(docs: DataFrame, bits: int) -> np.ndarray:
    """Count the corpus's unigrams and bigrams in each of ``2 ** bits`` hash buckets."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in slice_batches(batches):
            for ngrams in hash_token_ngrams(TextBuffer(batch["text"]), bits):
                counts += np.bincount(ngrams.buckets, minlength=len(counts))
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    counts = np.zeros(1 << bits, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts
