"""Score document quality with heuristic rules and a calibrated classifier on hashed word and character n-grams."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    mark_run_starts,
    combine_hashes,
    from_binary,
    find_segment_indices,
    sum_segments,
    to_binary,
    hash_windows,
)
from landfall.llm.batches import Columns, annotate
from landfall.llm.labels import get_valid_labels
from landfall.llm.logistic import SparseRows, fit_calibration, fit_logistic, sigmoid
from landfall.llm.ngrams import HashedNgrams, hash_character_ngrams, hash_token_ngrams
from landfall.llm.ordering import bounded_sample
from landfall.llm.texts import TextBuffer, Words

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"

_REPEAT_WINDOW = 3
_NUM_NGRAM_FAMILIES = 3
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class Thresholds:
    """Quality filter limits: minimum word count, maximum percentage of repeated words and minimum probability."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Calibrated logistic regression model of document quality over relative frequencies of hashed n-grams.

    ``weights`` holds ``2 ** bits`` coefficients each for unigrams, bigrams and character trigrams, then the intercept.
    """

    bits: int
    weights: np.ndarray

    def probabilities(self, texts: TextBuffer) -> np.ndarray:
        """Return the probability that each text is high quality."""
        margins = np.full(len(texts), self.weights[-1])
        for weights, (buckets, bounds) in zip(
            self.weights[:-1].reshape(_NUM_NGRAM_FAMILIES, -1),
            _hash_ngrams(texts, self.bits),
        ):
            margins += sum_segments(weights[buckets], bounds) / np.maximum(
                np.diff(bounds), 1
            )
        return sigmoid(margins)


def train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 4000,
    bits: int = 14,
    penalty: float = 1e-3,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier on the full text of at most ``max_rows`` labelled documents, sampled by hash.

    ``labels_df`` has ``doc_id`` and ``quality`` (1 good, 0 bad). A fifth of the sample is held out for probability
    calibration, with identical texts in the same split. Calibration is skipped if the holdout set is missing a class.
    With no labels, every probability is 0.5.
    """
    sampled_labels_df = bounded_sample(
        get_valid_labels(docs_df, labels_df), "doc_id", max_rows, seed
    )
    labelled_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    sample_df = labelled_df.groupBy("doc_id", "quality").agg(
        F.max("text").alias("text")
    )
    sample_df = sample_df.withColumn(
        "held_out",
        F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(_CALIBRATION_FOLDS)) == 0,
    )
    features_df = annotate(
        sample_df,
        lambda column: _extract_features(TextBuffer(column), bits),
        "columns binary, values binary",
    )
    table = features_df.drop("text").toArrow().sort_by("doc_id")

    def get_split(held_out: bool) -> tuple[SparseRows, np.ndarray]:
        split = table.filter(
            pa.array(table["held_out"].to_numpy() == held_out, pa.bool_())
        )
        (columns, bounds), (values, _) = from_binary(
            split["columns"], np.int32
        ), from_binary(split["values"], np.float32)
        return (
            SparseRows(columns, values, bounds, _NUM_NGRAM_FAMILIES << bits),
            split["quality"].to_numpy(),
        )

    weights = fit_logistic(*get_split(False), penalty)
    holdout_features, holdout_labels = get_split(True)
    if 0 < holdout_labels.sum() < len(holdout_labels):
        slope, intercept = fit_calibration(
            holdout_features.times(weights), holdout_labels
        )
        weights = slope * weights
        weights[-1] += intercept
    return QualityModel(bits, weights)


def score_documents(
    docs_df: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add text metrics, the ``probability`` of being high quality, and the ``base_failed`` and ``kept`` flags.

    The metrics are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once in the text).
    ``base_failed`` flags documents with too few words or too many repeated words; these are never kept.

    Each row's result depends only on its text, so ids and duplicate rows have no effect. Null text is treated as empty
    and fails. Thresholds are inclusive.
    """

    def score_batch(column: pa.Array) -> Columns:
        texts = TextBuffer(column)
        return _compute_text_metrics(texts) | {
            "probability": model.probabilities(texts)
        }

    metrics_schema = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    failed = (n_words < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )
    flag_cols = {
        "base_failed": failed,
        "kept": ~failed & (F.col("probability") >= thresholds.min_probability),
    }
    return annotate(
        docs_df, score_batch, f"{metrics_schema}, probability double"
    ).withColumns(flag_cols)


def _hash_ngrams(texts: TextBuffer, bits: int) -> list[HashedNgrams]:
    return [*hash_token_ngrams(texts, bits), hash_character_ngrams(texts, bits)]


def _extract_features(texts: TextBuffer, bits: int) -> Columns:
    """Return sparse features per text: bucket indices and their relative frequencies within each n-gram family."""
    num_features = _NUM_NGRAM_FAMILIES << bits
    flat_indices = []
    frequencies = []
    for family, (buckets, bounds) in enumerate(_hash_ngrams(texts, bits)):
        ngram_counts = np.diff(bounds)
        indices, counts = np.unique(
            np.repeat(np.arange(len(texts)) * num_features, ngram_counts) + buckets,
            return_counts=True,
        )
        flat_indices.append(indices + (family << bits))
        frequencies.append(counts / ngram_counts[indices // num_features])
    order = np.argsort(flat_indices := np.concatenate(flat_indices))
    bounds = np.searchsorted(
        flat_indices[order], np.arange(len(texts) + 1) * num_features
    )
    return {
        "columns": to_binary(
            (flat_indices[order] % num_features).astype(np.int32), bounds
        ),
        "values": to_binary(
            np.concatenate(frequencies)[order].astype(np.float32), bounds
        ),
    }


def _compute_text_metrics(texts: TextBuffer) -> dict[str, np.ndarray]:
    words, data = texts.words(), texts.data.tobytes()
    raw_texts = [data[start:end] for start, end in pairwise(texts.bounds.tolist())]
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    )
    continuation_bounds = np.searchsorted(
        np.flatnonzero((texts.data & 0xC0) == 0x80), texts.bounds
    )
    return {
        "n_words": words.counts,
        "word_chars": sum_segments(words.ends - words.starts, words.bounds)
        - np.diff(continuation_bounds),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
            np.int64,
        ),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.window_starts(_REPEAT_WINDOW))
    text_indices = find_segment_indices(starts, words.bounds).astype(np.uint64)
    window_hashes = combine_hashes(
        hash_windows(words.hashes(), _REPEAT_WINDOW)[starts], text_indices
    )
    order = np.argsort(window_hashes)
    is_run_start = mark_run_starts(window_hashes[order])
    repeated_starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    is_repeated = np.zeros(len(words), bool)
    for shift in range(_REPEAT_WINDOW):
        is_repeated[repeated_starts + shift] = True
    return sum_segments(is_repeated, words.bounds)
