"""Remove boilerplate lines using templates mined with a fixed-depth parse tree.

The tree follows the Drain log parser (He, Zhu, Zheng and Lyu, 2017). Words containing a digit are masked as variables
up front. The first level of the tree splits lines by word count, and the next levels by their leading words.

Drain then merges the lines in a leaf sequentially, which would put a hot leaf in a single task and make the result
depend on row order. This implementation uses frequency counts instead. A word's *support* is the number of lines in
the leaf that have it at the same position. Each line keeps its highest-support words, and the rest become ``<*>``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    STEP,
    hash_prefixes,
    expand_ranges,
    hash_uint64,
    find_segment_indices,
    sum_segments,
)
from landfall.llm.batches import Columns, slice_batches
from landfall.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, FingerprintCounts
from landfall.llm.texts import TextBuffer
from landfall.operators.joins import join_summary

WILDCARD = b"<*>"


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for line parsing and recurring template detection.

    A line's leaf is determined by its word count and its first ``leading_words`` words. ``similarity`` is the minimum
    fraction of its remaining digit-free words that stay literal. A template is recurring if it appears in at least
    ``min_documents`` distinct texts.
    """

    leading_words: int = 2
    similarity: float = 0.6
    min_documents: int = 5

    def __post_init__(self):
        if (
            self.leading_words < 0
            or not 0 < self.similarity <= 1
            or self.min_documents < 2
        ):
            raise ValueError(
                f"{self} needs leading_words >= 0, a similarity in (0, 1] and min_documents >= 2"
            )


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each recurring ``template`` with its distinct text count (``n_documents``) and line count (``n_lines``)."""
    return _filter_recurring(
        _parse_templates(BlockedCorpus(docs, block_bytes), tree), tree
    )


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove lines matching a recurring template from ``text``, and add ``n_lines`` and ``n_dropped``.

    All rows are returned, regardless of id. Lines are split on line feeds, and retained lines are unchanged. Blank
    lines and lines with only variables have no template and are retained. A null text stays null and has no lines.
    Identical texts count as one document, so duplicates are not mistaken for boilerplate. Words tied in support all
    stay literal.
    """
    corpus = BlockedCorpus(docs, block_bytes)
    lines = _parse_templates(corpus, tree)
    # Counting and dropping reuse one shuffle, so lines are parsed once. Keying on all columns prevents column pruning.
    lines = lines.repartition(*lines.columns)
    # Recurring templates are unique, so the join adds no duplicates. A semi join would prevent shuffle reuse.
    dropped = join_summary(lines, _filter_recurring(lines, tree), ["template"]).select(
        "block", "line"
    )
    return corpus.annotate(
        dropped, _remove_lines, "text string, n_lines bigint, n_dropped bigint"
    )


def _parse_templates(corpus: BlockedCorpus, tree: TemplateTree) -> DataFrame:
    return corpus.map_with_counts(
        lambda block: np.concatenate(
            [lines.fields for lines in _iter_line_slices(block, tree)]
        ),
        tree.min_documents,
        lambda block, counts: _extract_templates(block, counts, tree),
        "template string, block int, line bigint, new_document boolean",
    )


def _filter_recurring(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    n_documents = F.count_if("new_document").alias("n_documents")
    template_counts = lines.groupBy("template").agg(
        n_documents, F.count("*").alias("n_lines")
    )
    return template_counts.filter(F.col("n_documents") >= tree.min_documents)


def _find_line_offsets(texts: TextBuffer) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(texts.data == ord("\n")) + 1])


class _ParsedLines:
    """Text lines assigned to parse tree leaves. ``fields`` holds a hash of each word's leaf, position and value."""

    def __init__(self, texts: pa.Array, tree: TemplateTree):
        self.texts = TextBuffer(texts)
        words = self.texts.words()
        self.byte_bounds = _find_line_offsets(self.texts)
        self.word_bounds = np.searchsorted(words.starts, self.byte_bounds)
        self.literal = np.ones(len(words), bool)
        self.literal[
            find_segment_indices(
                np.flatnonzero(self.texts.data - np.uint8(ord("0")) < 10), words.starts
            )
        ] = False
        word_hashes = words.hashes() * self.literal
        word_counts = np.diff(self.word_bounds)
        leaf_hashes = np.repeat(
            hash_prefixes(word_hashes, self.word_bounds, tree.leading_words),
            word_counts,
        )
        self.positions = expand_ranges(0, word_counts)
        self.fields = hash_uint64(
            leaf_hashes + self.positions.view(np.uint64) * STEP + word_hashes
        )


def _iter_line_slices(block: Block, tree: TemplateTree) -> Iterator[_ParsedLines]:
    """Parse a block's lines in batches small enough to fit in the CPU cache."""
    return (
        _ParsedLines(batch["text"], tree)
        for batch in slice_batches(block.rows.select(["text"]).to_batches())
    )


def _extract_templates(
    block: Block, counts: FingerprintCounts, tree: TemplateTree
) -> Columns:
    """Extract templates from lines whose literal words have enough support for the template to recur."""
    templates = []
    line_indices = []
    new_document_flags = []
    seen = set()
    row_offset = line_offset = 0
    for lines in _iter_line_slices(block, tree):
        for row_idx, line_idx, template in _iter_supported_templates(
            lines, counts, tree
        ):
            row_idx += row_offset
            templates.append(template)
            line_indices.append(line_offset + line_idx)
            new_document_flags.append(
                bool(block.original[row_idx]) and (row_idx, template) not in seen
            )
            seen.add((row_idx, template))
        row_offset = row_offset + len(lines.texts)
        line_offset = line_offset + len(lines.byte_bounds) - 1
    return {
        "template": pa.array(templates, pa.binary()).view(pa.string()),
        "block": np.full(len(line_indices), block.number),
        "line": line_indices,
        "new_document": new_document_flags,
    }


def _iter_supported_templates(
    lines: _ParsedLines, counts: FingerprintCounts, tree: TemplateTree
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (row index, line index, template) for each line with enough support."""
    support = counts.of(lines.fields) * lines.literal
    is_suffix_literal = lines.literal & (lines.positions >= tree.leading_words)
    is_supported = support > 0
    min_literals = np.round(
        tree.similarity * sum_segments(is_suffix_literal, lines.word_bounds), 9
    )
    is_candidate = (
        sum_segments(is_suffix_literal & is_supported, lines.word_bounds)
        >= min_literals
    ) & (sum_segments(is_supported, lines.word_bounds) > 0)
    candidates = np.flatnonzero(is_candidate)
    for line_idx, row_idx in zip(
        candidates.tolist(),
        find_segment_indices(
            lines.byte_bounds[candidates], lines.texts.bounds
        ).tolist(),
    ):
        words = (
            lines.texts.data[
                lines.byte_bounds[line_idx] : lines.byte_bounds[line_idx + 1]
            ]
            .tobytes()
            .split()
        )
        word_support = support[
            lines.word_bounds[line_idx] : lines.word_bounds[line_idx + 1]
        ].tolist()
        min_support = (
            sorted(word_support[tree.leading_words :])[
                -math.ceil(min_literals[line_idx])
            ]
            if min_literals[line_idx]
            else 1
        )
        yield row_idx, line_idx, b" ".join(
            [
                word if count >= min_support else WILDCARD
                for word, count in zip(words, word_support)
            ]
        )


def _remove_lines(block: Block, dropped: pa.Table) -> Columns:
    texts = TextBuffer(block.rows["text"])
    line_offsets = _find_line_offsets(texts)
    dropped_indices = np.sort(dropped["line"].to_numpy())
    first_line_indices = np.searchsorted(line_offsets, texts.bounds)
    return {
        "text": texts.without(
            line_offsets[dropped_indices], line_offsets[dropped_indices + 1]
        ),
        "n_lines": np.diff(first_line_indices)
        * texts.present.to_numpy(zero_copy_only=False),
        "n_dropped": np.diff(np.searchsorted(dropped_indices, first_line_indices)),
    }
