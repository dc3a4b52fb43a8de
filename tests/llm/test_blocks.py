"""Tests for partitioning documents into blocks of bounded size."""

from collections import Counter

import numpy as np
import pytest

from landfall.llm.blocks import BlockedCorpus
from landfall.llm.substrings import remove_repeated_spans
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)

TEXTS = [prose(40, i) for i in range(200)]
SKEWED_GROUPS = {
    "copies": [(1000 + i, TEXTS[0]) for i in range(900)],
    "one id": [(0, prose(40, f"shared id {i}")) for i in range(900)],
    "one row": [(0, TEXTS[0])] * 900,
    "nulls": [(None, None)] * 900,
}


@pytest.mark.parametrize("group", SKEWED_GROUPS)
def test_skewed_group_is_spread_across_blocks_with_one_representative_per_text(
    spark, group
):
    docs = with_conflicting_columns(
        documents(spark, TEXTS, *SKEWED_GROUPS[group]), "salt", "identity"
    )
    annotated = BlockedCorpus(docs, block_bytes=10_000).annotate(
        spark.createDataFrame([], "block int"),
        lambda block, _: {
            "dealt_to": np.full(len(block.rows), block.number),
            "stands_for": block.copies,
        },
        "dealt_to bigint, stands_for bigint",
    )
    rows = annotated.collect()
    assert (
        len(rows) == 1100 and max(Counter(row.dealt_to for row in rows).values()) < 200
    )
    representatives = Counter(
        (row.text, row.stands_for) for row in rows if row.stands_for
    )
    assert representatives == Counter(Counter(row.text for row in rows).items())
    assert all(row.salt == row.identity == "mine" for row in rows)
    assert_columns_preserved(rows)


def test_block_assignment_of_duplicate_rows_is_stable_across_passes(spark):
    overlapping_text = f"{prose(7, 'own')} {TEXTS[0]}"
    docs = documents(spark, [*TEXTS, overlapping_text], *SKEWED_GROUPS["one row"])
    actual = remove_repeated_spans(docs, block_bytes=10_000).select(
        "doc_id", "n_removed"
    )
    expected = {(0, 40): 901, (200, 40): 1} | {
        (doc_id, 0): 1 for doc_id in range(1, 200)
    }
    assert Counter(map(tuple, actual.collect())) == expected
