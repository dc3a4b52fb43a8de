"""Tests for dropping lines that match recurring templates."""

import math
import random
from collections import Counter

import pytest

from landfall.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_recurring_templates,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.test_execution import get_final_plan

NAMES = "Ada Bo Cy Di Ed Flo Gus".split()


def brute_force_template_dedup(
    texts: list[str | None], tree: TemplateTree
) -> list[str | None]:
    def extract_fields(line: str) -> list[tuple]:
        words = [
            None if set(word) & set("0123456789") else word
            for word in split_words(line)
        ]
        return [
            (len(words), *words[: tree.leading_words], position, word)
            for position, word in enumerate(words)
        ]

    support = Counter(
        field
        for text in texts
        for line in (text or "").split("\n")
        for field in extract_fields(line)
    )

    def extract_template(line: str) -> tuple:
        counts = sorted(
            (
                support[field]
                for field in extract_fields(line)[tree.leading_words :]
                if field[-1]
            ),
            reverse=True,
        )
        min_support = (
            counts[math.ceil(round(tree.similarity * len(counts), 9)) - 1]
            if counts
            else 0
        )
        return tuple(
            field[-1] if support[field] >= min_support else None
            for field in extract_fields(line)
        )

    doc_frequency = Counter(
        template
        for text in set(texts)
        for template in set(map(extract_template, (text or "").split("\n")))
    )
    recurring = {
        template
        for template, count in doc_frequency.items()
        if count >= tree.min_documents and any(template)
    }
    return [
        text
        and "\n".join(
            line for line in text.split("\n") if extract_template(line) not in recurring
        )
        for text in texts
    ]


def test_masks_variable_fields_and_drops_template_lines(spark):
    bodies = [f"{prose(30, name)}\n\n12 34\r\n{prose(9, name * 2)}" for name in NAMES]
    texts = [
        f"Posted by {name} on 2016-01-0{day} in the forum\n{body}\n  All rights   reserved."
        for day, (name, body) in enumerate(zip(NAMES, bodies), start=1)
    ]
    docs = documents(spark, texts)
    templates = [
        ("Posted by <*> on <*> in the forum", 7, 7),
        ("All rights reserved.", 7, 7),
    ]
    assert_same_rows(find_recurring_templates(docs), templates)
    assert_same_rows(
        drop_template_lines(docs),
        [(doc_id, body, 6, 2) for doc_id, body in enumerate(bodies)],
    )


@pytest.mark.parametrize(
    "tree",
    [TemplateTree(), TemplateTree(leading_words=1, similarity=0.5, min_documents=2)],
)
def test_random_lines_match_brute_force(spark, tree):
    rng = random.Random(1)
    lines = (
        " ".join(
            rng.choices(["a", "b", "c", "é", "n7"], [9, 3, 2, 1, 1], k=rng.randrange(8))
        )
        for _ in range(900)
    )
    texts = ["\n".join(group) for group in zip(lines, lines, lines)]
    texts += [texts[0]] * 150 + EDGE_CASE_TEXTS
    actual = drop_template_lines(
        documents(spark, texts), tree, block_bytes=10_000
    ).select("doc_id", "text")
    expected = brute_force_template_dedup(texts, tree)
    assert_same_rows(actual, enumerate(expected))
    assert expected != texts and any(expected[:300])


def test_preserves_duplicates_null_ids_and_conflicting_columns(spark):
    text = "\n".join(["the same line again"] * 9)
    docs = with_conflicting_columns(
        documents(spark, [text] * 6 + [None], (0, text), (None, text)), "n_lines"
    )
    rows = drop_template_lines(docs).collect()
    assert Counter((row.text, row.n_lines, row.n_dropped) for row in rows) == {
        (text, 9, 0): 8,
        (None, 0, 0): 1,
    }
    assert_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(documents(spark, [])).collect() == []


def test_templates_are_computed_once_for_counting_and_dropping(spark, capsys):
    docs = documents(
        spark, [f"{prose(9, name)}\nAll rights reserved." for name in NAMES]
    )
    plan = get_final_plan(drop_template_lines(docs), capsys)
    assert (
        sum(
            "FlatMapCoGroupsInArrow" in line and "template#" in line
            for line in plan.splitlines()
        )
        == 1
    )


def test_lines_and_duplicates_stay_aligned_in_multi_slice_blocks(spark):
    texts = [
        f"{prose(6, str(n))} {'x' * 200_000}"
        + "\n" * (n % 3 + 1)
        + "All rights reserved."
        for n in range(48)
    ]
    texts += [f"{prose(9, 'copy')}\n{'y' * 200_000}"] * 12
    cleaned = drop_template_lines(documents(spark, texts))
    assert Counter(row.text for row in cleaned.collect()) == Counter(
        brute_force_template_dedup(texts, TemplateTree())
    )
