"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ké la mö ni po ru sa te vi wo ña".split()

# Edge cases: null, empty and whitespace-only text, unusual whitespace, a NUL character, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "a\u00a0b c\u2003d \x1c e",
]
EDGE_CASE_TEXTS += ["nul\x00 nul", "漢字 🙂 é", "x" * 70_000]

# Column names that the operators use internally, plus one containing a dot.
CONFLICTING_COLUMNS = "a b block cell class copies count digest first key line node order rank row size template x.y".split()


def prose(count: int, seed: object) -> str:
    """Generate ``count`` random words, a few of them common and most rare."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)
    )


def replace_words(text: str, num_replacements: int, seed: object) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, texts: Iterable[str | None], *extra_rows: tuple
) -> DataFrame:
    """Create a DataFrame of documents with IDs starting at 0, followed by ``extra_rows`` of (ID, text)."""
    return spark.createDataFrame(
        [*enumerate(texts), *extra_rows], "doc_id bigint, text string"
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns whose names collide with internal columns and the given output columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, *output_columns]}
    )


def assert_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def junk(count: int, seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(count, seed).split()
    variants = [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}###" for word in words),
        " | ".join(words),
        " ".join(word for word in words[: count // 20] for _ in range(20)),
    ]
    return variants[seed % len(variants)]


def labelled_corpus(
    spark: SparkSession, size: int = 600
) -> tuple[list[str], list[bool], DataFrame]:
    """Return texts (one fifth of them junk), flags marking the clean ones, and quality labels for the first half."""
    is_clean = [doc_id % 5 > 0 for doc_id in range(size)]
    texts = [
        (prose if is_clean[doc_id] else junk)(60 + doc_id % 200, doc_id)
        for doc_id in range(size)
    ]
    labels = [(doc_id, int(is_clean[doc_id])) for doc_id in range(size // 2)] + [
        (size - 1, None),
        (-5, 1),
        (None, 0),
    ]
    return texts, is_clean, spark.createDataFrame(labels, "doc_id bigint, quality int")
