"""Replace personal identifiers (PII) with keyed, format-preserving pseudonyms.

For a given key, the mapping is one-to-one and deterministic across documents and runs. It needs no lookup table and
no shuffle. Anyone with the key can reverse the replacement, so keep it secret.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import Columns, annotate
from landfall.llm.feistel import FeistelCipher
from landfall.llm.identifiers import IDENTIFIER_TYPES

# An identifier must not be part of a longer word or decimal number, though a date may be followed by a time.
_BEFORE = r"(?<![A-Za-z0-9])(?<!\d\.)"
_AFTER = r"(?:(?=T\d\d:)|(?![A-Za-z0-9]|\.\d))"
_IDENTIFIER_PATTERNS = [
    (kind, re.compile(regex + _AFTER, re.ASCII), substitute)
    for kind, (regexes, substitute) in IDENTIFIER_TYPES.items()
    for regex in regexes
]
_COMBINED_PATTERN = re.compile(
    f"{_BEFORE}(?:{'|'.join(pattern.pattern for _, pattern, _ in _IDENTIFIER_PATTERNS)})",
    re.ASCII,
)


def pseudonymize(docs_df: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize card, account, phone and social security numbers, dates, and IPv4 and email addresses.

    Adds ``pseudonyms``, with the ``kind``, ``start`` (0-based character offset in the new text) and new ``value`` of
    each replacement, and their count ``n_pseudonyms``. Matches that fail validation are left unchanged.

    Each row's result depends only on its text, so ids and duplicate rows have no effect. Null text stays null.
    """
    cipher = FeistelCipher(key)

    def pseudonymize_batch(texts: pa.Array) -> Columns:
        raw_texts = texts.cast(pa.binary())
        may_contain_pii = pc.match_substring_regex(raw_texts, "[0-9@]").fill_null(False)
        replaced_texts, pseudonyms = [], [[]] * len(texts)
        for row_idx in np.flatnonzero(may_contain_pii):
            text, pseudonyms[row_idx] = replace_identifiers(
                raw_texts[row_idx].as_py().decode(errors="surrogateescape"), cipher
            )
            replaced_texts.append(text.encode(errors="surrogateescape"))
        new_texts = pc.replace_with_mask(
            raw_texts, may_contain_pii, pa.array(replaced_texts, pa.binary())
        )
        return {"text": new_texts.view(pa.string()), "pseudonyms": pseudonyms}

    output_schema = "text string, pseudonyms array<struct<kind: string, start: bigint, value: string>>"
    return annotate(docs_df, pseudonymize_batch, output_schema).withColumn(
        "n_pseudonyms", F.size("pseudonyms").cast("bigint")
    )


def replace_identifiers(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, str]]]:
    """Return the pseudonymized text and a ``(kind, start, value)`` tuple for each replacement."""
    parts = []
    replacements = []
    input_offset = 0
    output_offset = 0
    search_pos = 0
    while candidate := _COMBINED_PATTERN.search(text, search_pos):
        start = candidate.start()
        search_pos = start + 1
        for kind, pattern, substitute in _IDENTIFIER_PATTERNS:
            if (match := pattern.match(text, start)) and (
                pseudonym := substitute(match[0], cipher)
            ):
                parts += [text[input_offset:start], pseudonym]
                replacements.append(
                    (kind, output_offset + start - input_offset, pseudonym)
                )
                output_offset += start - input_offset + len(pseudonym)
                input_offset = search_pos = match.end()
                break
    return "".join(parts) + text[input_offset:], replacements
