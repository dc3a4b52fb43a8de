"""String functions for trimming, splitting and mapping codes to labels."""

import re
from collections.abc import Collection, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed_or_null(text: str) -> Column:
    """Trim leading and trailing spaces; null if the result is empty. Tabs and case are preserved."""
    return F.expr(f"nullif(trim({text}), '')")


def ascii_lower(text: str) -> Column:
    """Lowercase ASCII letters only. Accented letters are unchanged, so the result is locale-independent."""
    return F.translate(F.expr(text), ascii_uppercase, ascii_lowercase)


def split_piece(text: str, index: int, separator: str = ",") -> Column:
    """Split on ``separator`` and return the untrimmed part at the zero-based ``index``; null if out of range."""
    return F.get(F.split(F.expr(text), re.escape(separator)), index)


def decode(
    code: str, labels: Mapping[float | str, float | str], default: str | None = None
) -> Column:
    """Map a code to its label, using ``default`` for null and unmapped codes."""
    code_col, result = F.expr(code), F.lit(default)
    for key, label in reversed(labels.items()):
        result = F.when(code_col == key, label).otherwise(result)
    return result


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in order; an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def is_in_values(
    expr: str, values: Collection[str | None], data_type: str = "string"
) -> Column:
    """Check whether ``expr`` equals any of ``values`` cast to ``data_type``. Null matches a ``None`` entry.

    Unlike ``Column.isin``, this makes a single JVM call regardless of list size. Hex literals avoid escaping.
    """
    literals = ", ".join(
        f"CAST(string(X'{text.encode().hex()}') AS {data_type})"
        for text in values
        if text is not None
    )
    predicate = f"{expr} IN ({literals})" if literals else "false"
    return F.expr(f"{predicate} OR {expr} IS NULL" if None in values else predicate)
