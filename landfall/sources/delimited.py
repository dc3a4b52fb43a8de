"""Read and write delimited files with a header, or parse a DataFrame of raw lines. All fields remain strings."""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from landfall import schemas

log = logging.getLogger(__name__)


class HeaderMismatchError(ValueError):
    """Raised when a file's header does not match the expected columns."""


@dataclass(frozen=True)
class DelimitedFormat:
    """The format of a delimited file: its target schema, header line and separator."""

    schema: StructType
    header: str
    separator: str = ","

    @property
    def headings(self) -> list[str]:
        """The column names as they appear in the file header."""
        return self.header.split(self.separator)


# Expected source formats of the four lookup files.
AIRPORT_FILE = DelimitedFormat(schemas.AIRPORTS, ",".join(schemas.AIRPORTS.names))
DEMOGRAPHICS_FILE = DelimitedFormat(
    schemas.DEMOGRAPHICS,
    "City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;Foreign-born;"
    "Average Household Size;State Code;Race;Count",
    separator=";",
)
IATA_CITIES_FILE = DelimitedFormat(schemas.IATA_CITIES, "Code,Name,City,State")
COUNTRY_CODES_FILE = DelimitedFormat(schemas.COUNTRY_CODES, "I94CIT,Country")


def read_delimited(
    spark: SparkSession, path: str, fmt: DelimitedFormat, *, multiline: bool = False
) -> DataFrame:
    """Read CSV files into the format's schema. The read fails if a file's header does not match.

    Repeated header rows, such as those in concatenated files, are skipped. ``multiline`` allows line breaks in quoted
    fields but makes the files non-splittable.
    """
    header_schema = StructType(
        [StructField(name, StringType()) for name in fmt.headings]
    )
    df = spark.read.csv(
        path,
        header_schema,
        sep=fmt.separator,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=multiline,
    )
    return df.toDF(*fmt.schema.names).filter(
        F.array(*fmt.schema.names) != F.lit(fmt.headings)
    )


def write_delimited(df: DataFrame, path: str, fmt: DelimitedFormat) -> None:
    """Write ``df`` to a new directory of CSV files readable by :func:`read_delimited`, preserving whitespace."""
    df.select(fmt.schema.names).toDF(*fmt.headings).write.csv(
        path,
        sep=fmt.separator,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def parse_lines(
    lines: DataFrame, fmt: DelimitedFormat, *, strict: bool = False
) -> DataFrame:
    """Parse a DataFrame of ``line_no`` and ``line`` into the format's columns, skipping blank and header lines.

    Empty and missing fields become null and extra fields are dropped. ``field_count`` holds the line's actual number
    of fields, which Spark's CSV parser does not expose. A header mismatch is logged, or raised as
    :class:`HeaderMismatchError` if ``strict`` is set.
    """
    if mismatch := find_header_mismatch(lines, fmt):
        if strict:
            raise HeaderMismatchError(mismatch)
        log.warning(mismatch)

    separator = re.escape(fmt.separator)
    # Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
    field_pattern = f'("[^"]*+(?:""[^"]*+)*+"|[^{separator}]*+){separator}'
    raw_fields = F.regexp_extract_all(
        F.concat("line", F.lit(fmt.separator)), F.lit(field_pattern), 1
    )
    unquote_expr = (
        """if(p LIKE '"%"', replace(substr(p, 2, length(p) - 2), '""', '"'), p)"""
    )
    return (
        lines.filter((F.trim("line") != "") & ~_is_header(fmt))
        .select("line_no", raw_fields.alias("pieces"))
        .selectExpr(
            "line_no", f"transform(pieces, p -> nullif({unquote_expr}, '')) AS fields"
        )
        .selectExpr(
            "line_no",
            *(
                f"get(fields, {index}) AS `{name}`"
                for index, name in enumerate(fmt.schema.names)
            ),
            "size(fields) AS field_count",
        )
    )


def find_header_mismatch(lines: DataFrame, fmt: DelimitedFormat) -> str | None:
    """Return an error message if the first non-blank line or a repeated header does not match the format, else None."""
    numbered_line = F.struct("line_no", "line")
    is_mismatch = F.lower(F.translate("line", '"', "")) != fmt.header.lower()
    first_line, first_mismatch = (
        lines.filter(F.trim("line") != "").agg(
            F.min(numbered_line),
            F.min(F.when(_is_header(fmt) & is_mismatch, numbered_line)),
        )
    ).first()
    for row in (first_line, first_mismatch):
        if row and row.line.replace('"', "").lower() != fmt.header.lower():
            return f"line {row.line_no} should be the header {fmt.header!r} but is {row.line!r}"
    return None


def _is_header(fmt: DelimitedFormat) -> Column:
    return F.col("line").startswith(fmt.headings[0] + fmt.separator)
