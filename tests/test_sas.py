"""Tests for reading and validating SAS files. The corrupt files used here are synthetic."""

import itertools
import struct

import pytest
from pyspark.sql.types import DoubleType, StringType, StructType

from landfall import schemas
from landfall.plans.catalog import catalog_files
from landfall.plans.queries import sas_file_catalog
from tests import brute_force
from tests.compare import assert_same_rows
from tests.samples import to_dataframe
from tests.sas_writer import HEADER_BYTES, PAGE_BYTES, build_sas_file

ID_AND_PORT_SCHEMA = (
    StructType().add("cicid", DoubleType()).add("i94port", StringType())
)


def sequential_sas_file(count: int, **options) -> bytes:
    ports = [f"P{n}" for n in range(count - 1)] + ["P" * 80]
    return build_sas_file({"cicid": list(range(count)), "i94port": ports}, **options)


def test_catalog_marks_corrupt_files_unreadable(spark):
    valid_file = sequential_sas_file(300)
    zero_page_size_file = bytearray(valid_file)
    struct.pack_into("<I", zero_page_size_file, 200, 0)
    corrupt_files = {
        "empty": b"",
        "empty too": b"",
        "text": b"cicid,i94port\n" * 100,
        "header only": valid_file[:HEADER_BYTES],
        "cut in the header": valid_file[:300],
        "cut at a page": valid_file[:-PAGE_BYTES],
        "cut in a page": valid_file[:-1],
        "no page size": bytes(zero_page_size_file),
        "no columns": valid_file[:HEADER_BYTES] + bytes(len(valid_file) - HEADER_BYTES),
        "page overwritten": valid_file[:-PAGE_BYTES] + b"\x77" * PAGE_BYTES,
    }
    files_df = to_dataframe(
        spark,
        "sas_files",
        [*corrupt_files.items(), ("sound", valid_file), ("sound too", valid_file)],
    )
    catalog = {
        row.file_name: row
        for row in catalog_files(files_df, piece_bytes=PAGE_BYTES).collect()
    }

    assert {name: tuple(catalog[name][1:7]) for name in corrupt_files} == {
        name: (len(content), False, None, None, None, None)
        for name, content in corrupt_files.items()
    }
    assert catalog["sound"][2:5] == (True, 300, 2)
    duplicates = {name: row.copy_of for name, row in catalog.items() if row.copy_of}
    assert duplicates == {"empty too": "empty", "sound too": "sound"}


def test_catalog_reports_source_file_metadata(spark, medium_data):
    contents = brute_force.read_sas_files(medium_data)
    expected_columns = set(schemas.ARRIVALS.names)
    expected = []
    for name, content in contents.items():
        table, metadata = brute_force.read_sas_table(content), (
            False,
            None,
            None,
            None,
            None,
        )
        if table is not None:
            schema_drift = (
                ",".join(sorted(names))
                for names in (
                    expected_columns - set(table),
                    set(table) - expected_columns,
                )
            )
            metadata = (True, *table.shape, *schema_drift)
        canonical_name = min(other for other in contents if contents[other] == content)
        expected.append(
            (
                name,
                len(content),
                *metadata,
                None if canonical_name == name else canonical_name,
            )
        )
    assert_same_rows(sas_file_catalog(spark, medium_data), expected)
