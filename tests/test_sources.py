"""Tests for delimited files, Parquet tables, scratch storage and session configuration."""

from pathlib import Path
from unittest import mock

import pytest

from landfall.session import overriding
from landfall.sources import delimited
from landfall.sources.filesystem import Location
from landfall.sources.inputs import Inputs
from landfall.sources.parquet import ParquetTable, build_pruning_filter
from landfall.sources.scratch import Workspace, materialize, get_checkpoint_folder
from tests import samples
from tests.compare import assert_same_rows
from tests.faults import stopped_at
from tests.samples import arrival, to_dataframe

EDGE_CASE_KEYS = [
    "000",
    "007",
    "A/B",
    "X: Y, Z",
    "tab\t",
    " padded ",
    "Été",
    "%41",
    "a",
    "A",
    "it's",
    "{x}",
    None,
]


def test_csv_read_preserves_quotes_backslashes_padding_and_literal_na(spark, tmp_path):
    lines = [
        "I94CIT,Country",
        '0103,"A ""B"", C"',
        " 7 ,West\\",
        "",
        "I94CIT,Country",
        'NA,""',
        "8",
        "9,x,surplus",
    ]
    (tmp_path / "codes.csv").write_text("\r\n".join(lines))
    result_df = delimited.read_delimited(
        spark, str(tmp_path / "codes.csv"), delimited.COUNTRY_CODES_FILE
    )
    assert_same_rows(
        result_df,
        [
            ("0103", 'A "B", C'),
            (" 7 ", "West\\"),
            ("NA", None),
            ("8", None),
            ("9", "x"),
        ],
    )


def test_row_partially_matching_header_is_read_as_data(spark, tmp_path):
    lines = [
        "Code,Name,City,State",
        "Code,Real Field,Town,XX",
        "Code,Name,City,State",
        "Code,,,",
    ]
    (tmp_path / "codes.csv").write_text("\n".join(lines))
    result_df = delimited.read_delimited(
        spark, str(tmp_path / "codes.csv"), delimited.IATA_CITIES_FILE
    )
    assert_same_rows(
        result_df, [("Code", "Real Field", "Town", "XX"), ("Code", None, None, None)]
    )


def test_semicolon_delimited_files_round_trip(spark, tmp_path):
    cities_df = to_dataframe(spark, "city_demographics", samples.DEMOGRAPHICS).filter(
        "city IS DISTINCT FROM ''"
    )
    delimited.write_delimited(
        cities_df, str(tmp_path / "cities"), delimited.DEMOGRAPHICS_FILE
    )
    assert_same_rows(
        delimited.read_delimited(
            spark, str(tmp_path / "cities"), delimited.DEMOGRAPHICS_FILE
        ),
        cities_df,
    )


def test_csv_read_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("Country,I94CIT\nALDA,101\n")
    with pytest.raises(Exception, match="header does not conform"):
        delimited.read_delimited(
            spark, str(tmp_path / "codes.csv"), delimited.COUNTRY_CODES_FILE
        ).collect()


def test_parse_lines_splits_and_counts_fields(spark):
    lines = ["I94CIT,Country", '"",",""\\"', "  ", "1", 'a"b,"c,d,', "I94CIT,Country"]
    result_df = delimited.parse_lines(
        to_dataframe(spark, "airport_csv", list(enumerate(lines))),
        delimited.COUNTRY_CODES_FILE,
    )
    assert_same_rows(
        result_df, [(1, None, ',"\\', 2), (3, "1", None, 1), (4, 'a"b', '"c', 4)]
    )


@pytest.mark.parametrize(
    "lines",
    [["1,ALDA"], ["I94CIT,Country", "1,ALDA", "I94CIT,Name"]],
    ids=["missing", "changed"],
)
def test_header_mismatch_logs_by_default_and_raises_in_strict_mode(
    spark, caplog, lines
):
    lines_df = to_dataframe(spark, "airport_csv", list(enumerate(lines, start=1)))
    assert delimited.parse_lines(lines_df, delimited.COUNTRY_CODES_FILE).count() == 1
    assert f"line {len(lines)} should be the header" in caplog.text
    with pytest.raises(delimited.HeaderMismatchError):
        delimited.parse_lines(lines_df, delimited.COUNTRY_CODES_FILE, strict=True)


@pytest.fixture
def keyed(spark):
    return spark.createDataFrame(
        list(zip(EDGE_CASE_KEYS, range(99))), "key string, n int"
    )


@pytest.fixture
def table(spark, keyed, tmp_path) -> ParquetTable:
    table = ParquetTable(spark, str(tmp_path), keyed.schema, "key", sort_by="n")
    table.replace(keyed)
    return table


def test_round_trip_preserves_partition_values_and_column_order(table, keyed):
    assert table.read().dtypes == keyed.dtypes
    assert_same_rows(table.read(), keyed)


def test_replace_drops_stale_partitions_even_in_dynamic_overwrite_mode(
    spark, table, keyed, tmp_path
):
    with overriding(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.replace(keyed.filter("n < 2"))
    assert sorted(path.name for path in tmp_path.glob("key=*")) == [
        "key=000",
        "key=007",
    ]
    assert_same_rows(table.read(), [("000", 0), ("007", 1)])


def test_clearing_partitions_handles_edge_case_keys_and_is_idempotent(table, keyed):
    table.replace_partitions(keyed.limit(0), vacated=EDGE_CASE_KEYS[1:])
    table.replace_partitions(keyed.limit(0), vacated=EDGE_CASE_KEYS[1:2])
    assert_same_rows(table.read(), [("000", 0)])


def test_failed_replace_preserves_existing_rows(table, keyed):
    with pytest.raises(Exception, match="failed on purpose"):
        table.replace(
            keyed.selectExpr(
                "key", "if(n = 5, raise_error('failed on purpose'), n) AS n"
            ),
            shuffle=False,
        )
    assert_same_rows(table.read(), keyed)


@pytest.mark.parametrize(
    ("replace", "call"),
    [("replace", 2), ("replace_partitions", 2), ("replace_partitions", 7)],
)
def test_read_returns_all_new_rows_after_crash_between_renames(
    spark, table, keyed, replace, call
):
    updated_df = keyed.selectExpr("key", "-n AS n")
    with stopped_at(Location, "move_to", call):
        getattr(table, replace)(updated_df)
    assert_same_rows(table.read(), updated_df)
    table.replace_partitions(table.read().filter("n = 0"))
    assert_same_rows(
        spark.read.schema(keyed.schema).parquet(table.path).select("key", "n"),
        updated_df,
    )


def test_all_write_modes_preserve_partition_values_too_long_for_folder_names(
    spark, table, keyed
):
    edge_case_rows = [
        ("P" * 300, 20),
        ("/" * 100, 21),
        ("__LONG_VALUE__", 22),
        ("__HIVE_DEFAULT_PARTITION__", 23),
    ]
    table.replace_distinct(
        keyed.union(spark.createDataFrame(edge_case_rows[:2] * 2, keyed.schema))
    )
    table.append_missing(spark.createDataFrame(edge_case_rows, keyed.schema))
    assert_same_rows(table.read(), [*keyed.collect(), *edge_case_rows])
    table.replace_keys(
        spark.range(21, 22).toDF("n"), spark.createDataFrame([("a", 21)], keyed.schema)
    )
    assert_same_rows(
        table.read().filter("n >= 20"),
        [edge_case_rows[0], ("a", 21), *edge_case_rows[2:]],
    )
    assert table.read_partition("P" * 300).collect() == [edge_case_rows[0]]


def test_replace_keys_writes_rows_once(table, keyed):
    with mock.patch.object(
        type(keyed.write),
        "parquet",
        autospec=True,
        side_effect=type(keyed.write).parquet,
    ) as write_spy:
        table.replace_keys(keyed.select("n").filter("n < 3"), keyed.filter("n = 0"))
    assert write_spy.call_count == 1
    assert_same_rows(table.read(), keyed.filter("n NOT IN (1, 2)"))


def test_merge_appends_new_keys_and_rewrites_only_partitions_with_updates(
    spark, tmp_path
):
    def upsert_and_list_files(*rows: tuple) -> set[Path]:
        changes_df = spark.createDataFrame(rows, "part int, id int, value int")
        table = ParquetTable(spark, str(tmp_path), changes_df.schema, "part").create()
        table.merge(
            changes_df,
            ["id"],
            lambda combined_df: combined_df.groupBy("part", "id")
            .max("value")
            .toDF(*changes_df.columns),
        )
        return set(tmp_path.glob("part=*/part-*"))

    files_before = upsert_and_list_files((1, 1, 5), (2, 2, 5), (2, 3, 5))
    files_after = upsert_and_list_files(
        (1, 1, 4), (1, 4, 4), (2, 2, 6), (2, 5, 6), (None, 6, 6)
    )
    assert {file.parent.name for file in files_before - files_after} == {"part=2"}
    stored_df = spark.read.parquet(str(tmp_path)).select("id", "value")
    assert_same_rows(stored_df, [(1, 5), (2, 6), (3, 5), (4, 4), (5, 6), (6, 6)])


def test_append_missing_skips_existing_and_duplicate_rows(table, keyed):
    extended_df = keyed.union(keyed.selectExpr("key", "NULL"))
    for _ in range(2):
        table.append_missing(extended_df.union(extended_df))
    assert_same_rows(table.read(), extended_df)


def test_pruning_filter_is_exact_for_large_value_sets(spark):
    assert (
        spark.range(9000).filter(build_pruning_filter(spark.range(6000), "id")).count()
        == 6000
    )


def test_file_globs_preserve_month_partition_column(spark, tmp_path):
    arrivals_df = to_dataframe(
        spark,
        "arrivals",
        [arrival(1), arrival(2, i94mon=12.0), arrival(3, i94mon=None)],
    )
    arrivals_df.write.parquet(f"{tmp_path}/landing", partitionBy="i94mon")
    single_file = next(tmp_path.glob("landing/i94mon=1.0/part-*")).relative_to(tmp_path)
    for pattern, expected_ids in {
        "landing/*/*.parquet": [1, 2, 3],
        "l*/i94mon=12*/*.parquet": [2],
        single_file: [1],
    }.items():
        result_df = Inputs(spark, {"arrivals": f"{tmp_path}/{pattern}"}).read(
            "arrivals"
        )
        assert_same_rows(
            result_df, arrivals_df.filter(arrivals_df.cicid.isin(expected_ids))
        )


def test_workspace_deletes_tables_on_replace_and_exit(spark):
    with Workspace("test") as workspace:
        saved_df = workspace.save(spark.range(3))
        old_file = Location(spark, saved_df.inputFiles()[0])
        new_file = Location(
            spark,
            workspace.replace(saved_df, saved_df.filter("id > 0")).inputFiles()[0],
        )
        assert new_file.exists() and not old_file.exists()
    assert not new_file.exists()


def test_materialize_writes_to_checkpoint_folder(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        get_checkpoint_folder(spark).removeprefix("file:") in file for file in files
    )


def test_checkpoint_folder_must_be_configured_on_cluster():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)


def test_session_config_is_restored(spark, table, keyed):
    original_conf = spark.conf.getAll
    table.replace(keyed)
    with pytest.raises(ZeroDivisionError), overriding(
        spark, {"spark.sql.shuffle.partitions": "3"}
    ):
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
