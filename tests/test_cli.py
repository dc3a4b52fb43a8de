"""End-to-end CLI tests, from SAS and CSV source files to query results."""

import re
from pathlib import Path

import pytest

from landfall.cli import main, discover_queries
from landfall.sources.inputs import LOOKUP_FILES
from tests import samples
from tests.compare import assert_same_rows
from tests.samples import arrival, revision
from tests.sas_writer import build_sas_file_from_rows

# One synthetic CSV row per lookup table.
LOOKUPS = {
    "airports": 'A,small,"Alby, North",1,NA,XA,XA-XX,Alby,,AAA,,"10.0, 50.0"',
    "city_demographics": "Alby;State;30.5;1;1;1000;1;100;2.5;XX;Group A;10",
    "iata_cities": "AAA,Alby Field,Alby,XX",
    "country_codes": '101,"ALDA, REP."',
}


def run(command: str, *args: str, **options: Path | str | int) -> None:
    main(
        [
            command,
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_ingests_files_then_builds_and_maintains_lake(spark, tmp_path, capsys):
    source_dir, landing, lake = (
        tmp_path / name for name in ("delivered", "landing", "lake")
    )
    lookup_paths = {name: tmp_path / f"{name}.csv" for name in LOOKUPS}
    for name, line in LOOKUPS.items():
        lookup_paths[name].write_text(f"{LOOKUP_FILES[name].header}\n{line}\n")
    source_dir.mkdir()
    (source_dir / "jan 100%.sas7bdat").write_bytes(
        build_sas_file_from_rows([arrival(1), arrival(None)])
    )
    (source_dir / "empty.sas7bdat").touch()

    run("catalog", files=source_dir, save=tmp_path / "catalog")
    catalog_df = spark.read.parquet(f"{tmp_path}/catalog")
    assert_same_rows(
        catalog_df.select("readable", "records"), [(True, 2), (False, None)]
    )

    run("land", files=source_dir, landing=landing)
    (source_dir / "feb.sas7bdat").write_bytes(
        build_sas_file_from_rows([arrival(2, i94mon=2)])
    )
    run("watch", folder=source_dir, landing=landing, checkpoint=tmp_path / "checkpoint")
    assert spark.read.parquet(str(landing)).count() == 3

    run("compact", landing=landing)
    run("build", "--check", arrivals=landing, lake=lake, **lookup_paths)
    samples.append_input_file(tmp_path, "arrivals", [arrival(3, i94mon=3)])
    arrivals_path = tmp_path / "arrivals.parquet"
    run(
        "refresh-month",
        month=3,
        arrivals=arrivals_path,
        country_codes=lookup_paths["country_codes"],
        landing=landing,
        lake=lake,
    )
    samples.append_input_file(
        tmp_path, "arrival_revisions", [revision(1, "2016-04-01", 2, visatype="F1")]
    )
    run(
        "merge-revisions",
        arrival_revisions=tmp_path / "arrival_revisions.parquet",
        lake=lake,
    )
    run("refresh-dimension", "airport", airports=lookup_paths["airports"], lake=lake)

    query = """
        SELECT cicid, f.visa_type, country_of_origin, a.airport_name, city
        FROM immigration f JOIN immigrant USING (cicid) JOIN airport a USING (iata_code) JOIN city USING (iata_code)
    """
    run("sql", query, lake=lake, save=tmp_path / "answer")
    expected = [
        (cicid, visa_type, "ALDA, REP.", "Alby, North", "Alby")
        for cicid, visa_type in [(1, "B2"), (2, "F1"), (3, "B2")]
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/answer"), expected)
    run("check", lake=lake)
    assert "|key_not_null|1|false|" in capsys.readouterr().out.replace(" ", "")


def test_duplicate_ingestion_does_not_duplicate_lake_rows(spark, tmp_path):
    sas_path = tmp_path / "jan.sas7bdat"
    landing = tmp_path / "landing"
    countries_path = tmp_path / "countries.csv"
    sas_path.write_bytes(build_sas_file_from_rows([arrival(1), arrival(2)]))
    countries_path.write_text("I94CIT,Country\n101,ALDA\n")
    for _ in range(2):
        run("land", "--again", files=sas_path, landing=landing)
    run(
        "land-and-build",
        files=sas_path,
        landing=landing,
        country_codes=countries_path,
        lake=tmp_path / "lake",
    )
    assert spark.read.parquet(str(landing)).count() == 4
    assert spark.read.parquet(f"{tmp_path}/lake/immigrant").count() == 2


def test_scheduled_update_discovers_sas_files_and_lookup_releases(spark, tmp_path):
    source_files = {
        "sas_files/jan.sas7bdat": build_sas_file_from_rows([arrival(1), arrival(2)]),
        "country_codes/2016-01.csv": b"I94CIT,Country\n101,OLD\n",
        "country_codes/2016-02.csv": b"I94CIT,Country\n101,NEW\n",
    }
    for name, content in source_files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    run(
        "update",
        deliveries=tmp_path,
        landing=tmp_path / "landing",
        lake=tmp_path / "lake",
    )
    immigrants_df = spark.read.parquet(f"{tmp_path}/lake/immigrant").select(
        "cicid", "country_of_origin"
    )
    assert_same_rows(immigrants_df, [(1, "NEW"), (2, "NEW")])


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
