"""Sample test data. All rows, including names and corrupted text, are synthetic."""

import math
import random
import uuid
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from landfall import schemas
from landfall.sources.delimited import AIRPORT_FILE, DEMOGRAPHICS_FILE
from landfall.sources.inputs import INPUT_SCHEMAS
from tests.sas_writer import build_sas_file_from_rows

NAN, INF = math.nan, math.inf


def to_sas_date(iso_date: str) -> float:
    """Convert an ISO date to a SAS date (days since 1960-01-01)."""
    return float((date.fromisoformat(iso_date) - date(1960, 1, 1)).days)


def arrival(cicid: float | None, **changes) -> dict:
    """Build a raw arrival record from valid defaults, overridden by ``changes``."""
    defaults = {
        "i94yr": 2016.0,
        "i94mon": 1.0,
        "i94cit": 101.0,
        "i94res": 101.0,
        "i94port": "AAA",
        "arrdate": to_sas_date("2016-01-10"),
        "i94mode": 1.0,
        "i94addr": "XX",
        "depdate": to_sas_date("2016-01-20"),
        "i94bir": 36.0,
        "i94visa": 2.0,
        "count": 1.0,
        "dtadfile": "20160111",
        "biryear": 1980.0,
        "dtaddto": "07102016",
        "gender": "F",
        "airline": "A1",
        "admnum": 10_000_000_001.0,
        "fltno": "00012",
        "visatype": "B2",
    }
    return dict.fromkeys(schemas.ARRIVALS.names) | defaults | {"cicid": cicid} | changes


def revision(
    revision_id: int, received_on: str, cicid: float | None, **changes
) -> dict:
    """Build an arrival revision from valid defaults, overridden by ``changes``."""
    return {
        "revision_id": revision_id,
        "received_on": date.fromisoformat(received_on),
        **arrival(cicid, **changes),
    }


def to_arrow_table(name: str, rows: list) -> pa.Table:
    """Convert rows (dicts or tuples) to an Arrow table with the named input's schema."""
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def to_dataframe(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Convert rows to a DataFrame with the named input's schema."""
    return spark.createDataFrame(to_arrow_table(name, rows))


def append_input_file(folder: Path, name: str, rows: list) -> None:
    """Atomically add a Parquet file to the named input, so streaming readers never see a partial file."""
    temp_path = folder / f"{name}.parquet" / f"_{uuid.uuid4().hex}.parquet"
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(name, rows), temp_path)
    temp_path.rename(temp_path.with_name(temp_path.name[1:]))


def write_data_folder(folder: Path, **inputs: list) -> str:
    """Write a data folder with one Parquet file per input. Omitted inputs are written as empty tables."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, inputs.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


_BAD_NUMBERS = [None, NAN, INF, -INF, 1e300]
_EDGE_DAYS = [
    to_sas_date(day) for day in ("2015-12-31", "2016-12-31", "2017-01-01", "2017-07-01")
]
_BAD_DAYS = [
    *_BAD_NUMBERS,
    -1.9,
    20545.9,
    -715000.0,
    -715510.0,
    2936549.9,
    2936550.0,
    *_EDGE_DAYS,
]
_BLANKS = [None, "", "  "]
_EDGE_CASE_VALUES = {
    "cicid": [
        *_BAD_NUMBERS,
        0.0,
        -0.5,
        7.9,
        -3.0,
        2147483647.5,
        2147483648.0,
        -2147483648.5,
        2.0**63,
        -(2.0**63),
    ],
    "i94yr": [None, NAN],
    "i94mon": [None, NAN, 12.5, 0.0, 13.0],
    "i94cit": [
        *_BAD_NUMBERS,
        0.0,
        7.0,
        101.9,
        104.0,
        105.0,
        106.0,
        999.0,
        -5.0,
        4294967397.0,
    ],
    "i94res": [*_BAD_NUMBERS, 0.0, 102.0, 105.0],
    "i94port": [
        *_BLANKS,
        " AAA ",
        "AAA\t",
        "aaa",
        "000",
        " +0",
        "007",
        "0D",
        "?/?",
        "A:B=C",
        "É%41",
        "NA",
        "EEE",
    ],
    "arrdate": _BAD_DAYS,
    "depdate": _BAD_DAYS,
    "i94mode": [None, NAN, 2.0, 3.0, 9.0, 1.5],
    "i94addr": [None, "", "NA", "xx", "YY", "ZZ", "a:b"],
    "i94visa": [None, NAN, 0.0, 1.0, 3.0, 1.5, 9.0],
    "count": [None, NAN],
    "dtadfile": [
        None,
        "",
        "20160230",
        "00000101",
        "2016011",
        "20160111\n",
        "20151231",
        "99991231",
        "2016-1-1",
    ],
    "dtaddto": [
        None,
        "D/S",
        "02292015",
        "02292016",
        "01010000",
        "06302017",
        "06292017",
        "13012016",
        "01152016",
    ],
    "biryear": [*_BAD_NUMBERS, 0.0, 1895.0, 1896.0, 2016.0, 2017.0, 2009.5],
    "gender": [None, "", "M", "f"],
    "occup": [None, "", "remark " * 300],
    "insnum": [None, "", "NA", *map(str, range(60))],
    "airline": [None, "", "NA", "B2", "a1"],
    "admnum": [*_BAD_NUMBERS, 0.0, 0.5, -4.0, 16777217.0, 16777216.0, 1e15, 2.0**63],
    "fltno": [None, "12", "NA", ""],
    "visatype": [None, "", "F1", "NA"],
}


def edge_case_arrivals(count: int, seed: int) -> list[dict]:
    """Generate arrivals with many duplicate IDs and a 25% chance of an edge-case value per eligible field."""
    rng = random.Random(seed)
    records = []
    for _ in range(count):
        arrival_date = date(2016, 1, 1) + timedelta(rng.randrange(366))
        base_record = arrival(
            float(rng.randrange(300)),
            i94mon=float(arrival_date.month),
            i94cit=rng.choice([101.0, 102.0, 103.0]),
            i94port=rng.choice(["AAA", "AAA", "BBB", "CCC", "DDD", "WWW", "NNN"]),
            arrdate=to_sas_date(str(arrival_date)),
            depdate=to_sas_date(str(arrival_date))
            + rng.choice([-2, 0, 1, 5, 40, 200, 500]),
            admnum=1e10 + rng.randrange(400),
            **dict.fromkeys(
                ["visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag"], "X"
            ),
        )
        overrides = {
            name: rng.choice(values)
            for name, values in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.25
        }
        records.append(base_record | overrides)
    return records


def _airport(ident, code, coordinates, name="Field", region="XA-XX") -> dict:
    return {
        "ident": ident,
        "iata_code": code,
        "coordinates": coordinates,
        "name": name,
        "iso_region": region,
    }


def _city(city, state_code, median_age, total_population, foreign_born) -> dict:
    metrics = {
        "median_age": median_age,
        "total_population": total_population,
        "foreign_born": foreign_born,
    }
    return {"city": city, "state": "State", "state_code": state_code, **metrics}


COUNTRY_CODES = [
    ("101", "ALDA"),
    ("101", "ALDA"),
    (" 102\t", "BORA, REP./EAST"),
    ("0103", "RETIRED: CÉDRA"),
    ("+103", "CEDRA"),
    ("104", "ALDA"),
    ("105", None),
    ("106", ""),
    ("0", "ZERO"),
    ("7.0", "NOT SEVEN"),
    ("n/a", "UNREADABLE"),
    ("4294967397", "BEYOND 32 BITS"),
    ("99999999999999999999", "BEYOND 64 BITS"),
    (None, "NO CODE"),
]
AIRPORTS = [
    _airport("A2", "AAA", "10.0, 50.0"),
    _airport("A1", "AAA", " 10.1 ,50.1, 0", name='Old "Meadow", North', region="XA-YY"),
    _airport(None, "AAA", "0, 0"),
    _airport("B", "BBB", "10.1, 50.1"),
    _airport("B", "BBB", "10.1, 50.1"),
    _airport("C", "CCC", "10.7, 50.1", region=None),
    _airport("D", "DDD", "11.3, 50.1", name=None),
    _airport("W", "WWW", "179.9, -16"),
    _airport("E", "EEE", "-180, -16"),
    _airport("N", "NNN", "0, 90"),
    _airport("O", "OOO", "-135, 89.8"),
    _airport("F", "FFF", "181, 0"),
    _airport("G", "GGG", "1e1, 5."),
    _airport("H", "HHH", "-70.5"),
    _airport("I", "III", ","),
    _airport("J", "JJJ\n", "1, 1"),
    _airport("K", "X-12", None),
    *(_airport("L", code, "1, 1") for code in (None, "", "0", "abc", " AB", "ÉAB")),
]
DEMOGRAPHICS = [
    _city("Alby", "XX", "30.5", "1000", "100"),
    _city("Alby", "XX", "30.5", "1000", "100"),
    _city("Alby", "XX", " 31 ", "12,500", None),
    _city("Alby", "YY", "44.0", "5000", "4000"),
    _city("Alby", None, "20", "10", "1"),
    _city("São Bel/Upper", "XX", "35.5", " 70000 ", "900"),
    _city("007", "XX", "n/a", "0", "5"),
    _city("Dorn", "ZZ", "28", "300", "n/a"),
    _city("Durn", "ZZ", "50", "800", "20"),
    _city("Wick", "NA", "39.9", "2500", "700"),
    _city("", "XX", "1", "1", "1"),
    _city(None, "XX", "1", "1", "1"),
]
IATA_CITIES = [
    ("AAA", "Alby Field", "Alby", "XX"),
    ("AAA", "Alby Field", "Alby", "XX"),
    ("AAA", "Other Name", "Alby", "YY"),
    ("BBB", None, "Alby", "XX"),
    ("CCC", "Bel Field", "São Bel/Upper", "XX"),
    ("EEE", "Bel Strip", " SAO BEL/UPPER", "XX"),
    ("000", "Zero Field", "007", "XX"),
    ("DDD", "Dorn Field", "Dorn", "ZZ"),
    ("NNN", "Durn Field", "Durn", "ZZ"),
    ("QQQ", "Misspelt", "Darn", "ZZ"),
    ("RRR", "Too Far", "Xyzzy", "ZZ"),
    ("WWW", "Wick Field", "Wick", "NA"),
    ("007", "No City", "", "XX"),
    ("aaa", "No State", "Alby", None),
    (None, "No Code", "Alby", "XX"),
]


def _lines(header: str, separator: str) -> list[tuple[int, str]]:
    lines = [
        header,
        'Alby,t,Field,1,NA,XA,XA-XX,,g,AAA,l,"10.0, 50.0"',
        'B,"","Old ""Meadow"", North", 1 ,NA,XA,XA-XX,West\\,"\\",NEW,"""",",",surplus',
        "",
        "   ",
        "\t",
        header,
        "short,line",
        ",,,",
        'odd"quote,"unclosed,"closed"late,' + '"' + 'long ""' * 5000 + '"',
    ]
    return list(
        enumerate(
            (
                line if line == header else line.replace(",", separator)
                for line in lines
            ),
            start=1,
        )
    )


def edge_case_inputs() -> dict[str, list]:
    """Build rows for every input, covering nulls, NaN, overflow, padding, duplicates and ties."""
    arrivals = edge_case_arrivals(900, seed=1)
    volume_spike = [
        arrival(1000.0 + index, arrdate=to_sas_date("2016-03-01"))
        for index in range(12)
    ]
    redelivered = [record | {"i94mon": 12.0} for record in arrivals[:30]]
    revisions = [
        {
            "revision_id": (index * 37) % 401,
            "received_on": date(2016, 1, 1) + timedelta(index * 20 % 440),
            **record,
        }
        for index, record in enumerate(edge_case_arrivals(400, seed=2))
    ]
    january_file = build_sas_file_from_rows(edge_case_arrivals(60, seed=3))
    corrupt_files = [("cut", january_file[:-1]), ("empty", b""), ("text", b"x" * 999)]
    return {
        "arrivals": arrivals + arrivals[:40] + redelivered + volume_spike,
        "arrival_revisions": revisions + revisions[:20],
        "sas_files": [("a/jan", january_file), ("b/jan", january_file), *corrupt_files],
        "airports": AIRPORTS,
        "city_demographics": DEMOGRAPHICS,
        "iata_cities": IATA_CITIES,
        "country_codes": COUNTRY_CODES,
        "airport_csv": _lines(AIRPORT_FILE.header, ","),
        "demographics_csv": _lines(DEMOGRAPHICS_FILE.header, ";"),
    }
