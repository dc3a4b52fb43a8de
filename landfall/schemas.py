"""Declared schemas of the inputs and of the published tables.

Every read uses one of these instead of inference. That saves a job, keeps partition values such as ``000`` as
text, and gives nulls for a column that only some files have.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES = {
    "bigint": LongType(),
    "binary": BinaryType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "float": FloatType(),
    "int": IntegerType(),
    "string": StringType(),
}


def _schema(**columns: str) -> StructType:
    return StructType(
        [StructField(name, _TYPES[kind]) for name, kind in columns.items()]
    )


def _string_schema(names: str) -> StructType:
    return _schema(**dict.fromkeys(names.split(), "string"))


ARRIVALS = _schema(
    cicid="double",
    i94yr="double",
    i94mon="double",
    i94cit="double",
    i94res="double",
    i94port="string",
    arrdate="double",
    i94mode="double",
    i94addr="string",
    depdate="double",
    i94bir="double",
    i94visa="double",
    count="double",
    dtadfile="string",
    visapost="string",
    occup="string",
    entdepa="string",
    entdepd="string",
    entdepu="string",
    matflag="string",
    biryear="double",
    dtaddto="string",
    gender="string",
    insnum="string",
    airline="string",
    admnum="double",
    fltno="string",
    visatype="string",
)
LANDED = StructType(_schema(file_name="string").fields + ARRIVALS.fields)
REVISIONS = StructType(
    _schema(revision_id="bigint", received_on="date").fields + ARRIVALS.fields
)
SAS_FILES = _schema(file_name="string", content="binary")
FILE_LEDGER = _schema(
    file_name="string", size_bytes="bigint", records="bigint", problem="string"
)
DELIVERY_LEDGER = _string_schema("kind name")
TEXT_LINES = _schema(line_no="bigint", line="string")

AIRPORTS = _string_schema(
    "ident type name elevation_ft continent iso_country iso_region municipality gps_code iata_code local_code "
    "coordinates"
)
DEMOGRAPHICS = _string_schema(
    "city state median_age male_population female_population total_population number_of_veterans foreign_born "
    "average_household_size state_code race count"
)
IATA_CITIES = _string_schema("code name city state")
COUNTRY_CODES = _string_schema("i94cit country")

# Consumers of the published tables rely on the spellings i94model, State and muncipality.
IMMIGRATION = _schema(
    cicid="int",
    country_code="int",
    iata_code="string",
    i94model="double",
    State="string",
    arrival_date="date",
    departure_date="date",
    visa="double",
    visa_type="string",
    airline="string",
    flight_number="string",
    gender="string",
    birth_year="int",
    occupation="string",
    ins_number="string",
    admission_number="float",
)
IMMIGRANT = _schema(
    cicid="int",
    country_of_origin="string",
    port_of_entry="string",
    arrival_date="date",
    visa="double",
    visa_for="string",
    visa_type="string",
    gender="string",
    birth_year="int",
    occupation="string",
)
AIRPORT = _string_schema(
    "airport_name region muncipality iata_code coordinate_x coordinate_y"
)
CITY = _string_schema(
    "city state state_abbr iata_code airport_name median_age total_population foreign_born"
)

ORIGIN_COUNTS = _schema(
    country_of_origin="string",
    visa_for="string",
    arrival_month="date",
    arrivals="bigint",
)
PORT_WINDOWS = _schema(
    port="string", window_start="date", records="bigint", students="bigint"
)
QUALITY_COUNTS = _schema(
    i94mon="double",
    records="bigint",
    null_key="bigint",
    zero_code="bigint",
    no_arrival_date="bigint",
    departs_before_arrival="bigint",
)
LATEST_REVISIONS = StructType(
    IMMIGRATION.fields
    + _schema(revision_id="bigint", received_on="date", id_block="int").fields
)
REVISION_MATCHES = _schema(
    revision_id="bigint",
    arrival_date="date",
    cicid="bigint",
    days_after="int",
    departure_changed="boolean",
    received_month="date",
)
