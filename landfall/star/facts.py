"""Transform raw arrival records into the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import sas_date, whole_number
from landfall.operators.cleaning import fill_nulls, project
from landfall.operators.distinct import deduplicate_rows
from landfall.operators.grouping import count_by

MISSING_VALUE = "NA"

# Fill values for nulls in the raw columns. Country codes have no default, because 0 is a valid code.
DEFAULTS = {
    **dict.fromkeys("i94yr i94visa count admnum".split(), 0.0),
    **dict.fromkeys(
        "i94addr dtadfile visapost occup entdepa entdepd entdepu matflag dtaddto gender insnum airline fltno "
        "visatype".split(),
        MISSING_VALUE,
    ),
}

# Labels for the codes in the visa and i94model columns.
VISA_PURPOSES = {1: "Business", 2: "Pleasure", 3: "Student"}
TRAVEL_MODES = {1: "air", 2: "sea", 3: "land"}

# SQL expressions for age on arrival and length of stay in days; each is null if its inputs are missing or invalid.
AGE_EXPR = "if(birth_year BETWEEN year(arrival_date) - 120 AND year(arrival_date), year(arrival_date) - birth_year, NULL)"
STAY_DAYS_EXPR = (
    "if(departure_date >= arrival_date, datediff(departure_date, arrival_date), NULL)"
)


def stage_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Convert SAS dates, trim port codes and fill nulls with defaults, preserving all rows and the column order."""
    cleaned_cols = {
        "arrdate": sas_date("arrdate"),
        "depdate": sas_date("depdate"),
        "i94port": F.trim("i94port"),
    }
    return fill_nulls(arrivals_df.withColumns(cleaned_cols), DEFAULTS)


def clean_records(
    arrivals_df: DataFrame, *, keep: Sequence[str] = (), exact_ids: bool = False
) -> DataFrame:
    """Map raw records to the fact columns, preceded by any in ``keep``. Keeps duplicates and supports streaming.

    The published table stores the 11-digit admission number as a 32-bit float, so nearby values collide.
    ``exact_ids`` keeps it and the record id as 64-bit integers instead.
    """
    return project(
        stage_arrivals(arrivals_df),
        *keep,
        cicid=whole_number("cicid", "bigint" if exact_ids else "int"),
        country_code=whole_number("i94cit", "int"),
        iata_code="nullif(i94port, '')",
        i94model="i94mode",
        State="i94addr",
        arrival_date="arrdate",
        departure_date="depdate",
        visa="i94visa",
        visa_type="visatype",
        airline="airline",
        flight_number="fltno",
        gender="gender",
        birth_year=whole_number("biryear", "int"),
        occupation="occup",
        ins_number="insnum",
        admission_number=whole_number("admnum") if exact_ids else "float(admnum)",
    )


def build_facts(arrivals_df: DataFrame, *, exact_ids: bool = False) -> DataFrame:
    """Build the fact table with one row per distinct cleaned record. Null and non-unique record ids are kept."""
    return deduplicate_rows(clean_records(arrivals_df, exact_ids=exact_ids))


def get_completed_stays(facts_df: DataFrame) -> DataFrame:
    """Return facts whose departure is on or after their arrival, adding ``stay_days``."""
    return facts_df.filter("departure_date >= arrival_date").withColumn(
        "stay_days", F.expr(STAY_DAYS_EXPR)
    )


def with_port_record_counts(df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Add a ``records`` column with the cleaned record count of each row's ``iata_code``, to show its impact."""
    joined_df = df.join(
        count_by(records_df, "iata_code", name="records"), "iata_code", "left"
    )
    return joined_df.selectExpr(*df.columns, "coalesce(records, 0) AS records")
