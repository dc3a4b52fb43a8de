"""Impute missing destination states from the destinations of similar arrivals."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.learning.features import TEST_START_DATE
from landfall.operators.grouping import count_by
from landfall.star.facts import MISSING_VALUE

# The top state for a port and country must lead the runner-up by this many standard deviations of sampling noise.
_MIN_LEAD = 2


def train(facts: DataFrame) -> DataFrame:
    """Build a rule table of the most frequent ``state`` overall, per port, and per port and country.

    Keys that a rule does not use are null. A port and country rule is kept only if its lead is significant, so that a
    small sample cannot override the port-level rule.
    """
    counts = count_by(
        facts.filter(f"State <> '{MISSING_VALUE}'"),
        "iata_code",
        "country_code",
        "State",
    )
    keys = ("iata_code", "country_code")
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("arrivals"), "State")
    return (
        counts.groupingSets(
            [["State"], ["State", "iata_code"], ["State", *keys]], "State", *keys
        )
        .agg(
            F.expr("sum(arrivals) AS arrivals"),
            F.expr("grouping(iata_code) + grouping(country_code) AS unused"),
        )
        .filter("unused = int(iata_code IS NULL) + int(country_code IS NULL)")
        .withColumns(
            {
                "place": F.row_number().over(rank_window),
                "second": F.lead("arrivals", 1, 0).over(rank_window),
            }
        )
        .filter(
            f"place = 1 AND (country_code IS NULL OR arrivals - second > {_MIN_LEAD} * sqrt(arrivals + second))"
        )
        .selectExpr("iata_code", "country_code", "State AS state")
    )


def score(facts: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_state`` using the most specific matching rule. Return no rows if the model is empty."""
    default_rule = model.filter("iata_code IS NULL").first()
    port_rules = model.filter("country_code IS NULL").selectExpr(
        "iata_code", "state AS port_state"
    )
    origin_rules = model.selectExpr(
        "iata_code", "country_code", "state AS origin_state"
    )
    prediction = F.coalesce(
        "origin_state",
        "port_state",
        F.lit(default_rule.state if default_rule else None),
    )
    return (
        facts.join(origin_rules, ["iata_code", "country_code"], "left")
        .join(port_rules, "iata_code", "left")
        .select(*facts.columns, prediction.alias("predicted_state"))
        .filter(F.lit(default_rule is not None))
    )


def impute(
    facts: DataFrame, model_path: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Train on arrivals before ``test_from`` with a known state, save the model as Parquet, and score all other facts.

    The scored rows include later facts with a known state, which serve as the test set.
    """
    train_condition = (
        f"arrival_date < DATE '{test_from}' AND State <> '{MISSING_VALUE}'"
    )
    model = train(facts.filter(train_condition))
    model.write.parquet(model_path)
    saved_model = facts.sparkSession.read.schema(model.schema).parquet(model_path)
    scored = score(facts.filter(f"({train_condition}) IS NOT TRUE"), saved_model)
    return scored.select(
        "cicid", "iata_code", "arrival_date", "State", "predicted_state"
    )
