"""Command-line interface. Pass ``@file`` to read arguments from a file, one per line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.changes import count_around
from landfall.plans import building, refreshing, revisions, updating
from landfall.plans.catalog import catalog_files
from landfall.plans.landing import Landing
from landfall.quality.checks import check_facts
from landfall.session import start_session
from landfall.sources.inputs import INPUT_SCHEMAS, Inputs
from landfall.sources.sas import list_sas_files
from landfall.star import Star
from landfall.star.lake import TABLES, Lake
from landfall.star.views import run_sql
from landfall.streaming.landing import start_landing_stream, watch_sas_folder
from landfall.streaming.runner import StreamRun

_OPTIONS = {
    "--files": {"nargs": "+", "required": True, "help": "SAS files, folders or globs"},
    "--folder": {
        "required": True,
        "help": "the folder that SAS files are delivered to",
    },
    "--deliveries": {
        "required": True,
        "help": "holds one folder of deliveries per input, named like the input",
    },
    "--landing": {"required": True, "help": "the landing dataset"},
    "--lake": {"required": True, "help": "the root of the published tables"},
    "--arrivals": {
        "help": "raw arrival records as Parquet, such as the landing dataset"
    },
    "--arrival-revisions": {"required": True, "help": "revisions as Parquet"},
    "--airports": {"help": "the airport file"},
    "--city-demographics": {"help": "the demographics file"},
    "--iata-cities": {"help": "the file of airport codes by city"},
    "--country-codes": {"help": "the country lookup"},
    "--tables": {
        "nargs": "+",
        "choices": TABLES,
        "default": TABLES,
        "help": "the tables to publish (default: all)",
    },
    "--unpartitioned": {
        "nargs": "+",
        "choices": ("airport", "city"),
        "default": (),
        "help": "tables kept as one file",
    },
    "--check": {
        "action": "store_true",
        "help": "afterwards log the quality checks of the facts",
    },
    "--again": {
        "action": "store_true",
        "help": "also land files that have been landed before",
    },
    "--retry-unreadable": {
        "action": "store_true",
        "help": "try files again that were unreadable before",
    },
    "--month": {
        "type": int,
        "required": True,
        "choices": range(1, 13),
        "metavar": "1..12",
    },
    "--months": {
        "type": int,
        "nargs": "+",
        "help": "the months to rewrite (default: all)",
    },
    "--checkpoint": {
        "required": True,
        "help": "the folder in which the stream saves its progress",
    },
    "--interval": {
        "help": "how often to look, such as '5 minutes' (default: take what is there and end)"
    },
    "--data": {
        "required": True,
        "help": "a folder that holds each input as <name>.parquet",
    },
    "--output": {
        "help": "where a job that writes keeps its tables (default: scratch space)"
    },
    "--save": {
        "help": "a new folder to write the result to as Parquet, instead of showing its first rows"
    },
    "dimension": {"choices": ("airport", "city")},
    "statement": {
        "help": "SQL over the views immigration, immigrant, airport and city"
    },
    "query": {"help": "a name from the list command"},
}
_LOOKUP_OPTIONS = "--airports --city-demographics --iata-cities"
_QUERY_PACKAGES = "estimates functions graphs learning operators plans quality reports sources star streaming".split()


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the lake's ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (
            import_module(f"landfall.{package}.queries") for package in _QUERY_PACKAGES
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _create_inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    return Inputs(
        spark,
        {
            name: path
            for name, path in vars(args).items()
            if name in INPUT_SCHEMAS and path
        },
    )


def _create_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.lake, dict.fromkeys(getattr(args, "unpartitioned", ())))


def _catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate SAS files without landing them."""
    return catalog_files(list_sas_files(spark, *args.files))


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new SAS files into the landing dataset."""
    landing = Landing(spark, args.landing)
    files = list_sas_files(spark, *args.files)
    if args.again:
        landing.land(files)
    else:
        landing.land_new(files, retry_unreadable=args.retry_unreadable)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch a directory and ingest SAS files as they arrive."""
    config = StreamRun(args.checkpoint, args.interval)
    start_landing_stream(
        watch_sas_folder(spark, args.folder), Landing(spark, args.landing), config
    ).awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove exact duplicates from the landing dataset and compact its files."""
    landing = Landing(spark, args.landing)
    return count_around(lambda: landing.compact(args.months), landing.monthly_counts)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and publish the star schema from the raw inputs. Lookups are read as CSV unless named *.parquet."""
    build = building.publish_and_check if args.check else building.build_lake
    build(_create_inputs(spark, args), _create_lake(spark, args), args.tables)


def _land_and_build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest SAS files and publish the fact and traveller tables."""
    files = list_sas_files(spark, *args.files)
    country_codes = _create_inputs(spark, args).read("country_codes")
    building.land_and_publish(
        files, country_codes, Landing(spark, args.landing), _create_lake(spark, args)
    )


def _refresh_month(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the lake from one landed month, first overwriting that month with --arrivals if given."""
    inputs = _create_inputs(spark, args)
    landing = Landing(spark, args.landing)
    lake = _create_lake(spark, args)
    arrivals = inputs.read("arrivals") if args.arrivals else None
    refresh = partial(
        refreshing.refresh_month,
        arrivals,
        args.month,
        inputs.read("country_codes"),
        landing,
        lake,
    )
    return count_around(refresh, lake.monthly_counts).filter(
        "rows_before <> rows_after"
    )


def _refresh_dimension(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the airport or city dimension from new lookup files and show the changes."""
    dim_df = Star(_create_inputs(spark, args)).table(args.dimension)
    return refreshing.refresh_dimension(
        args.dimension, dim_df, _create_lake(spark, args)
    ).filter("change <> 'kept'")


def _merge_revisions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge corrected and late-arriving records into the fact table and, with --country-codes, the traveller table."""
    inputs = _create_inputs(spark, args)
    country_codes = inputs.read("country_codes") if args.country_codes else None
    revisions.merge_revisions(
        inputs.read("arrival_revisions"), _create_lake(spark, args), country_codes
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest all new records, revisions and lookups. A lookup passed as an option is used until one is delivered."""
    input_dirs = {name: f"{args.deliveries}/{name}" for name in INPUT_SCHEMAS}
    updating.update_lake(
        input_dirs,
        _create_inputs(spark, args),
        Landing(spark, args.landing),
        _create_lake(spark, args),
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run data quality checks on the published fact table."""
    return check_facts(_create_lake(spark, args).read("immigration"))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the published tables."""
    return run_sql(spark, _create_lake(spark, args).read, args.statement)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a data directory."""
    query = discover_queries().get(args.query)
    if query is None:
        raise SystemExit(f"there is no query {args.query}; see the list command")
    if args.output and "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{args.query} writes no tables of its own; use --save to keep its result"
        )
    return query(spark, args.data, **({"output": args.output} if args.output else {}))


_COMMANDS = {
    "catalog": (_catalog, "--files --save"),
    "land": (_land, "--files --landing --again --retry-unreadable"),
    "watch": (_watch, "--folder --landing --checkpoint --interval"),
    "compact": (_compact, "--landing --months --save"),
    "build": (
        _build,
        f"--arrivals {_LOOKUP_OPTIONS} --country-codes --lake --tables --unpartitioned --check",
    ),
    "land-and-build": (_land_and_build, "--files --country-codes --landing --lake"),
    "refresh-month": (
        _refresh_month,
        "--month --arrivals --country-codes --landing --lake --save",
    ),
    "refresh-dimension": (
        _refresh_dimension,
        f"dimension {_LOOKUP_OPTIONS} --lake --unpartitioned --save",
    ),
    "merge-revisions": (_merge_revisions, "--arrival-revisions --country-codes --lake"),
    "update": (
        _update,
        f"--deliveries {_LOOKUP_OPTIONS} --country-codes --landing --lake --unpartitioned",
    ),
    "check": (_check, "--lake --save"),
    "sql": (_sql, "statement --lake --save"),
    "run": (_run, "query --data --output --save"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "landfall", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active SparkSession if there is one."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    result = args.action(
        SparkSession.getActiveSession() or start_session(f"landfall {args.command}"),
        args,
    )
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(truncate=60)
