"""Command-line interface with one subcommand per job."""

import argparse
import csv
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from searchlens import queries
from searchlens.operators.scope import ALL_TIME, LOOKBACKS
from searchlens.operators.taxonomy import Selection
from searchlens.plans import bundles, collector, layers, seed_lists, snapshots
from searchlens.plans.layers import Layers
from searchlens.reporting import REPORTS_DIR_CONF, log
from searchlens.schemas import BRONZE_SCHEMA, PRIMARY_GEO
from searchlens.session import get_session
from searchlens.sources import exports, files
from searchlens.sources.landing import read_landed, stream_landed
from searchlens.sources.snapshots import read_snapshot_files, stream_snapshot_files
from searchlens.sources.tables import Table
from searchlens.sources.trees import read_tree_files
from searchlens.streaming import interest, trending

Job = Callable[[SparkSession, Namespace], object]

_OPTIONS = {
    "--landing": {"required": True, "help": "folder with the landed tables"},
    "--files": {
        "required": True,
        "help": "folder of loose files, as collectors save them",
    },
    "--warehouse": {"help": "folder for the stored tables"},
    "--database": {
        "help": "database for the stored tables; with --warehouse they are registered in it"
    },
    "--checkpoint": {
        "required": True,
        "help": "folder in which this job remembers the files it has handled",
    },
    "--files-per-batch": {
        "type": int,
        "help": "handle a backlog in steps of this many files (default: all at once)",
    },
    "--target": {
        "required": True,
        "help": "folder in which a new export folder is made",
    },
    "--compression": {
        "choices": ["gzip"],
        "help": "compress the exported files (default: plain text)",
    },
    "--reports": {
        "help": "folder for all reports (default: beside the stored tables, exports or output)"
    },
    "--carry": {
        "nargs": "+",
        "default": (),
        "help": "batch columns to keep in bronze, such as timeframe",
    },
    "--regions": {"nargs": "+", "help": "regions to export (default: all)"},
    "--countries": {"nargs": "+", "help": "country names (default: all known ones)"},
    "--sources": {
        "nargs": "+",
        "choices": seed_lists.SOURCES,
        "default": seed_lists.SOURCES,
    },
    "--formats": {
        "nargs": "+",
        "choices": seed_lists.FORMATS,
        "default": seed_lists.FORMATS,
    },
    "--depth": {"type": int, "help": "deepest category level to keep; the top is 0"},
    "--retail": {
        "action": "store_true",
        "help": "keep only the categories that matter to retail",
    },
    "--keyword": {
        "help": "keep only the categories whose path matches this regular expression"
    },
    "--label": {"default": "", "help": "word to put in the export's name"},
    "--newest": {"action": "store_true", "help": "use only the folder's newest file"},
    "--output": {
        "help": "new folder for the whole result as Parquet (default: print it as CSV)"
    },
    "--geo": {
        "default": PRIMARY_GEO,
        "help": "the home country (default: %(default)s)",
    },
    "--timeframe": {
        "choices": [*LOOKBACKS, ALL_TIME],
        "default": ALL_TIME,
        "help": "how far back the series go",
    },
    "--without": {
        "nargs": "+",
        "default": (),
        "choices": ["breakdowns", "related", "worldwide", "comparison"],
    },
    "--set": {
        "nargs": "+",
        "default": (),
        "metavar": "NAME=VALUE",
        "help": "parameters, such as as_of=2026-06-30",
    },
    "path": {"help": "a JSON snapshot, or a folder of them"},
    "name": {
        "choices": sorted(queries.get_query_registry()),
        "metavar": "name",
        "help": "one of the analyses listed below",
    },
}
_LANDING_OR_FILES = "--landing|--files"
_TABLE_OPTIONS = ("--warehouse", "--database")
_STREAM_OPTIONS = ("--checkpoint", "--files-per-batch")
_JOBS: dict[Job, Sequence[str]] = {}


def _register_job(*options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[job] = options
        return job

    return register


def _get_layers(args: Namespace) -> Layers:
    return Layers.at(args.warehouse, args.database)


def _get_table(args: Namespace, name: str) -> Table:
    return Table.at(name, args.warehouse, args.database)


def _read_snapshots(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.files:
        return read_snapshot_files(spark, args.files)
    return read_landed(spark, args.landing, "trending_snapshots")


def _stream_snapshots(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.files:
        return stream_snapshot_files(spark, args.files, args.files_per_batch)
    return stream_landed(
        spark, args.landing, "trending_snapshots", args.files_per_batch
    )


def _read_category_trees(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.files:
        return read_tree_files(spark, args.files, locale="")
    return read_landed(spark, args.landing, "category_trees")


def _build_selection(args: Namespace) -> Selection:
    return Selection(args.depth, args.retail, args.keyword)


def _write_output(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(df.toLocalIterator())


def _export_datasets(
    spark: SparkSession, args: Namespace, name: str, datasets: Mapping[str, DataFrame]
) -> None:
    folder = exports.build_export_path(spark, args.target, name)
    for dataset_name, df in datasets.items():
        df.write.parquet(files.join(folder, dataset_name))
    log.info("Wrote %s.", folder)


def _parse_parameter(function: Callable, assignment: str) -> tuple[str, object]:
    """Parse ``name=value`` based on the type of the parameter's default: ISO date or datetime, string, or else JSON."""
    name, _, raw_value = assignment.partition("=")
    defaults = {
        key: param.default
        for key, param in list(inspect.signature(function).parameters.items())[2:]
    }
    if name not in defaults:
        raise SystemExit(
            f"{function.__name__} has no parameter {name!r}; it has {list(defaults)}."
        )
    if isinstance(defaults[name], date):
        return name, defaults[name].fromisoformat(raw_value)
    return name, raw_value if isinstance(defaults[name], str) else json.loads(raw_value)


@_register_job("--landing", *_TABLE_OPTIONS)
def load_history(spark: SparkSession, args: Namespace) -> None:
    """Backfill bronze with the landed historical observations to bootstrap a new warehouse."""
    _get_layers(args).bronze.append(read_landed(spark, args.landing, "interest_bronze"))


@_register_job("--landing", *_TABLE_OPTIONS, "--carry")
def load_bronze(spark: SparkSession, args: Namespace) -> None:
    """Append the landed responses to bronze."""
    layers.load_bronze(
        read_landed(spark, args.landing, "interest_batches"),
        _get_layers(args).bronze,
        args.carry,
    )


@_register_job(*_TABLE_OPTIONS)
def refresh_silver(spark: SparkSession, args: Namespace) -> None:
    """Audit and clean new bronze files, and merge them into silver."""
    layers.refresh_silver(spark, _get_layers(args).bronze, _get_layers(args).silver)


@_register_job(*_TABLE_OPTIONS)
def rebuild_gold(spark: SparkSession, args: Namespace) -> None:
    """Overwrite gold with monthly growth computed from silver."""
    layers.rebuild_gold(spark, _get_layers(args).silver, _get_layers(args).gold)


@_register_job("--landing", *_TABLE_OPTIONS)
def weekly(spark: SparkSession, args: Namespace) -> None:
    """Process the landed responses through bronze, silver and gold, and write all reports."""
    layers.run_weekly(
        read_landed(spark, args.landing, "interest_batches"), _get_layers(args)
    )


@_register_job("--landing", *_TABLE_OPTIONS, "--carry")
def full_refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all three layers from the landed responses, dropping zeros."""
    layers.refresh_all(
        read_landed(spark, args.landing, "interest_batches"),
        _get_layers(args),
        carry=args.carry,
    )


@_register_job("--landing", *_TABLE_OPTIONS, *_STREAM_OPTIONS)
def follow_batches(spark: SparkSession, args: Namespace) -> None:
    """Append responses landed since the last run to bronze, deduplicated by request."""
    batches = stream_landed(
        spark, args.landing, "interest_batches", args.files_per_batch
    )
    interest.follow_batches(batches, _get_layers(args).bronze, args.checkpoint)


@_register_job(*_TABLE_OPTIONS, *_STREAM_OPTIONS)
def follow_bronze(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update silver and gold from rows appended to bronze since the last run."""
    tables = _get_layers(args)
    bronze = tables.bronze.stream(spark, BRONZE_SCHEMA, args.files_per_batch)
    interest.follow_bronze(bronze, tables.silver, tables.gold, args.checkpoint)


@_register_job(_LANDING_OR_FILES, *_TABLE_OPTIONS, *_STREAM_OPTIONS)
def follow_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Append new snapshots to the flat_trends and malformed_snapshots tables."""
    tables = _get_table(args, "flat_trends"), _get_table(args, "malformed_snapshots")
    trending.follow_snapshots(_stream_snapshots(spark, args), *tables, args.checkpoint)


@_register_job(_LANDING_OR_FILES, *_TABLE_OPTIONS, *_STREAM_OPTIONS)
def follow_hourly_volume(spark: SparkSession, args: Namespace) -> None:
    """Update the hourly_volume table from new snapshots."""
    trending.follow_hourly_volume(
        _stream_snapshots(spark, args),
        _get_table(args, "hourly_volume"),
        args.checkpoint,
    )


@_register_job("--landing", *_TABLE_OPTIONS, *_STREAM_OPTIONS)
def follow_alerts(spark: SparkSession, args: Namespace) -> None:
    """Write alerts for surging keywords to the keyword_alerts table."""
    groups = read_landed(spark, args.landing, "keyword_groups")
    alerts = _get_table(args, "keyword_alerts")
    trending.follow_keyword_alerts(
        _stream_snapshots(spark, args), groups, alerts, args.checkpoint
    )


@_register_job(_LANDING_OR_FILES, *_TABLE_OPTIONS, *_STREAM_OPTIONS)
def follow_episodes(spark: SparkSession, args: Namespace) -> None:
    """Update the trend_sightings and trend_episodes tables from new snapshots."""
    tables = _get_table(args, "trend_sightings"), _get_table(args, "trend_episodes")
    trending.follow_trend_episodes(
        _stream_snapshots(spark, args), *tables, args.checkpoint
    )


@_register_job(*_TABLE_OPTIONS, "--target", "--compression")
def export_silver(spark: SparkSession, args: Namespace) -> None:
    """Export silver as CSV."""
    folder = exports.build_export_path(spark, args.target, "silver")
    exports.write_csv(_get_layers(args).silver.read(spark), folder, args.compression)
    log.info("Wrote %s.", folder)


@_register_job(_LANDING_OR_FILES, "--target", "--regions")
def export_retail(spark: SparkSession, args: Namespace) -> None:
    """Export all flattened trends, and the subset with shopping intent, as CSV."""
    export = snapshots.export_retail(
        _read_snapshots(spark, args), args.target, args.regions
    )
    log.info(
        "Wrote %s.",
        " and ".join(filter(None, [export.all_folder, export.retail_folder])),
    )


@_register_job(
    _LANDING_OR_FILES, "--target", "--depth", "--retail", "--keyword", "--label"
)
def export_taxonomy(spark: SparkSession, args: Namespace) -> None:
    """Export the category trees as CSV and JSON."""
    export = seed_lists.export_taxonomy(
        _read_category_trees(spark, args),
        args.target,
        _build_selection(args),
        args.label,
    )
    log.info("Wrote %s.", export.folder)


@_register_job(
    _LANDING_OR_FILES,
    "--target",
    "--depth",
    "--retail",
    "--keyword",
    "--label",
    "--formats",
)
def research_categories(spark: SparkSession, args: Namespace) -> None:
    """Save the selected categories with an outline and per-level counts."""
    seed_lists.save_category_research(
        _read_category_trees(spark, args),
        args.target,
        _build_selection(args),
        args.label,
        args.formats,
    )


@_register_job(
    "--landing",
    "--target",
    "--sources",
    "--countries",
    "--depth",
    "--retail",
    "--keyword",
    "--formats",
)
def export_seed_lists(spark: SparkSession, args: Namespace) -> None:
    """Save each run's daily searches, stories and categories with a summary."""
    options = seed_lists.SeedListOptions(
        sources=args.sources,
        countries=args.countries,
        max_depth=args.depth,
        retail_only=args.retail,
        keyword=args.keyword,
        formats=args.formats,
    )
    log.info(
        "Wrote %s.",
        seed_lists.save_seed_lists(spark, args.landing, args.target, options).folder,
    )


@_register_job("--landing", "--target", "--geo", "--timeframe", "--without")
def export_bundles(spark: SparkSession, args: Namespace) -> None:
    """Export the series, breakdowns and related searches of every keyword group, with a summary."""
    overrides = {
        option: () if option == "breakdowns" else False for option in args.without
    }
    result = bundles.build_bundles(
        spark,
        args.landing,
        bundles.BundleOptions(args.geo, args.timeframe, **overrides),
    )
    _export_datasets(
        spark,
        args,
        "bundles",
        result.datasets | {"metadata": result.metadata, "summary": result.summary},
    )


@_register_job("--landing", "--target", "--geo")
def export_companies(spark: SparkSession, args: Namespace) -> None:
    """Export every company's series, regions, cities and worldwide map."""
    _export_datasets(
        spark,
        args,
        "companies",
        bundles.build_company_snapshot(spark, args.landing, args.geo).sections(),
    )


@_register_job(_LANDING_OR_FILES, "--target")
def archive_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Validate the snapshots and archive them as JSON."""
    archive = snapshots.archive_snapshots(_read_snapshots(spark, args), args.target)
    log.info("Wrote %s.", archive.folder)


@_register_job("--files", *_TABLE_OPTIONS)
def load_files(spark: SparkSession, args: Namespace) -> None:
    """Load raw snapshot, tree and response files into tables, with an audit record for each file."""
    collector.load_collector_folder(
        spark, args.files, collector.CollectedTables.at(args.warehouse, args.database)
    )


@_register_job("path", "--newest", "--output")
def report(spark: SparkSession, args: Namespace) -> None:
    """Analyse the trending searches in JSON snapshot files."""
    _write_output(
        snapshots.report_on_files(spark, args.path, newest_only=args.newest).orderBy(
            "section", "rank"
        ),
        args,
    )


@_register_job("name", "--landing", "--set", "--output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the built-in analyses."""
    analysis = queries.get_query_registry()[args.name]
    _write_output(
        analysis(
            spark,
            args.landing,
            **dict(_parse_parameter(analysis, pair) for pair in args.set),
        ),
        args,
    )


def _list_analyses() -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(analysis)}"
        for name, analysis in sorted(queries.get_query_registry().items())
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="searchlens", description="Search-interest analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, options in _JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description,
            description=description,
            epilog=_list_analyses() if job is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=job, files=None, output=None)
        for option in (*options, "--reports"):
            if option == _LANDING_OR_FILES:
                source_group = subparser.add_mutually_exclusive_group(required=True)
                for source in option.split("|"):
                    source_group.add_argument(source, help=_OPTIONS[source]["help"])
            else:
                subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "warehouse" in args and not (args.warehouse or args.database):
        parser.error("give --warehouse, --database or both")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = get_session()
    default_reports_dir = f"{args.output.rstrip('/')}_reports" if args.output else None
    configured_reports_dir = spark.conf.get(REPORTS_DIR_CONF, "")
    spark.conf.set(
        REPORTS_DIR_CONF,
        args.reports or configured_reports_dir or default_reports_dir or "",
    )
    try:
        args.run(spark, args)
    finally:
        spark.conf.set(REPORTS_DIR_CONF, configured_reports_dir)
