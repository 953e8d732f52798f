"""Subcommand handlers. The first line of each handler's docstring is used as its help text."""

import inspect
from argparse import Namespace
from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spate.models import forecast
from spate.models import queries as model_queries
from spate.models.registry import ModelRegistry
from spate.models.serving import LiveForecasts, retrain_and_release
from spate.plans.charts import queries as chart_queries
from spate.plans.charts.export import export_charts
from spate.plans.features import queries as feature_queries
from spate.plans.features.prepared import PREPARED_DATASET_SPECS, write_prepared
from spate.plans.hydrology import queries as hydrology_queries
from spate.plans.layers import landed
from spate.plans.layers import queries as layer_queries
from spate.plans.layers.lake import Lake
from spate.plans.layers.recovery import recover_to_silver
from spate.plans.maintenance import queries as maintenance_queries
from spate.plans.maintenance.publishing import describe_tables, publish_tables
from spate.plans.marts import analysts, script
from spate.plans.marts import queries as mart_queries
from spate.plans.quality import feed
from spate.plans.quality import queries as quality_queries
from spate.sources import folders, topics
from spate.sources.catalog import Database
from spate.sources.filesystem import FileSystem
from spate.sources.images import read_image_folder
from spate.sources.tables import (
    read_existing_tables,
    read_table,
    read_tables,
    stream_table,
)
from spate.sources.versioned import Commit, VersionedTable
from spate.streaming import jobs, levels
from spate.streaming import queries as stream_queries
from spate.streaming.daily import DailyLevels
from spate.streaming.transitions import WarningTransitions

QUERY_MODULES = (
    layer_queries,
    mart_queries,
    feature_queries,
    chart_queries,
    quality_queries,
    hydrology_queries,
    maintenance_queries,
    stream_queries,
    model_queries,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# Maps each job of the `stream` command to its source table in the data directory.
STREAM_SOURCES = {
    "distinct-readings": "water_levels",
    "rolling-levels": "water_levels",
    "alerts": "water_levels",
    "daily-levels": "historical_readings",
    "warning-transitions": "flood_warnings",
}


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory."""
    query = QUERIES[args.query]
    _, _, *query_params = inspect.signature(query).parameters.values()
    defaults = {param.name: param.default for param in query_params}
    _write_or_show(
        query(spark, args.data, **_parse_parameters(args.param, defaults)), args
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against a data directory's serving tables and ml_features."""
    referenced_tables = [
        name for name in analysts.ANALYST_TABLES if name in args.statement.lower()
    ]
    analysts.register_views(spark, args.data, referenced_tables)
    _write_or_show(spark.sql(args.statement), args)


def send(spark: SparkSession, args: Namespace) -> None:
    """Publish a directory's saved responses to their topics, skipping those the report marks as sent."""
    report_df = landed.publish_folder(
        spark, args.folder, _create_broker(args), args.report
    )
    report_df.groupBy("topic", "reason").count().show(truncate=False)


def poll(spark: SparkSession, args: Namespace) -> None:
    """Publish a directory's new responses, load them into bronze and silver, and list unsent files."""
    _write_or_show(Lake(spark, args.lake).poll(args.folder, _create_broker(args)), args)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the five topics into a lake's bronze layer."""
    Lake(spark, args.lake).ingest(_create_broker(args), args.every)


def refine(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a lake's silver, gold and report tables, first ingesting pending messages if a broker is given."""
    broker = _create_broker(args)
    layers = args.layers if broker is None else ["bronze", *args.layers]
    Lake(spark, args.lake, args.format).run(broker, args.dates, layers)


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Count each topic's rows in a lake's bronze, silver and gold layers."""
    _write_or_show(Lake(spark, args.lake).reconcile(args.dates), args)


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write the validation failures of a lake's bronze records to its quarantine table."""
    failures_df = feed.quarantine(
        Lake(spark, args.lake).bronze(), f"{args.lake}/quarantine", args.dates
    )
    failures_df.groupBy("topic", "reason").count().orderBy("topic", "reason").show(
        truncate=False
    )


def recover(spark: SparkSession, args: Namespace) -> None:
    """Recover silver items from bronze files copied from an object store's disks."""
    recovered_df = recover_to_silver(
        folders.read_stored_objects(spark, args.folder), args.into
    )
    recovered_df.groupBy("topic").count().show(truncate=False)


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Write prepared datasets for the tables present in a data directory."""
    write_prepared(
        spark, read_existing_tables(spark, args.data, PREPARED_DATASET_SPECS), args.into
    )


def charts(spark: SparkSession, args: Namespace) -> None:
    """Export the data for every chart from prepared datasets or a data directory."""
    export_charts(spark, args.data, args.into).show(truncate=False)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the serving tables and ml_features to a catalog database for SQL tools."""
    database = Database(spark, args.database, args.into)
    publish_tables(
        database, analysts.build_analyst_tables(spark, args.data), args.format
    )
    describe_tables(database).drop("matches_pattern").show(truncate=False)


def reports(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL report script against a published database and save each report."""
    if args.tables:
        Database(spark, args.database, args.tables).attach(
            analysts.ANALYST_TABLES, args.format
        )
    sql_text = (
        FileSystem(spark).read_text(args.script)
        if args.script
        else script.load_default_script()
    )
    parameters = _parse_parameters(
        args.param, {**dict(args.param), **script.DEFAULT_PARAMETERS}
    )
    _write_or_show(
        script.run_reports(spark, sql_text, args.database, args.into, parameters), args
    )


def images(spark: SparkSession, args: Namespace) -> None:
    """Decode a directory of images into a catalog table."""
    Database(spark, args.database, args.into).save(
        args.table, read_image_folder(spark, args.folder)
    )


def history(spark: SparkSession, args: Namespace) -> None:
    """List the versions of a silver, gold or other versioned table."""
    _write_or_show(
        VersionedTable(spark, args.table).history().orderBy("version", ascending=False),
        args,
    )


def read(spark: SparkSession, args: Namespace) -> None:
    """Read a versioned table, optionally as of an earlier version or timestamp."""
    _write_or_show(VersionedTable(spark, args.table).read(args.version, args.at), args)


def update(spark: SparkSession, args: Namespace) -> None:
    """Update the rows of a versioned table that match a SQL condition."""
    assignments = {column.strip(): expr(value) for column, value in args.set}
    _print_commit(
        VersionedTable(spark, args.table).update(expr(args.where), assignments)
    )


def delete(spark: SparkSession, args: Namespace) -> None:
    """Delete the rows that match a SQL condition, committing a new table version."""
    _print_commit(VersionedTable(spark, args.table).delete(expr(args.where)))


def add_column(spark: SparkSession, args: Namespace) -> None:
    """Add a column to a versioned table; it is null in existing rows."""
    _print_commit(VersionedTable(spark, args.table).add_column(args.column, args.type))


def expired(spark: SparkSession, args: Namespace) -> None:
    """List the directories of a versioned table that its latest versions no longer reference."""
    for directory in VersionedTable(spark, args.table).expired_folders(args.keep):
        print(directory)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from files arriving in a data directory."""
    if args.job == "alerts":
        thresholds = levels.compute_alert_thresholds(
            *read_tables(spark, args.data, "historical_readings", "stations")
        )
        job = levels.HighLevelAlerts(spark, args.into, thresholds)
    else:
        job_types = {
            "distinct-readings": levels.DistinctReadings,
            "rolling-levels": levels.RollingLevels,
            "daily-levels": DailyLevels,
            "warning-transitions": WarningTransitions,
        }
        job = job_types[args.job](spark, args.into)
    _run_streaming_job(
        job,
        stream_table(spark, args.data, STREAM_SOURCES[args.job], args.skip_lost_files),
        args,
    )


def current_levels(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest level for each sensor directly from the live topic."""
    _run_streaming_job(
        levels.CurrentLevels(spark, args.into),
        _create_broker(args).read_stream(spark, topics.WATER_LEVELS),
        args,
    )


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Train level forecast models and release the best, unless the serving model performs at least as well."""
    registry = ModelRegistry(spark, args.registry)
    examples_df = forecast.examples(
        *read_tables(spark, args.data, "historical_readings", "stations")
    )
    release = retrain_and_release(registry, examples_df, args.test_start)
    print(f"Release {release.number} serves run {release.run_id}.")
    registry.runs().orderBy("finished_at", ascending=False).show(truncate=False)


def score(spark: SparkSession, args: Namespace) -> None:
    """Generate forecasts from a data directory's live readings using the released model."""
    stations_df = read_table(spark, args.data, "stations")
    job = LiveForecasts(
        spark, args.into, ModelRegistry(spark, args.registry), stations_df
    )
    _run_streaming_job(
        job, stream_table(spark, args.data, "water_levels", args.skip_lost_files), args
    )


def _parse_parameters(
    raw_params: Iterable[tuple[str, str]], defaults: Mapping[str, object]
) -> dict[str, object]:
    """Convert the value of each ``name=text`` pair to the type of that parameter's default."""

    def parse_value(text: str, default: object) -> object:
        if isinstance(default, tuple):
            return tuple(parse_value(part, default[0]) for part in text.split(","))
        return (
            type(default).fromisoformat(text)
            if isinstance(default, date)
            else type(default)(text)
        )

    if unknown := dict(raw_params).keys() - defaults.keys():
        raise ValueError(
            f"Unknown parameters {sorted(unknown)}; choose from {sorted(defaults)}."
        )
    return {name: parse_value(text, defaults[name]) for name, text in raw_params}


def _create_broker(args: Namespace) -> topics.Broker | None:
    options = dict(args.broker_option)
    if args.kafka:
        return topics.KafkaBroker(args.kafka, options)
    return topics.FolderBroker(args.topics, options) if args.topics else None


def _print_commit(commit: Commit) -> None:
    changes = ", ".join(f"{count} {action}" for action, count in commit.metrics.items())
    print(f"Version {commit.version}: {changes}.")


def _run_streaming_job(
    job: jobs.StreamJob, source_df: DataFrame, args: Namespace
) -> None:
    jobs.await_all_termination([job.start(source_df, args.every)])
    _write_or_show(job.read(), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write a DataFrame to the output path, which must not exist, or show its first rows if no path is given."""
    if args.output:
        df.write.format(args.output_format).option("header", True).save(args.output)
    else:
        df.show(args.rows, truncate=False)
