"""Run a script of SQL reports against a database and save each result.

Each statement is preceded by a ``-- report: NAME`` or ``-- report: NAME, control: COLUMN`` header. Statements use
unqualified table names and ``:name`` parameter markers.
"""

import re
from collections.abc import Mapping
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from spate.operators.frames import stack
from spate.plans.marts.levels import REPORT_START_DATE
from spate.session import run_concurrently

DEFAULT_PARAMETERS = {
    "since": REPORT_START_DATE,
    "river_limit": 20,
    "day_limit": 100,
    "risk_limit": 20,
    "slice_limit": 50,
}

_REPORT_HEADER_PATTERN = re.compile(
    r"^-- report: (\w+)(?:, control: (\w+))?[ \t\r]*$", re.MULTILINE
)


class Report(NamedTuple):
    """A report's output name, optional control total column and SQL statement."""

    name: str
    control: str | None
    statement: str


class ReportFailed(RuntimeError):
    """Raised when a report fails. The message names the report, and the Spark error is chained as the cause."""


def load_default_script() -> str:
    """Load the bundled SQL script containing the 13 daily analyst reports."""
    return files(__package__).joinpath("reports.sql").read_text()


def parse_reports(script: str) -> list[Report]:
    """Parse a SQL script into reports, preserving their order."""
    _, *parts = _REPORT_HEADER_PATTERN.split(script)
    reports = [Report(*parts[i : i + 3]) for i in range(0, len(parts), 3)]
    if not reports or len({report.name for report in reports}) < len(reports):
        raise ValueError(
            "A script needs at least one line '-- report: NAME', and no name twice."
        )
    return reports


def run_reports(
    spark: SparkSession,
    script: str,
    database: str,
    output_dir: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Save each report as Parquet under its name, and return the saved data's ``row_count`` and ``control_total``.

    Reports run concurrently. If one fails, `ReportFailed` is raised after the others have been saved.
    """
    session = _create_isolated_session(spark, database)
    sql_args = {**DEFAULT_PARAMETERS, **(parameters or {})}

    def save_report(report: Report) -> DataFrame:
        path = f"{output_dir}/{report.name}"
        control_column = (
            col(report.control) if report.control else lit(None)
        ).try_cast("double")
        metrics = count("*").alias("row_count"), F.sum(control_column).alias(
            "control_total"
        )
        try:
            df = session.sql(report.statement, sql_args)
            df.write.mode("overwrite").parquet(path)
            return (
                spark.read.schema(df.schema)
                .parquet(path)
                .agg(lit(report.name).alias("report"), *metrics)
            )
        except Exception as error:
            raise ReportFailed(f"The report {report.name} failed: {error}") from error

    return stack(run_concurrently(session, save_report, parse_reports(script)))


def _create_isolated_session(spark: SparkSession, database: str) -> SparkSession:
    """Create a session with the caller's configuration but no temporary views that could shadow database tables."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.catalog.setCurrentDatabase(database)
    return session
