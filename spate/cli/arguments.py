"""The arguments of each subcommand."""

from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import date, datetime

from spate.cli import commands
from spate.plans.layers.lake import LAYERS

ArgumentAdder = Callable[[ArgumentParser], object]


def build_parser() -> ArgumentParser:
    """The parser of the whole command line."""
    parser = ArgumentParser(
        "spate",
        description="A PySpark lakehouse for river-level telemetry and flood warnings.",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--keep-scratch",
        action="store_true",
        help="keep what the run wrote in the shared folder",
    )
    subcommands = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    def command(
        function: Callable, *arguments: ArgumentAdder, epilog: str | None = None
    ) -> None:
        summary = function.__doc__.splitlines()[0]
        subcommand = subcommands.add_parser(
            function.__name__.replace("_", "-"),
            help=summary,
            description=summary,
            epilog=epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subcommand.set_defaults(command=function)
        for add_to in arguments:
            add_to(subcommand)

    data = _make_argument_adder(
        "--data", required=True, help="a folder of tables, each as NAME.parquet"
    )
    lake = _make_argument_adder("--lake", required=True, help="the lake's root folder")
    folder = _make_argument_adder(
        "--folder", required=True, help="the folder of files to read, at any depth"
    )
    into = _make_argument_adder(
        "--into", required=True, help="the folder that the job writes and owns"
    )
    database = _make_argument_adder(
        "--database", required=True, help="the catalog database, created if missing"
    )
    registry = _make_argument_adder(
        "--registry", required=True, help="the folder of model runs and releases"
    )
    dates = _make_argument_adder(
        "--dates",
        nargs="+",
        type=_day,
        metavar="DATE",
        help="landing dates; by default all",
    )
    every = _make_argument_adder(
        "--every",
        help='an interval such as "15 minutes"; by default stop once caught up',
    )
    file_format = _make_argument_adder(
        "--format", choices=["parquet", "orc"], default="parquet"
    )
    table = _make_argument_adder("table", help="the table's folder")
    parameter = _make_argument_adder(
        "--param", type=_pair, action="append", default=[], metavar="NAME=VALUE"
    )
    lost = _make_argument_adder(
        "--skip-lost-files",
        action="store_true",
        help="go on if an input file was replaced meanwhile",
    )

    listing = [
        f"  {name:30}{query.__doc__.splitlines()[0]}"
        for name, query in commands.QUERIES.items()
    ]
    query = _make_argument_adder(
        "query",
        choices=commands.QUERIES,
        metavar="QUERY",
        help="one of the queries listed below",
    )
    command(
        commands.run,
        query,
        data,
        parameter,
        _result,
        epilog="\n".join(["queries:", *listing]),
    )
    command(commands.sql, _make_argument_adder("statement"), data, _result)
    command(
        commands.send,
        folder,
        _make_broker_argument_adder(),
        _make_argument_adder(
            "--report", required=True, help="where to list every file"
        ),
    )
    command(commands.poll, folder, lake, _make_broker_argument_adder(), _result)
    command(commands.ingest, lake, _make_broker_argument_adder(), every)
    layers = _make_argument_adder(
        "--layers", nargs="+", choices=LAYERS[1:], default=LAYERS[1:]
    )
    command(
        commands.refine,
        lake,
        _make_broker_argument_adder(required=False),
        dates,
        layers,
        file_format,
    )
    command(commands.reconcile, lake, dates, _result)
    command(commands.quarantine, lake, dates)
    command(commands.recover, folder, into)
    command(commands.prepare, data, into)
    command(commands.charts, data, into)
    any_format = _make_argument_adder(
        "--format",
        default="parquet",
        help="parquet, orc, or another that the session can write",
    )
    command(commands.publish, data, database, into, any_format)
    script = _make_argument_adder(
        "--script", help="a file of SQL reports; by default the thirteen standard ones"
    )
    tables = _make_argument_adder(
        "--tables",
        help="the folder that publish wrote, if the catalog does not outlive a session",
    )
    command(
        commands.reports, database, into, script, parameter, tables, any_format, _result
    )
    command(
        commands.images,
        folder,
        database,
        into,
        _make_argument_adder("--table", default="images"),
    )
    command(commands.history, table, _result)
    command(commands.read, table, _as_of, _result)
    where = _make_argument_adder("--where", required=True, help="a condition in SQL")
    assignment = _make_argument_adder(
        "--set", required=True, type=_pair, action="append", metavar="COLUMN=EXPRESSION"
    )
    command(commands.update, table, assignment, where)
    command(commands.delete, table, where)
    command(
        commands.add_column,
        table,
        _make_argument_adder("column"),
        _make_argument_adder("type", help="a SQL type, such as string"),
    )
    command(
        commands.expired,
        table,
        _make_argument_adder(
            "--keep", required=True, type=int, help="how many versions to keep"
        ),
    )
    command(
        commands.stream,
        _make_argument_adder("job", choices=commands.STREAM_SOURCES),
        data,
        into,
        every,
        lost,
        _result,
    )
    command(
        commands.current_levels, _make_broker_argument_adder(), into, every, _result
    )
    test_start = _make_argument_adder(
        "--test-start",
        required=True,
        type=date.fromisoformat,
        help="the first held-out date",
    )
    command(commands.retrain, data, registry, test_start)
    command(commands.score, data, registry, into, every, lost, _result)
    return parser


def _make_argument_adder(name: str, **settings) -> ArgumentAdder:
    return lambda parser: parser.add_argument(name, **settings)


def _result(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a new folder for the whole result; by default its first rows are printed",
    )
    parser.add_argument(
        "--output-format", choices=["parquet", "orc", "json", "csv"], default="parquet"
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")


def _as_of(parser: ArgumentParser) -> None:
    choice = parser.add_mutually_exclusive_group()
    choice.add_argument("--version", type=int)
    choice.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="a moment in ISO form, UTC unless it names a zone",
    )


def _make_broker_argument_adder(required: bool = True) -> ArgumentAdder:
    def add_to(parser: ArgumentParser) -> None:
        choice = parser.add_mutually_exclusive_group(required=required)
        choice.add_argument(
            "--kafka",
            metavar="SERVERS",
            help="the bootstrap servers of a Kafka cluster",
        )
        choice.add_argument(
            "--topics",
            metavar="FOLDER",
            help="a folder of topics that stands in for a broker",
        )
        parser.add_argument(
            "--broker-option",
            type=_pair,
            action="append",
            default=[],
            metavar="KEY=VALUE",
        )

    return add_to


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _day(text: str) -> str:
    return date.fromisoformat(text).isoformat()
