"""The ``spate`` CLI, with one subcommand per scheduled or ad hoc job."""

from collections.abc import Sequence

from spate import workspace
from spate.cli.arguments import build_parser
from spate.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, then clean up its intermediate results."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"spate {args.name}", args.master, dict(args.conf))
    try:
        args.command(spark, args)
    finally:
        if not args.keep_scratch:
            workspace.release(spark)
