"""Run a corpus report from the command line: ``python -m rentloom.llm REPORT --data DIR --output DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from rentloom.llm import queries
from rentloom.session import create_session
from rentloom.storage.outputs import Outputs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report, write it to ``results/<report>`` in the output directory and print the first rows."""
    parser = argparse.ArgumentParser(
        prog="rentloom.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(dest="report", metavar="REPORT", required=True)
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        if report.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=inspect.getdoc(report))
            subparser.add_argument(
                "--data", required=True, help="folder of the corpus tables"
            )
            subparser.add_argument(
                "--output", required=True, help="folder for the result"
            )
    options = parser.parse_args(argv)
    spark = create_session(f"rentloom {options.report}")
    result_df = getattr(queries, options.report)(spark, options.data)
    Outputs(spark, options.output).write(f"results/{options.report}", result_df).show()


if __name__ == "__main__":
    main()
