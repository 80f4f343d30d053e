"""Run a corpus report: ``python -m airside.llm <report> <data folder> <new output folder>``."""

import argparse
from collections.abc import Sequence

from airside.llm.queries import REPORTS
from airside.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report and save it as Parquet."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="airside.llm",
        epilog="\n".join(
            f"{name:18}{report.__doc__}" for name, report in reports.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=reports, metavar="report", help="one of those below"
    )
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder to save the report in")
    args = parser.parse_args(argv)
    reports[args.report](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
