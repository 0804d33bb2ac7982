"""CLI for writing a corpus report: ``python -m shelfscope.llm REPORT DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from shelfscope.llm import queries
from shelfscope.session import build_session

_REPORTS = (
    queries.url_verdicts,
    queries.archived_pages,
    queries.quality_verdicts,
    queries.document_languages,
    queries.personal_data_spans,
    queries.near_duplicate_groups,
    queries.license_notices,
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected report and write it as a Parquet table."""
    parser = argparse.ArgumentParser(
        "python -m shelfscope.llm", description="Report on a corpus"
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in _REPORTS:
        summary = report.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(report.__name__, help=summary)
        subparser.add_argument("data_dir", help="folder of the corpus tables")
        subparser.add_argument("output", help="new folder for the report")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
