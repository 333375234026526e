"""Writes a report on a corpus folder as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fleetmetrics.llm import queries
from fleetmetrics.session import cluster_session, local_session

REPORTS = {
    report.__name__: report
    for report in (
        queries.sampled_pieces,
        queries.predicted_languages,
        queries.deduplicated_lines,
        queries.benchmark_contamination,
        queries.simhash_components,
        queries.language_model_scores,
        queries.secret_spans,
        queries.archived_pages,
        queries.quality_verdicts,
        queries.token_totals,
    )
}


def _build_parser() -> argparse.ArgumentParser:
    descriptions = (
        f"{name:24} {inspect.getdoc(report)}" for name, report in REPORTS.items()
    )
    parser = argparse.ArgumentParser(
        prog="fleetmetrics.llm",
        description=__doc__,
        epilog="\n".join(descriptions).replace("`", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--archives", help="the folder in which archived_pages keeps its files"
    )
    parser.add_argument(
        "report", choices=REPORTS, metavar="report", help="one of those below"
    )
    parser.add_argument("corpus", help="the folder to read")
    parser.add_argument("output", help="the folder to write, which must not exist yet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write the selected report, creating a Spark session if none is given."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    report = REPORTS[args.report]
    options = {"output": args.archives} if args.archives else {}
    if options and report is not queries.archived_pages:
        parser.error(f"--archives does not apply to {args.report}")
    if spark is None:
        spark = local_session(args.local) if args.local else cluster_session()
    report(spark, args.corpus, **options).write.parquet(args.output)
