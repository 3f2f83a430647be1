"""Run one corpus query over a data directory: `python -m tallygraph.llm NAME --data tables/ --output out/`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallygraph.llm import queries
from tallygraph.session import build_session
from tallygraph.storage import join_path, scratch_scope, write_table

QUERIES = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.license_scan,
    queries.simhash_groups,
    queries.embedding_groups,
    queries.benchmark_leaks,
    queries.periodic_runs,
    queries.filter_interactions,
    queries.source_mix,
    queries.token_counts,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tallygraph.llm", description="Score, filter and tokenize a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in (*QUERIES, queries.training_order):
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data",
            required=True,
            help="a folder with one <table>.parquet for each table",
        )
        subparser.add_argument(
            "--output", required=True, help="the folder that the results are written to"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"tallygraph {args.query.__name__}"
    )
    paths = (
        [args.data]
        if args.query in QUERIES
        else [args.data, join_path(args.output, "training_data")]
    )
    with scratch_scope():
        write_table(
            args.query(spark, *paths), join_path(args.output, args.query.__name__)
        ).show(truncate=40)


if __name__ == "__main__":
    main()
