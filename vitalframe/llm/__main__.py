"""Apply one corpus operator to a folder of tables, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from vitalframe.llm import queries
from vitalframe.session import get_spark_session
from vitalframe.sources.datasets import store

JOBS = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_rules,
    queries.quality_scores,
    queries.secret_scan,
    queries.document_duplicates,
    queries.repeated_passages,
    queries.embedding_duplicates,
    queries.source_mixture,
    queries.mixed_corpus,
    queries.source_divergence,
    queries.piece_round_trips,
    queries.token_alignments,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="vitalframe.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="folder that holds the tables"
        )
        subparser.add_argument("--output", required=True, help="folder to write below")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    store(
        args.job(spark or get_spark_session(), args.input),
        f"{args.output}/{args.job.__name__}",
    )


if __name__ == "__main__":
    main()
