"""Command line: cluster text files and write the JSON report."""

import argparse
from collections.abc import Sequence

from termflock.jobs.clustering import MODES, cluster_text_files
from termflock.operators.summaries import unnest_report
from termflock.session import create_session
from termflock.sources.reports import read_report


def main(argv: Sequence[str] | None = None) -> None:
    """Run one clustering job and print its report."""
    parser = argparse.ArgumentParser(prog="termflock", description=__doc__)
    parser.add_argument(
        "input", help="text file, folder or glob with one document per line"
    )
    parser.add_argument(
        "mode",
        choices=MODES,
        help="W word counts, T TF-IDF, K hashed TF-IDF, B hashed TF-IDF with bisecting k-means",
    )
    parser.add_argument("k", type=int, help="number of clusters")
    parser.add_argument(
        "max_passes", type=int, help="most passes over the corpus per fit"
    )
    parser.add_argument("output", help="folder whose subfolder 'report' is replaced")
    parser.add_argument(
        "--distinct-docs",
        action="store_true",
        help="count copies once in each cluster's figures",
    )
    parser.add_argument(
        "--size-as-error-share",
        action="store_true",
        help="report each cluster's per-mille share of the error as its size",
    )
    parser.add_argument(
        "--publish",
        action="store_true",
        help="also write the model and every assignment",
    )
    args = parser.parse_args(argv)

    spark = create_session()
    try:
        clustering = cluster_text_files(
            spark,
            args.input,
            args.mode,
            args.k,
            args.max_passes,
            args.output,
            distinct_docs=args.distinct_docs,
            size_as_error_share=args.size_as_error_share,
        )
    except ValueError as error:
        parser.error(str(error))
    if args.publish:
        clustering.publish(args.output)
    unnest_report(read_report(spark, f"{args.output}/report")).show(
        args.k, truncate=False
    )


if __name__ == "__main__":
    main()
