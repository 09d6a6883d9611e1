"""Run a table of manually entered clustering requests against one corpus."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from termflock.functions.text import parse_strict_int
from termflock.jobs.clustering import MODES, cluster_documents
from termflock.plans.checkpoints import scratch_path
from termflock.plans.joins import Lookup
from termflock.plans.layout import map_concurrently
from termflock.sources.files import make_folder
from termflock.sources.reports import read_report, write_report
from termflock.sources.text_files import store_corpus

ARGUMENTS = ["mode", "k", "max_passes"]


def validate_requests(requests: DataFrame, n_docs: int) -> DataFrame:
    """Parse each request's arguments and set ``status`` to its first failed check, or 'done'."""
    min_k_cases = " ".join(
        f"WHEN '{name}' THEN {mode.least_k}" for name, mode in MODES.items()
    )
    status = f"""CASE WHEN least_k IS NULL THEN 'bad_mode'
                      WHEN k IS NULL OR k < least_k OR k > {n_docs} THEN 'bad_k'
                      WHEN max_passes IS NULL OR max_passes < 1 THEN 'bad_iterations'
                      ELSE 'done' END AS status"""
    return requests.select(
        "request_id",
        col("mode_arg").alias("mode"),
        parse_strict_int("k_arg").alias("k"),
        parse_strict_int("iterations_arg").alias("max_passes"),
        expr(f"CASE mode_arg {min_k_cases} END AS least_k"),
    ).selectExpr("request_id", *ARGUMENTS, status)


def run_requests(requests: DataFrame, path: str, output_dir: str) -> DataFrame:
    """Cluster the text files at ``path`` for each valid request, and summarize all requests.

    ``<output_dir>/reports`` is overwritten with one partition per valid request. Requests with
    identical arguments share one fit.
    """
    spark = requests.sparkSession
    docs, n_docs = store_corpus(spark, path)
    parsed_df = validate_requests(requests, n_docs)
    valid_df = parsed_df.where("status = 'done'")
    fits = Lookup(
        valid_df.groupBy(*ARGUMENTS).agg(expr("min(request_id) AS fit")), *ARGUMENTS
    )
    reports = fits.join(valid_df).join(_run_fits(docs, fits.table), "fit")
    write_report(reports, f"{output_dir}/reports", by="request_id")

    summary_df = read_report(
        spark, f"{output_dir}/reports", by="request_id"
    ).selectExpr(
        "request_id",
        "algorithm",
        "size(clusters) AS n_clusters",
        "aggregate(clusters, 0L, (total, entry) -> total + entry.size) AS n_documents",
        "aggregate(clusters, 0D, (total, entry) -> total + entry.error) AS wssse",
    )
    return parsed_df.select("request_id", "status").join(
        summary_df, "request_id", "left"
    )


def _run_fits(docs: DataFrame, fits: DataFrame) -> DataFrame:
    """Run each parameter set in ``fits`` concurrently and return one report per ``fit``."""
    spark = docs.sparkSession
    staging_dir = scratch_path(spark, "fits")
    make_folder(spark, staging_dir)

    def run_fit(row: Row) -> None:
        report = cluster_documents(docs, row.mode, row.k, row.max_passes).report()
        write_report(report, f"{staging_dir}/fit={row.fit}")

    map_concurrently(spark, run_fit, fits.toLocalIterator())
    return read_report(spark, staging_dir, by="fit")
