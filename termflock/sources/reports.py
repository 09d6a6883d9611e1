"""Read and write JSON cluster reports."""

from pyspark.sql import DataFrame, SparkSession

from termflock.sources.files import create_overwrite_writer

# The overall error (WSSSE) is stored as a string, while each cluster's error is a number.
REPORT_SCHEMA = (
    "algorithm string, WSSSE string, "
    "clusters array<struct<id: int, size: bigint, error: double, terms: array<string>>>"
)


def write_report(report: DataFrame, path: str, by: str | None = None) -> None:
    """Write a one-row report as a JSON object in the folder ``path``, overwriting previous output.

    If ``by`` is set, partition the output by that bigint column, with one report per value.
    """
    partition_cols = [by] if by else []
    json_df = report.selectExpr(
        *partition_cols, "algorithm", "string(wssse) AS WSSSE", "clusters"
    )
    create_overwrite_writer(json_df, path, *partition_cols).json(path)


def read_report(spark: SparkSession, path: str, by: str | None = None) -> DataFrame:
    """Read a report written by :func:`write_report`, failing on malformed records."""
    partition_cols = [by] if by else []
    schema = ", ".join(
        [REPORT_SCHEMA, *(f"{column} bigint" for column in partition_cols)]
    )
    json_df = spark.read.schema(schema).json(path, mode="FAILFAST")
    return json_df.selectExpr(
        *partition_cols, "algorithm", "double(WSSSE) AS wssse", "clusters"
    )
