"""Read and write corpora stored as plain text files with one document per line."""

import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from termflock.plans.checkpoints import is_local, scratch_table, scratch_table_with
from termflock.plans.joins import Lookup
from termflock.plans.ordering import with_exclusive_prefix_sum
from termflock.session import default_settings
from termflock.sources.files import mounted_path

# Parse the id from a file named file_id=<number>.txt or a parent directory named file_id=<number>.
FILE_ID_EXPR = "try_cast(regexp_extract(path, '/file_id=(-?[0-9]+)([.]txt|/[^/]*)$') AS bigint) file_id"
# Each row holds an entire file, so default Arrow batches would send a worker 64 MiB at a time.
UNPACK_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def write_text_files(files: DataFrame, folder: str) -> None:
    """Write each (``file_id``, ``file_text``) row to its own text file under ``folder``."""
    files = files.select("file_id", "file_text")
    if is_local(files.sparkSession) and (
        local_dir := mounted_path(files.sparkSession, folder)
    ):
        _write_directly(files, local_dir)
    else:
        _write_as_partitions(files, folder)


def _write_directly(files: DataFrame, folder: Path) -> None:
    # Bypass Hadoop, which spawns several processes per file it creates on a mounted file system.
    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, text in zip(*batch.columns):
                temp_path = folder / f".{uuid.uuid4().hex}"
                temp_path.write_bytes(text.as_buffer())
                temp_path.replace(folder / f"file_id={file_id}.txt")
            yield batch.select(["file_id"])

    folder.mkdir(parents=True, exist_ok=True)
    with default_settings(files.sparkSession, UNPACK_DEFAULTS):
        files.mapInArrow(write_batches, "file_id bigint").write.format("noop").mode(
            "append"
        ).save()


def _write_as_partitions(files: DataFrame, folder: str) -> None:
    # The text writer appends a newline, so strip any existing one to preserve the line count.
    # Skip empty files, which would otherwise gain a blank line.
    value_expr = r"IF(endswith(file_text, '\n'), left(file_text, len(file_text) - 1), file_text) value"
    texts = files.where("file_text != ''").selectExpr("file_id", value_expr)
    texts.write.mode("append").partitionBy("file_id").text(folder)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob as ``doc_id``, ``file_id``, ``path``, ``line_no`` and ``text``.

    Lines are delimited by LF, CRLF or CR, and blank lines are kept. Document ids are sequential
    from 0, ordered by file id, path and line. Large files are read as input splits, and assigning
    ids sorts only the splits, not the lines themselves.
    """
    # Row ids are consecutive within a split. Materialise them so both uses below see the same ids.
    lines = scratch_table(
        spark.read.text(path, recursiveFileLookup=True).selectExpr(
            "value AS text",
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS start",
            "monotonically_increasing_id() AS row",
        )
    )
    splits = (
        lines.groupBy("path", "start")
        .agg(expr("count(*) AS n_lines"), expr("min(row) AS first_row"))
        .selectExpr("*", FILE_ID_EXPR)
    )
    splits = with_exclusive_prefix_sum(
        splits, "n_lines", "first_doc", "file_id", "path", "start"
    )
    splits = splits.selectExpr(
        "*", "min(first_doc) OVER (PARTITION BY path) AS file_start"
    )
    return (
        Lookup(splits, "path", "start")
        .join_even(lines)
        .selectExpr("first_doc + row - first_row AS doc_id", "*")
        .selectExpr(
            "doc_id", "file_id", "path", "doc_id - file_start + 1 AS line_no", "text"
        )
    )


def store_corpus(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Return the materialised ``doc_id`` and ``text`` of :func:`read_corpus`, and the row count."""
    corpus = read_corpus(spark, path).select("doc_id", "text")
    docs, metrics = scratch_table_with(corpus, n="count(*)")
    return docs, metrics["n"]


def stream_corpus(
    spark: SparkSession, folder: str, max_files: int = 100_000
) -> DataFrame:
    """Stream lines as ``file_id``, ``path`` and ``text``. A file never spans micro-batches."""
    lines = spark.readStream.option("maxFilesPerTrigger", max_files).text(
        folder, recursiveFileLookup=True
    )
    return lines.selectExpr("value AS text", "_metadata.file_path AS path").selectExpr(
        FILE_ID_EXPR, "*"
    )
