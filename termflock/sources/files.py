"""Read and write Parquet tables and small JSON metadata files on any Hadoop file system."""

import json
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def create_overwrite_writer(
    table: DataFrame, path: str, *partition_by: str
) -> DataFrameWriter:
    """Create a writer that overwrites previous output at ``path``, including stale partitions.

    Raises ``FileExistsError`` if the folder contains other files, so a mistyped path loses no data.
    """
    fs, folder = _get_fs_and_path(table.sparkSession, path)
    output_prefixes = (
        "part-",
        ".part-",
        "_",
        "._",
        *(f"{column}=" for column in partition_by),
    )
    for entry in fs.listStatus(folder) if fs.exists(folder) else []:
        if not entry.getPath().getName().startswith(output_prefixes):
            raise FileExistsError(
                f"{path} is not an earlier output: it holds {entry.getPath()}"
            )
    writer = table.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(list(partition_by))


def overwrite_table(table: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``table`` as Parquet, overwriting any previous output, and read it back."""
    create_overwrite_writer(table, path, *partition_by).parquet(path)
    return (
        table.sparkSession.read.schema(table.schema)
        .parquet(path)
        .select(*table.columns)
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        fs_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        fs_path,
    )


def mounted_path(spark: SparkSession, path: str) -> Path | None:
    """Resolve ``path`` to a local path, or return None if it is on a remote file system."""
    fs, fs_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(fs_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, folder = _get_fs_and_path(spark, path)
    fs.mkdirs(folder)


def rename_file(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. Raises ``FileExistsError`` if the target exists or the rename fails."""
    fs, source = _get_fs_and_path(spark, path)
    _, target = _get_fs_and_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(
            f"could not create {new_path}; is another writer at work?"
        )


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Atomically create a JSON metadata file by writing a temporary file and renaming it."""
    fs, target = _get_fs_and_path(spark, path)
    temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()
    rename_file(spark, temp_path.toString(), path)


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read a JSON metadata file written by :func:`write_note`."""
    fs, source = _get_fs_and_path(spark, path)
    stream = fs.open(source)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def find_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, glob = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(glob) or []]
