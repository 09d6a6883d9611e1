"""Partitioning, concurrency and DataFrame helpers."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 4


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan by ``key`` if it would leave at least half of the cores idle.

    Tokenising costs far more than reading, so a small input is worth this shuffle. A large input
    already has enough partitions and is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, key) if 2 * df.rdd.getNumPartitions() <= n_cores else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def persist_by(df: DataFrame, *keys: str) -> DataFrame:
    """Cache ``df`` partitioned and sorted by ``keys``, so joins on them do not reshuffle it."""
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys).persist()


def map_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run a Spark job for each item in a bounded thread pool, to reduce executor idle time."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def merge_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate a task's consecutive batches to reach ``target_bytes``; the last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def create_local_df(spark: SparkSession, **columns) -> DataFrame:
    """Create a small DataFrame from lists or numpy arrays without starting Python workers."""
    return spark.createDataFrame(pa.table(columns))


def create_df_from_rows(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Like :func:`create_local_df`, but from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs``, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def get_unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )
