"""Durable intermediate results, stored in the shared checkpoint directory."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Limits lineage depth in iterative jobs, and the recomputation needed after an executor failure.
MAX_UNWRITTEN = 5

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts as
    long as the process.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_DIR_KEY, None)
                or _get_local_checkpoint_dir(spark)
            )
    return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the driver's filesystem."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_local_checkpoint_dir(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="termflock-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Materialize ``table`` as a reliable checkpoint that survives executor failures."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def scratch_table(table: DataFrame) -> DataFrame:
    """Write ``table`` to Parquet and read it back, for large results and iterative jobs.

    A :func:`checkpoint` inherits its plan's size estimate. Joins multiply estimates, so in a loop
    they soon reach millions of digits and query planning stalls. Parquet reports its actual size.
    """
    path = scratch_path(table.sparkSession, "table")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


class RollingCache:
    """Cache for the latest DataFrame of an iterative computation.

    Most iterations are only cached, and are recomputed if lost. After ``MAX_UNWRITTEN`` cached
    iterations, the next is written with :func:`scratch_table` to truncate the lineage.
    """

    def __init__(self):
        self._cached: DataFrame | None = None
        self._n_unwritten = 0

    def advance(self, table: DataFrame) -> DataFrame:
        """Materialize ``table``, then unpersist the previous iteration."""
        if self._n_unwritten >= MAX_UNWRITTEN:
            table, cached_df, self._n_unwritten = scratch_table(table), None, 0
        else:
            cached_df, self._n_unwritten = table.persist(), self._n_unwritten + 1
            cached_df.count()
        self.close()
        self._cached = cached_df
        return table

    def close(self) -> None:
        """Unpersist the cached DataFrame, if any."""
        if self._cached is not None:
            self._cached.unpersist()


def checkpoint_with(table: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Checkpoint ``table`` and evaluate SQL aggregates over it in the same job."""
    return _store_with_metrics(checkpoint, table, aggregates)


def scratch_table_with(table: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Like :func:`checkpoint_with`, but write to Parquet with :func:`scratch_table`."""
    return _store_with_metrics(scratch_table, table, aggregates)


def _store_with_metrics(
    store: Callable, table: DataFrame, aggregates: dict
) -> tuple[DataFrame, dict]:
    observation = Observation()
    metric_cols = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    stored_df = store(table.observe(observation, *metric_cols))
    return stored_df, observation.get
