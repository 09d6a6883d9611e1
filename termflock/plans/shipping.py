"""Serialize this package's code and objects for executors that do not have it installed."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleWithClasses:
    """Serializes a value and its class definitions with cloudpickle; unpickles as that value."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value that may use this package's classes. The caller must check its size."""
    return spark.sparkContext.broadcast(_PickleWithClasses(value))
