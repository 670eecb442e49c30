"""Values for all tasks whose classes the Python workers need not have installed."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class ByValue:
    """Pickles as its value together with the value's class."""

    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def shipped(spark: SparkSession, value: Any) -> Broadcast:
    """A broadcast whose ``value`` in a task is a copy of ``value``, made once per worker."""
    return spark.sparkContext.broadcast(ByValue(value))
