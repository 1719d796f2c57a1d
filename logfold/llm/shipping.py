"""Broadcast a model to the executors together with its code."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper:
    """Serializes a value with cloudpickle and unpickles as that value.

    A plain broadcast would pickle the value's classes by reference only.
    """

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size without requiring this library to be installed on the executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))
