"""Serialisation of the Python helpers that run on executors."""

import pickle
import sys
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object whose class is registered for pickling by value.

    A plain broadcast pickles the class by reference, which would require executors to import it.
    """
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


@dataclass(frozen=True)
class _PickledPayload:
    """Wrapper that unpickles to the object serialised in ``data``."""

    data: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.data,)
