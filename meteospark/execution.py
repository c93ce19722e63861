"""Helpers for fault-tolerant materialization and concurrent Spark actions."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meteospark import settings
from meteospark.errors import ConfigurationError

Item = TypeVar("Item")
Result = TypeVar("Result")

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise ConfigurationError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="meteospark-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_session_with_conf(
    spark: SparkSession, conf: Mapping[str, Any]
) -> SparkSession:
    """Create an isolated session with the settings of ``spark`` overridden by ``conf``, leaving ``spark`` unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **conf}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so it can be reused without recomputation."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet, for results that benefit from column pruning or are updated iteratively.

    A checkpoint retains the planner's size estimate, which every join multiplies, so after about twenty
    iterations planning takes longer than execution. Writing a table resets the estimate to the actual size.
    """
    spark = frame.sparkSession
    path = f"{get_checkpoint_dir(spark)}/meteospark/scratch-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so the resulting Spark jobs run concurrently."""
    with ThreadPoolExecutor(settings.PARALLEL_ACTIONS.get(spark)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def memoize(action: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs ``action`` on the first call and caches its result."""
    lock = threading.Lock()
    cached_action = cache(action)

    def wrapper() -> Result:
        with lock:
            return cached_action()

    return wrapper


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as per-model or per-column metrics."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
