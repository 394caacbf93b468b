"""Reading input tables and storing intermediate ones."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tickflow.session import fresh_folder, session_settings

#: A stored table is read instead of its plan, so shuffle files can go once it is written.  Batches for
#: Python are limited by bytes, so a worker's memory doesn't depend on how long texts are.
WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    What follows starts from the files, so a lost executor costs no
    recomputation of ``df`` and several readers share one computation.
    """
    path = fresh_folder(df.sparkSession, name)
    if (made := _made.get()) is not None:
        made.append(path)
    with session_settings(df.sparkSession, WRITING):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_result(make: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store what ``make`` returns and remove the tables that were stored on the way to it."""

    @wraps(make)
    def run(*args, **kwargs) -> DataFrame:
        outer, inner = _made.get(), []
        token = _made.set(inner)
        result = spark = None
        try:
            df = make(*args, **kwargs)
            spark = df.sparkSession
            result = store(df, make.__name__)
        finally:
            _made.reset(token)
            kept = inner.pop() if result is not None else None
            for path in inner:
                _remove(spark or SparkSession.active(), path)
        if outer is not None:
            outer.append(kept)
        return result

    return run


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
