"""Working directory shared by all executors, for checkpoints and tables without an explicit location."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from caseflow.session import setting
from caseflow.storage.files import temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stager = Callable[[DataFrame], DataFrame]

_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    If the setting is missing, only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(checkpoint_dir or _create_temp_dir())
        return sc.getCheckpointDir()


def create_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Stage ``df`` as compressed Parquet; use instead of :func:`materialize` for large or wide results.

    Later reads benefit from column pruning, and upstream shuffle files are cleaned up as soon as
    the write completes.
    """
    return _stage_to_parquet(df, create_unique_path(df.sparkSession, "stage"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stager]:
    """Yield a function like :func:`stage` whose files are deleted when the context exits."""
    with temporary_folder(spark, get_shared_dir(spark)) as scratch_dir:
        yield lambda df: _stage_to_parquet(df, f"{scratch_dir}/{uuid.uuid4().hex}")


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="caseflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _stage_to_parquet(df: DataFrame, location: str) -> DataFrame:
    spark = df.sparkSession
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(location, compression="zstd")
    return spark.read.schema(df.schema).parquet(location)
