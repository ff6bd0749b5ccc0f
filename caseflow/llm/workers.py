"""Helpers for running this package's Python code on the executors."""

import io
import threading
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.words import batch_slices
from caseflow.storage.files import write_bytes
from caseflow.storage.workspace import create_unique_path

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = f"{_PACKAGE.name}-code.zip"

_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to the executors once per application, so it doesn't have to be installed there."""
    sc = spark.sparkContext
    with _shipping_lock:
        if _PACKAGE.is_dir() and not any(
            path.endswith(_ARCHIVE) for path in sc.listFiles
        ):
            archive_path = f"{create_unique_path(spark, 'code')}/{_ARCHIVE}"
            write_bytes(spark, archive_path, _zip_sources())
            sc.addPyFile(archive_path)


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Apply ``func`` to ``text`` and ``extra_cols`` as an Arrow UDF.

    The function receives a few megabytes of text per call, regardless of Spark's batch size. Null
    text is replaced with an empty string, and invalid UTF-8 bytes with U+FFFD.
    """
    ship_package(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[rows] for column in columns))
                for rows in batch_slices(columns[0])
            ]
        )

    return F.arrow_udf(apply_in_slices, return_type)(
        F.make_valid_utf8(F.coalesce(text, F.lit(""))), *extra_cols
    )


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
