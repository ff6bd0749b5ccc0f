"""Spark session setup and tuning. The startup settings don't affect job results."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

Job = Callable[..., DataFrame]

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The rules lowercase every movement. On accented text the JVM does that several times faster than ICU.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Also the minimum file split size. Stored JSON decompresses tenfold and is expensive to parse, so small splits help.
    "spark.sql.files.openCostInBytes": "256k",
    # Lets Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their generated code; caching it avoids repeated compilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resource settings are left to ``spark-submit`` unless given here."""
    builder = SparkSession.builder.appName("caseflow").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark config value for the duration of the block, unless it is already set on the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def resolve_with_settings(
    df: DataFrame,
    settings: Mapping[str, str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``transform(df)``, resolving its expressions in a cloned session with ``settings`` applied."""
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )
    return _transfer_to_session(
        transform(_transfer_to_session(df, cloned_session)), spark
    )


def _transfer_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
