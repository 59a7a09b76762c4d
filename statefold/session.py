"""SparkSession setup for running the jobs directly. The library also accepts any other session."""

import os
import tempfile
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from statefold.staging import LOCAL_FOLDER_VARIABLE

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has the min/max statistics needed for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column takes longer than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_OVERRIDE_LOCK = threading.RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; master and resources come from spark-submit or ``settings``."""
    enable_local_folder_fallback()
    merged_settings = {**SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("statefold")
        .config(map=merged_settings)
        .getOrCreate()
    )


def enable_local_folder_fallback() -> None:
    """Let single-machine sessions without ``spark.checkpoint.dir`` use the temporary folder."""
    os.environ.setdefault(
        LOCAL_FOLDER_VARIABLE, Path(tempfile.gettempdir(), "statefold").as_uri()
    )


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, object], *, only_unset: bool = False
) -> Iterator[None]:
    """Temporarily override session settings that have no per-operation option in Spark.

    A lock is held for the whole block, so only one thread can override settings at a time.
    """
    with _OVERRIDE_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            if original_settings[key] is None or not only_unset:
                spark.conf.set(key, str(value))
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
