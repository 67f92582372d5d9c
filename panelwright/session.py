"""Spark session configuration and the shared directory that jobs can write to."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Dates are derived from timestamps in UTC, and joins rely on adaptive query execution to handle skewed keys.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Performance-only defaults; values already set on the session take precedence.
PREFERRED_SETTINGS = {
    # Skew is detected by compressed size, and duplicate rows compress far better than typical rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Enables predicate pushdown, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Wide tables generate methods too large for the JVM to JIT-compile; this limit makes Spark split them instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Allows a write to split rows between two tables without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

# These can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# In-memory data can be this many times larger than Spark's estimate based on Parquet file size.
PARQUET_EXPANSION = 32

_ESTIMATED_BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
_MEASURED_BROADCAST_LIMIT = "spark.sql.adaptive.autoBroadcastJoinThreshold"

# Maps each session to its number of active ``cautious_broadcasts`` contexts and its original thresholds.
_broadcast_limit_overrides: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}
_broadcast_limit_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the one passed to ``spark-submit``."""
    options = {**STARTUP_SETTINGS, **(settings or {}), **REQUIRED_SETTINGS}
    builder = SparkSession.builder.appName("panelwright").config(map=options)
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings and preferred defaults to any existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    set_defaults(spark, PREFERRED_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def cautious_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the broadcast threshold to account for data being larger in memory than on disk.

    A table that is only small on disk is shuffled, but is still broadcast if its runtime size is within the threshold.
    Contexts may overlap; the last one to exit restores the session's original settings.
    """
    with _broadcast_limit_lock:
        ref_count, original_limits = _broadcast_limit_overrides.get(spark) or (
            0,
            _lower_broadcast_limit(spark),
        )
        _broadcast_limit_overrides[spark] = ref_count + 1, original_limits
    try:
        yield
    finally:
        with _broadcast_limit_lock:
            ref_count, original_limits = _broadcast_limit_overrides.pop(spark)
            if ref_count > 1:
                _broadcast_limit_overrides[spark] = ref_count - 1, original_limits
            else:
                for key in original_limits:
                    spark.conf.unset(key)
                set_defaults(
                    spark,
                    {
                        key: value
                        for key, value in original_limits.items()
                        if value is not None
                    },
                )


def _lower_broadcast_limit(spark: SparkSession) -> dict[str, str | None]:
    """Lower only the estimate-based broadcast threshold, and return the original values of both thresholds."""
    originals = {
        key: spark.conf.get(key, None)
        for key in (_ESTIMATED_BROADCAST_LIMIT, _MEASURED_BROADCAST_LIMIT)
    }
    limit = spark.conf.get(_ESTIMATED_BROADCAST_LIMIT)
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", limit.lower()).groups()
    set_defaults(spark, {_MEASURED_BROADCAST_LIMIT: limit})
    spark.conf.set(
        _ESTIMATED_BROADCAST_LIMIT,
        int(number) * 1024 ** "bkmgtp".index(unit or "b") // PARQUET_EXPANSION,
    )
    return originals


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as ``spark.checkpoint.dir`` names it.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelwright-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{shared_folder(spark)}/panelwright/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
