"""Helpers for creating a Spark session and sharing it between concurrent actions."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Whole-stage codegen fuses a stage's operators into one Java method. For full-width listings or long chains of
# geometry expressions, that method is too large to JIT-compile and runs several times slower than unfused operators.
CODEGEN_LIMITS = {
    "spark.sql.codegen.maxFields": "60",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_settings_lock = threading.Lock()
_open_blocks: Counter[tuple[SparkSession, str]] = Counter()
_previous_settings: dict[tuple[SparkSession, str], str | None] = {}


def create_session(
    name: str = "rentloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and ``spark.checkpoint.dir`` come from the deployment."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every expression slows query planning for wide tables.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **CODEGEN_LIMITS,
    }
    return (
        SparkSession.builder.appName(name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings for the duration of the context.

    Contexts may overlap across threads, so each key is reference-counted: the first context to enter sets its
    value, and the last to exit restores the original.
    """
    with _settings_lock:
        for key, value in settings.items():
            if not _open_blocks[spark, key]:
                _previous_settings[spark, key] = spark.conf.get(key, None)
                spark.conf.set(key, value)
            _open_blocks[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                _open_blocks[spark, key] -= 1
                if not _open_blocks[spark, key]:
                    del _open_blocks[spark, key]
                    if (previous_value := _previous_settings.pop((spark, key))) is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, previous_value)


def apply_codegen_limits(spark: SparkSession) -> AbstractContextManager:
    """Return a context that applies ``CODEGEN_LIMITS`` without overriding values already set on the session."""
    return session_settings(
        spark,
        {
            key: spark.conf.get(key, None) or value
            for key, value in CODEGEN_LIMITS.items()
        },
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], parallelism: int = 8
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order.

    The actions inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
