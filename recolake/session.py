"""Spark session setup for the CLI, with helpers for scoped settings and concurrent jobs."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results; the library works with any session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_scopes: dict[SparkSession, tuple[int, ExitStack]] = {}
_active_scopes_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the spark-submit value applies."""
    builder = SparkSession.builder.appName("recolake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each job's shuffle files as soon as the job finishes.

    Otherwise, shuffle files accumulate until the driver runs garbage collection. Scopes are
    reference-counted and may overlap across threads; the last to exit restores the setting.
    """
    with _active_scopes_lock:
        ref_count, exit_stack = _active_scopes.get(spark, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(
                session_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})
            )
        _active_scopes[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _active_scopes_lock:
            ref_count, exit_stack = _active_scopes.pop(spark)
            if ref_count > 1:
                _active_scopes[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def run_concurrently(spark: SparkSession, job: Callable, arguments: Iterable) -> list:
    """Run `job` on each argument in a thread pool to make use of otherwise idle executors."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), arg) for arg in arguments
        ]
    return [future.result() for future in futures]
