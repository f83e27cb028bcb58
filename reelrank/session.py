"""SparkSession setup for the CLI. Library functions accept any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle before the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Schedule training tasks near cached user partitions rather than movie shuffle output.
    "spark.shuffle.reduceLocality.enabled": "false",
    # Jobs repeat many stages; a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unix domain sockets reduce the latency of every task that runs an Arrow UDF.
    "spark.python.unix.domain.socket.enabled": "true",
    # Recording the Python call site of every column slows down planning in iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("reelrank").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
