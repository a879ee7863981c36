"""Build a SparkSession with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # Row-level lookup joins rely on adaptive query execution for skewed keys; see operators.joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Jobs run dozens of short queries for every day or batch. To reduce per-query overhead, reuse
    # generated code, keep plan descriptions brief and skip capturing each column's Python call site.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillsweep",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start or join a session. Cluster sizing and `spark.checkpoint.dir` are left to the site."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONFIG, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
