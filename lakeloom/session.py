"""Spark session setup for the CLI. The jobs themselves run on any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    # Recording the Python call site of every column expression nearly doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Settings that apply unless overridden by the cluster, ``spark-submit`` or the caller.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Skew join optimization is worthwhile even when it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Most jobs begin with the same stages. This lets them reuse the generated, JIT-compiled classes.
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName("lakeloom")
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
