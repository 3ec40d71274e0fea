"""SparkSession factory with the recommended configuration. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Start or join a session. Master, memory and `spark.checkpoint.dir` come from `settings` or `spark-submit`."""
    return (
        SparkSession.builder.appName("touchline")
        .config(map={**_DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )
