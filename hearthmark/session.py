"""SparkSession builder with recommended defaults. The jobs also run on any other session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # An experiment runs hundreds of short queries over wide rows, so enlarge the codegen cache and
    # reduce the overhead of plan descriptions and call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with ``overrides`` applied to the default config."""
    conf = (
        SparkConf()
        .setAppName("hearthmark")
        .setAll(list((DEFAULT_SPARK_CONF | (overrides or {})).items()))
    )
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.config(conf=conf).getOrCreate()
    )
