"""SparkSession builder with defaults tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One job generates several hundred classes; the default cache size of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let stages that differ only in their codegen stage ID share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # With a class loader per session, every class name in generated code is first looked up remotely.
    "spark.sql.artifact.isolation.enabled": "false",
    # Each AQE update renders the whole plan for listeners; simple mode is faster to render.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``DEFAULTS`` overridden by ``conf``. If ``master`` is omitted, spark-submit sets it."""
    spark_conf = (
        SparkConf()
        .setAppName("motecast")
        .setAll(list({**DEFAULTS, **(conf or {})}.items()))
    )
    if master:
        spark_conf.setMaster(master)
    return SparkSession.builder.config(conf=spark_conf).getOrCreate()
