"""Build a Spark session with the recommended settings. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The four ICD revisions, and each iteration of a loop, generate the same code, so this lets Spark compile it once.
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Values from ``settings`` or ``spark-submit`` override the recommended settings."""
    spark = (
        SparkSession.builder.appName("ratebook")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark
