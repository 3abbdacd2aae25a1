"""SparkSession factories for the CLI and local development. Jobs work with any session."""

from pyspark.sql import SparkSession

# Applied unless already set by `spark-submit` or the cluster defaults.
RECOMMENDED_SETTINGS = {
    # Allow broadcasting per-product statistics to avoid shuffling the source rows.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Optimize a skewed join even when it is followed by an aggregation on the same keys.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_session() -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from `spark-submit`."""
    spark = SparkSession.builder.appName("tradewind").getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, memory: str = "3g") -> SparkSession:
    """Get or create a local session with error-only logging and one shuffle partition per core."""
    settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = SparkSession.builder.appName("tradewind").config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
