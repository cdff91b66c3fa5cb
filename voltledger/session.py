"""Spark session setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
}


def get_spark_session() -> SparkSession:
    """Return a session with ``DEFAULT_SPARK_CONF``; cluster and ``spark-submit`` settings override it."""
    spark = SparkSession.builder.appName("voltledger").getOrCreate()
    existing_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SPARK_CONF.items():
        if not existing_conf.contains(key):
            spark.conf.set(key, value)
    return spark
