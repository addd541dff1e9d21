"""Where standing jobs keep what they have seen."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_disk_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state lies in RocksDB on disk, so that it may outgrow the executors' memory.

    A query keeps the settings it was started with; the session gets its own back.
    """
    before = spark.conf.get(STORE_SETTING)
    spark.conf.set(STORE_SETTING, DISK_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.set(STORE_SETTING, before)
