"""SparkSession configuration for CLI jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A hot key (a shared account or popular form) can make up a third of a join's rows. Split
    # skewed partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every build-side partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Use JVM case mappings. Initializing the ICU tables takes seconds on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Streaming queries replan every micro-batch. These settings cache generated code across
    # batches and avoid overhead that only interactive sessions need.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Live tables never evict submissions, so their state must be stored off-heap.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings and any overrides in `conf`."""
    spark_conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll([*{**RECOMMENDED_CONF, **(conf or {})}.items()])
    )
    return SparkSession.builder.config(conf=spark_conf).getOrCreate()
