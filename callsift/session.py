"""Build a Spark session with the settings that the jobs are tuned for."""

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.app.name": "callsift",
    "spark.ui.enabled": "false",
    # Batches and passes reuse their plans, and a full harvest alone compiles more than the default of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing a Python call site for every column operation makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Applied only when not already set in the cluster configuration.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # One link can appear on a third of all cards, so split skewed joins even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Size estimates ignore exploded arrays, so keep the static threshold low. AQE's runtime sizes get the usual limit.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Streaming state holds every capture and link seen so far, which is too large to keep on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. `settings` override all other configuration."""
    spark = SparkSession.builder.config(
        map=STARTUP_SETTINGS | (settings or {})
    ).getOrCreate()
    for name in DEFAULT_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(name, DEFAULT_SETTINGS[name])
    return spark
