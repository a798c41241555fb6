"""Session settings the jobs are designed for.

None of them is needed for correct results; they matter at scale:

* adaptive execution re-plans joins and aggregations from runtime sizes,
  coalesces small shuffle partitions and splits skewed join partitions (one
  standing order can carry a tenth of all status reports);
* the RocksDB state store keeps streaming de-duplication and current-state
  aggregations off the JVM heap;
* ``spark.checkpoint.dir`` must name a shared folder: job outputs, staged
  tables and stream checkpoints are written below it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.showConsoleProgress": "false",
}


def configure(builder: SparkSession.Builder, checkpoint_dir: str | None = None) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder.

    Settings given to the builder after this call take precedence.
    """
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder
