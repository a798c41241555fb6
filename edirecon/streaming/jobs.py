"""Structured Streaming forms of the two import jobs.

The raw file rows are read as a stream with an explicit schema. Each file
version enters the job once (``dropDuplicatesWithinWatermark`` on the version
key, kept in the checkpointed state store for a retention period after the
version arrived), and every micro-batch is
one run of the batch job (see :mod:`edirecon.plans.jobs`) inside
``foreachBatch``:

* all effects of the micro-batch are appended under a run id of their own and
  the ledger is written after them;
* the micro-batch commits last, tagged with the stream id and epoch;
* an epoch that is replayed after a restart and was already committed is
  skipped, and an epoch interrupted before its commit is simply run again
  (its earlier partial writes were never committed, so they stay invisible).

Files with an error are recorded once by the stream; retrying them is the work
of the next batch run, which sees them as pending.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edirecon.operators.landed import VERSION_KEY
from edirecon.plans.jobs import ImportJob, JobInputs
from edirecon.plans.warehouse import new_run_id
from edirecon.sources.tables import RAW_FILE_SCHEMA


# How long a file version is remembered by a stream after it arrived. A copy
# landing within this time is ignored by the stream itself; a later copy of a
# handled version is still skipped through the ledger.
DEDUPE_RETENTION = "30 days"

# By default a stream ends with a batch without rows, only to forget expired versions. It goes through the state of all
# versions again; the next batch with rows does the same on its way.
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def once_per_version(stream: DataFrame, retention: str = DEDUPE_RETENTION) -> DataFrame:
    """Each file version of a stream once, with state kept for ``retention`` after arrival.

    The watermark is on the arrival time, not on the file's own time, so a
    file landing days after it was written is never dropped as late; only the
    memory of versions expires, which keeps the state bounded.
    """
    return (stream.withColumn("_arrived_at", F.current_timestamp())
            .withWatermark("_arrived_at", retention)
            .dropDuplicatesWithinWatermark(VERSION_KEY)
            .drop("_arrived_at"))


def raw_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw file rows from a parquet table (a folder, or a single file)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(RAW_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        return reader.option("pathGlobFilter", path.getName()).parquet(str(path.getParent()))
    return reader.parquet(location)


class JobStream:
    """Runs ``job`` on every micro-batch of a raw-file stream."""

    def __init__(self, job: ImportJob, inputs: JobInputs, stream_id: str):
        self.job = job
        self.inputs = inputs
        self.stream_id = stream_id

    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        warehouse = self.job.warehouse
        if warehouse.is_committed(self.stream_id, epoch):
            self.job.deliver(self.inputs.folders)
            return
        # the run reads its input several times, and each reading of the batch itself would de-duplicate the stream again
        location = warehouse.path(f"_batches/{new_run_id(f'{self.stream_id}-e{epoch}')}")
        batch.write.parquet(location)
        staged = self.job.spark.read.schema(batch.schema).parquet(location)
        if not staged.isEmpty():  # all rows of a batch may be copies of earlier ones
            self.job.complete(replace(self.inputs, raw=staged), stream_id=self.stream_id, epoch=epoch, small_input=True)

    def start(self, raw: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Start the stream over ``raw`` (a streaming DataFrame of raw file rows)."""
        selected = once_per_version(self.job.select_raw(raw, self.inputs.folders))
        writer = (selected.writeStream.queryName(f"{self.stream_id}-{uuid.uuid4().hex[:8]}")
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(self.process_batch))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        conf = self.job.spark.conf
        before = conf.get(EMPTY_BATCHES)
        conf.set(EMPTY_BATCHES, "false")
        try:
            return writer.start()  # the stream keeps the settings it starts with
        finally:
            conf.set(EMPTY_BATCHES, before)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to drain; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")
