"""Score QR scan requests as they arrive (Structured Streaming).

Requests are read as a file stream.  Retried scans repeat a request id with
a later arrival time, however much later; every id seen is kept as state on
the executors' disks, with a log of its changes in the checkpoint, so that
memory does not grow with the stream.  Each request is then joined with static lookups (holidays, segment support of training rides),
scored by the deployed models, and appended to a Parquet sink.  The file
sink and the checkpoint together make the output exactly-once: a restart
resumes from the last committed batch, neither losing nor repeating
requests.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatcast.functions import columns as C
from seatcast.functions.broadcast import sized_broadcast
from seatcast.operators import taps as TP
from seatcast.plans.serving import score_requests
from seatcast.sources.tables import SCAN_REQUESTS


def request_stream(spark: SparkSession, folder: str, pattern: str = "scan_requests*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Scan requests arriving in ``folder`` as Parquet files, or as folders of such files."""
    reader = spark.readStream.schema(SCAN_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Braces make any name a pattern; a plain path would have to be a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")


def unique_requests(requests: DataFrame) -> DataFrame:
    """Each request once, however late it or its retries arrive.

    There is no watermark, as that would drop late requests.  The state holds every
    request id; :func:`start_request_scoring` keeps it on disk.
    """
    return requests.dropDuplicates(["request_id"])


def scored_request_stream(requests: DataFrame, holidays: DataFrame, support: DataFrame,
                          model_a: PipelineModel, model_b: PipelineModel) -> DataFrame:
    """Streaming (request_id, proba, seconds, support, risk_level)."""
    rows = (unique_requests(requests).withColumn("weekday", C.weekday_label("board_datetime"))
            .withColumn("hour", F.hour("board_datetime").cast("tinyint"))
            .withColumn("board_date", F.to_date("board_datetime")))
    rows = TP.with_holiday(rows, holidays, "board_date")
    return score_requests(rows, model_a, model_b, sized_broadcast(support))


# State in RocksDB, of which a checkpoint only stores what changed.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for queries started inside; each query keeps those it started with."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_request_scoring(scored: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Append scored requests to a Parquet sink with checkpointed progress.

    ``available_now`` processes what has arrived and stops (for scheduled
    runs); otherwise the query runs on a processing-time trigger.
    """
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    with settings(scored.sparkSession, DISK_STATE):
        return writer.start(sink)
