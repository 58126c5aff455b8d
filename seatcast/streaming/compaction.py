"""Append daily roster deliveries to the compacted table as they arrive.

The roster is read as a file stream, narrowed to the modelling columns and
appended to a month-partitioned Parquet table.  The file sink commits each
batch atomically with its checkpoint, so a restart neither loses nor
repeats input rows, and repeated rows inside the input are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seatcast.operators.roster import compaction_columns
from seatcast.sources.tables import ROSTER


def roster_stream(spark: SparkSession, folder: str, pattern: str = "roster*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Roster rows arriving in ``folder`` as Parquet files, or as folders of such files."""
    reader = spark.readStream.schema(ROSTER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Braces make any name a pattern; a plain path would have to be a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")


def start_compaction(roster: DataFrame, table: str, checkpoint: str,
                     available_now: bool = True, interval: str = "10 minutes") -> StreamingQuery:
    """Append narrowed roster rows to ``table``, partitioned by month."""
    writer = (compaction_columns(roster).writeStream.format("parquet").outputMode("append")
              .partitionBy("month").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(table)
