"""Parse delivery lines as files of lines arrive, each line exactly once across restarts.

The source is a folder of Parquet files of ``(file_name, line_no, line)``
rows.  The stream's checkpoint records which source files each micro-batch
took and the Parquet file sink commits each micro-batch in its metadata log,
so a stopped stream restarted on the same checkpoint resumes after the last
committed batch: no line is lost and none is written twice.  Readers of the
sink folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from varejo.config import FeedConfig
from varejo.schemas import FEED_LINES_SCHEMA, RAW_FIELDS
from varejo.sources.delimited import parse_lines


PARSED_SCHEMA = "file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in RAW_FIELDS)


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """A streaming DataFrame of delivery lines from Parquet files under ``source``."""
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def parsed_line_stream(lines: DataFrame, feed: FeedConfig) -> DataFrame:
    """File name, line number and the 18 raw fields of every streamed line."""
    return parse_lines(lines, feed, keep=("file_name", "line_no"))


def start_line_parser(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    feed: FeedConfig,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> StreamingQuery:
    """Start the parser writing Parquet to ``sink``; ``available_now`` processes what is there and stops."""
    parsed = parsed_line_stream(line_stream(spark, source, max_files_per_trigger, glob), feed)
    writer = parsed.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def parse_available_lines(
    spark: SparkSession, source: str, sink: str, checkpoint: str, feed: FeedConfig, glob: str | None = None
) -> DataFrame:
    """Process every line not yet processed, wait for it, and return everything parsed so far."""
    query = start_line_parser(spark, source, sink, checkpoint, feed, available_now=True, glob=glob)
    query.awaitTermination()
    return spark.read.schema(PARSED_SCHEMA).parquet(sink)
