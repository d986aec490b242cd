"""Structured Streaming over beacon records.

The same DataFrame transforms as the batch jobs run on a stream of bus
records. Sources are the message bus (Kafka) in production and a folder of
record files offline; both give the envelope columns. Windowed counts use a
watermark on the record time so closed windows leave the state store, and
every query keeps its own checkpoint so a restart resumes from saved offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tvpulse.operators import metrics
from tvpulse.operators.parse import DEFAULT_FIELDS, wide_events
from tvpulse.sinks.serving import ServingTable
from tvpulse.sources.configs import JobConfig
from tvpulse.sources.ip_ranges import RangeTable
from tvpulse.sources.tables import ENVELOPE_SCHEMA

WATERMARK = "1 minute"


def bus_options(config: JobConfig, starting: str = "latest", max_per_trigger: int | None = None, min_partitions: int | None = None) -> dict[str, str]:
    """Reader options for the brokers, topics and consumer group of a job's configuration row."""
    options = {
        "kafka.bootstrap.servers": ",".join(config.broker_list),
        "subscribe": ",".join(config.topics),
        "startingOffsets": starting,
        "groupIdPrefix": config.group_id,
        "maxOffsetsPerTrigger": max_per_trigger,
        "minPartitions": min_partitions,
    }
    return {name: str(value) for name, value in options.items() if value}


def bus_stream(spark: SparkSession, config: JobConfig, **limits) -> DataFrame:
    """Records of the configured topics from the bus; ``limits`` as for :func:`bus_options`."""
    return spark.readStream.format("kafka").options(**bus_options(config, **limits)).load()


def file_stream(
    spark: SparkSession,
    folder: str,
    name_glob: str = "*.parquet",
    topics: Sequence[str] | None = None,
    max_files: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Envelope records from Parquet files arriving in ``folder``.

    Files are taken oldest first; ``max_files`` caps files per micro-batch.
    Only records of ``topics`` are kept when given. ``min_partitions``
    spreads each micro-batch over that many tasks before parsing, for feeds
    that arrive as few, large files (the bus source's ``minPartitions``
    plays the same role).
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("pathGlobFilter", name_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    df = reader.parquet(folder)
    if topics is not None:
        df = df.where(F.col("topic").isin(*topics))
    if min_partitions:
        df = df.repartition(min_partitions)
    return df


def wide_stream(
    records: DataFrame,
    ranges: RangeTable | None,
    fields: Sequence[str] = DEFAULT_FIELDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Parsed, located wide events with ``status`` and a watermark on ``eventtime``.

    The watermark is declared on the raw records, below the parse, so every
    record advances it. Declared on the wide table, Spark would push
    filters such as ``status = 'ok'`` below it and track only the rows that
    pass them.
    """
    return wide_events(
        with_watermark(records), ranges, fields, keep_status=True, carry=carry, status_fields=DEFAULT_FIELDS
    )


def with_watermark(records: DataFrame) -> DataFrame:
    """Records with the one-minute watermark on their bus time."""
    return records.withWatermark("timestamp", WATERMARK)


def run_available(
    df: DataFrame,
    checkpoint: str,
    mode: str = "append",
    batch_fn: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None,
    fmt: str = "parquet",
    query_name: str | None = None,
) -> StreamingQuery:
    """Process everything available now, then stop; raises if the query failed."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format(fmt)
        if path:
            writer = writer.option("path", path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def print_rows(batch: DataFrame) -> None:
    """Print every row, fetching one partition at a time."""
    print(*batch.columns, sep="\t")
    for row in batch.toLocalIterator():
        print(*row, sep="\t")


def batch_folder_writer(root: str, show: bool = False) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: overwrite ``root/batch=<id>`` (idempotent on replay).

    With ``show`` the rows are also printed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{root}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        if show:
            print_rows(batch.sparkSession.read.schema(batch.schema).parquet(path))

    return write


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Rows of all batch folders with their ``batch``; none when no batch was written."""
    dated = StructType([*schema.fields, StructField("batch", LongType())])
    try:
        return spark.read.schema(dated).option("basePath", root).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], dated)


def last_emitted(spark: SparkSession, root: str, key: Sequence[str], schema_from: DataFrame) -> DataFrame:
    """Final value per key from update-mode batch folders: the latest batch wins."""
    emitted = read_batches(spark, root, schema_from.schema)
    newest = F.max("batch").over(Window.partitionBy(*key))
    latest = emitted.withColumn("__newest", newest).where(F.col("batch") == F.col("__newest"))
    return latest.select(*schema_from.columns)


def upsert_writer(table: ServingTable) -> Callable[[DataFrame, int], None]:
    """foreachBatch body merging each batch's running totals into ``table``.

    The stream must be the table's only writer after its creation: writes are
    numbered by batch, so a repeated batch replaces its earlier try.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id + 1)

    return merge


def active_counts_stream(wide: DataFrame) -> DataFrame:
    return metrics.active_by_app(wide)


def active_users_stream(wide: DataFrame) -> DataFrame:
    """Distinct devices per app in five-minute windows sliding by one minute.

    Streams cannot count distinct values directly, so rows are first
    de-duplicated per window, app and device (state evicted once the window
    closes), then counted.
    """
    rows = wide.where((F.col("status") == "ok") & (F.col("uuid") != "-")).select(
        F.window("eventtime", "5 minutes", "1 minute").alias("w"), "appkey", "uuid"
    )
    firsts = rows.dropDuplicates(["w", "appkey", "uuid"])
    counted = firsts.groupBy("w", "appkey").agg(F.count(F.lit(1)).alias("users"))
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "appkey", "users"
    )


def kept_rows_stream(wide: DataFrame) -> DataFrame:
    """Rows that survive the watermark, as counts of identical records.

    The one-minute window of each row is state keyed by the record identity,
    so a row whose window already closed is dropped and reported by the
    state operator.
    """
    return wide.groupBy(
        F.window("eventtime", "1 minute").alias("w"),
        "topic",
        "partition",
        "offset",
        F.unix_micros("eventtime").alias("event_us"),
    ).agg(F.count(F.lit(1)).alias("copies"))


def dropped_as_late(received: DataFrame, time: str, kept: DataFrame, copies: str) -> int:
    """Rows of ``received`` that the watermark dropped, repeats counted one by one.

    ``kept`` counts the surviving rows in ``copies``. The stream's own metric counts
    groups of equal rows, and its progress log forgets older batches.
    """
    return received.where(F.col(time).isNotNull()).count() - (kept.agg(F.sum(copies)).first()[0] or 0)
