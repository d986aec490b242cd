"""State and progress of a running stream, one row per micro-batch.

Spark reports each finished micro-batch to a listener, which writes the figures to
a folder of their own: a batch reported again replaces its row, and the table
outlives the stream's own short progress log.
"""

from __future__ import annotations

import threading
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener

from tvpulse.streaming.beacons import read_batches

INPUT = "input"
_STORED = "batch_id long, watermark timestamp, input_rows long, state_rows long, evicted_rows long"
_NEVER = "1970-01-01T00:00:00.000Z"  # Spark's watermark before the first event


def counted_input(records: DataFrame) -> DataFrame:
    """``records`` with their number reported in the progress of each micro-batch."""
    return records.observe(INPUT, F.count(F.lit(1)).alias("rows"))


class HealthTable(StreamingQueryListener):
    """Writes a row for every micro-batch of the query named ``query_name``."""

    def __init__(self, spark: SparkSession, query_name: str, path: str):
        self.spark, self.query_name, self.path = spark, query_name, path
        self.run_id = None
        self.ended = threading.Event()
        self.failure: Exception | None = None

    def onQueryStarted(self, event) -> None:
        if event.name == self.query_name:
            self.run_id = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name != self.query_name:
            return
        at = progress.eventTime.get("watermark", _NEVER)
        counted = progress.observedMetrics.get(INPUT)
        state = progress.stateOperators
        row = (
            progress.batchId,
            None if at == _NEVER else datetime.fromisoformat(at.replace("Z", "+00:00")),
            counted["rows"] if counted else 0,
            sum(op.numRowsTotal for op in state),
            sum(op.numRowsRemoved for op in state),
        )
        try:
            self.spark.createDataFrame([row], _STORED).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/batch={progress.batchId}")
        except Exception as error:  # a listener's errors are only logged; keep it for the waiting job
            self.failure = error

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.ended.set()

    def finish(self, query: StreamingQuery, timeout: float = 300) -> None:
        """Wait until the figures of all micro-batches of the stopped ``query`` are stored."""
        if not self.ended.wait(timeout):
            raise TimeoutError(f"no end reported for stream {self.query_name}")
        if self.failure is not None:
            raise self.failure


def state_health(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows of every micro-batch."""
    like = spark.createDataFrame([], _STORED).schema
    return read_batches(spark, path, like).drop("batch")
