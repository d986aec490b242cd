"""Named streaming jobs over the beacon records of a base folder.

Offline, the bus is a folder of record files read as a file stream; each job
runs with ``availableNow`` (everything present, then stop) and returns what
it emitted, read back from its sink. Jobs that demonstrate restarts stage the
input in two time-ordered halves and restart from the checkpoint in between.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tvpulse.operators import metrics, registry
from tvpulse.operators.formats import get_format
from tvpulse.operators.parse import DEFAULT_FIELDS, wide_events
from tvpulse.plans.jobs import MAIN_JOB, active_store, position_store, ranges
from tvpulse.sinks.landing import land_micro_batch, read_landed, reject_rows, status_counts, write_status_counts
from tvpulse.sinks.merged import MergedTable
from tvpulse.sinks.workspace import new_workdir
from tvpulse.sources import tables as T
from tvpulse.sources.configs import load_config
from tvpulse.sources.ip_ranges import RangeTable
from tvpulse.streaming import beacons as S
from tvpulse.streaming.fleet import run_fleet
from tvpulse.streaming.health import HealthTable, counted_input, state_health
from tvpulse.streaming.replay import stage_capped, stage_halves
from tvpulse.streaming.viewing import finished_sessions, views_with_plays

SOURCE_JOB = "TvBeacon1"
REPLAY_CAP = 50_000
ENVELOPE_FILE = f"{T.ENVELOPES}.parquet"


def _tasks(records: DataFrame) -> int | None:
    """Tasks to spread each micro-batch over: all slots for a feed of fewer splits, else its own splits."""
    slots = records.sparkSession.sparkContext.defaultParallelism
    return slots if records.rdd.getNumPartitions() < slots else None


def _records(spark: SparkSession, base: str, topics=None) -> DataFrame:
    return S.file_stream(spark, base, ENVELOPE_FILE, topics, min_partitions=_tasks(T.read_envelopes(spark, base)))


def _read(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path)


def _published(spark: SparkSession, result: DataFrame, work: str) -> DataFrame:
    """Append what ``result`` publishes from the records available now to the table under ``work``, and read it."""
    S.run_available(result, f"{work}/checkpoint", "append", path=f"{work}/out")
    return _read(spark, f"{work}/out", result)


def _append_job(spark: SparkSession, name: str, result: DataFrame) -> DataFrame:
    return _published(spark, result, new_workdir(spark, name))


def _update_job(spark: SparkSession, name: str, result: DataFrame, key: list[str]) -> DataFrame:
    work = new_workdir(spark, name)
    S.run_available(result, f"{work}/checkpoint", "update", batch_fn=S.batch_folder_writer(f"{work}/out"))
    return S.last_emitted(spark, f"{work}/out", key, result)


def stream_source(spark: SparkSession, base: str) -> DataFrame:
    """Records of the configured topics, projected to the four bus columns."""
    cfg = load_config(T.read_table(spark, base, T.CONFIGS), SOURCE_JOB)
    records = _records(spark, base, cfg.topics)
    projected = records.select(
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        "partition", "offset", F.col("timestamp").alias("eventtime"),
    )
    return _append_job(spark, "stream_source", projected)


def stream_late_data(spark: SparkSession, base: str) -> DataFrame:
    """Rows kept by a one-minute watermark, with the number it dropped."""
    work = new_workdir(spark, "stream_late_data")
    wide = S.wide_stream(_records(spark, base), None, ("appkey",))
    kept = S.kept_rows_stream(wide)
    S.run_available(kept, f"{work}/checkpoint", "update", batch_fn=S.batch_folder_writer(f"{work}/out"))
    last = S.last_emitted(spark, f"{work}/out", ["w", "topic", "partition", "offset", "event_us"], kept)
    dropped = S.dropped_as_late(T.read_envelopes(spark, base), "timestamp", last, "copies")
    rows = last.select(
        "partition",
        "offset",
        F.timestamp_micros("event_us").alias("eventtime"),
        F.explode(F.sequence(F.lit(1), "copies")).alias("_c"),
    )
    return rows.select("partition", "offset", "eventtime", F.lit(dropped).cast("bigint").alias("dropped_rows"))


def stream_final_counts(spark: SparkSession, base: str) -> DataFrame:
    wide = S.wide_stream(_records(spark, base), None, ("appkey",))
    return _append_job(spark, "stream_final_counts", S.active_counts_stream(wide))


def stream_running_counts(spark: SparkSession, base: str) -> DataFrame:
    wide = S.wide_stream(_records(spark, base), None, ("appkey",))
    return _update_job(spark, "stream_running_counts", S.active_counts_stream(wide), ["window_start", "appkey"])


def stream_active_users(spark: SparkSession, base: str) -> DataFrame:
    wide = S.wide_stream(_records(spark, base), None, ("appkey", "uuid"))
    return _update_job(spark, "stream_active_users", S.active_users_stream(wide), ["window_start", "appkey"])


def stream_entrance_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Closed five-minute windows ranked as they leave the stream."""
    work = new_workdir(spark, "stream_entrance_ranking")
    wide = S.wide_stream(_records(spark, base), None, ("entrance", "ltype"))
    views = metrics.entrance_views(wide)

    def rank(batch: DataFrame, batch_id: int) -> None:
        metrics.rank_entrances(batch, 3).write.mode("overwrite").parquet(f"{work}/out/batch={batch_id}")

    S.run_available(views, f"{work}/checkpoint", "append", batch_fn=rank)
    like = metrics.rank_entrances(spark.createDataFrame([], views.schema), 3)
    return S.read_batches(spark, f"{work}/out", like.schema).drop("batch")


def sink_console(spark: SparkSession, base: str) -> DataFrame:
    """Final per-app minute counts printed per micro-batch (and kept)."""
    work = new_workdir(spark, "sink_console")
    wide = S.wide_stream(_records(spark, base), None, ("appkey",))
    counts = S.active_counts_stream(wide)
    S.run_available(counts, f"{work}/checkpoint", "append", batch_fn=S.batch_folder_writer(f"{work}/out", show=True))
    return S.last_emitted(spark, f"{work}/out", ["window_start", "appkey"], counts)


def realtime_active_job(spark: SparkSession, base: str) -> DataFrame:
    """The live job: one config row, its topics and format, final minute counts printed."""
    cfg = load_config(T.read_table(spark, base, T.CONFIGS), MAIN_JOB)
    fmt = get_format(cfg.formator)
    rt = ranges(spark, base)
    wide = fmt(S.with_watermark(_records(spark, base, cfg.topics)), rt, cfg.fields)
    counts = metrics.active_by_app(wide)
    work = new_workdir(spark, "realtime_active_job")
    S.run_available(counts, f"{work}/checkpoint", "append", batch_fn=S.batch_folder_writer(f"{work}/out", show=True))
    return S.last_emitted(spark, f"{work}/out", ["window_start", "appkey"], counts)


def _upsert_job(spark: SparkSession, base: str, name: str, table, count_fn) -> DataFrame:
    cfg = load_config(T.read_table(spark, base, T.CONFIGS), MAIN_JOB)
    fmt = get_format(cfg.formator)
    wide = fmt(S.with_watermark(_records(spark, base, cfg.topics)), ranges(spark, base), cfg.fields)
    counts = count_fn(wide)
    work = new_workdir(spark, name)
    S.run_available(counts, f"{work}/checkpoint", "update", batch_fn=S.upsert_writer(table))
    return table.read()


def realtime_active_upsert_job(spark: SparkSession, base: str) -> DataFrame:
    return _upsert_job(spark, base, "realtime_active_upsert_job", active_store(spark, base), metrics.active_by_app)


def realtime_geo_upsert_job(spark: SparkSession, base: str) -> DataFrame:
    return _upsert_job(spark, base, "realtime_geo_upsert_job", position_store(spark, base), metrics.geo_distribution)


def stream_resume(spark: SparkSession, base: str) -> DataFrame:
    """Upsert stream stopped after the first half of the input and resumed from its checkpoint."""
    work = new_workdir(spark, "stream_resume")
    table = active_store(spark, base)
    halves = stage_halves(spark, T.read_envelopes(spark, base), f"{work}/source")
    for write_half in halves:
        write_half()
        records = S.file_stream(spark, f"{work}/source", min_partitions=_tasks(T.read_envelopes(spark, base)))
        counts = S.active_counts_stream(S.wide_stream(records, None, ("appkey",)))
        S.run_available(counts, f"{work}/checkpoint", "update", batch_fn=S.upsert_writer(table))
    return table.read()


def stream_parse_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records of each micro-batch, and its records per status, across a restart."""
    work = new_workdir(spark, "stream_parse_rejects")
    halves = stage_halves(spark, T.read_envelopes(spark, base), f"{work}/source")
    rt = ranges(spark, base)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        counts = Observation()
        reject_rows(batch.observe(counts, *status_counts())).write.mode("overwrite").parquet(f"{work}/quarantine/batch={batch_id}")
        write_status_counts(spark, counts, f"{work}/statuses/batch={batch_id}")

    for write_half in halves:
        write_half()
        wide = S.wide_stream(S.file_stream(spark, f"{work}/source", min_partitions=_tasks(T.read_envelopes(spark, base))), rt, carry=("line",))
        S.run_available(wide.select("topic", "partition", "offset", "line", "status"), f"{work}/checkpoint", "append", batch_fn=quarantine)
    return spark.read.parquet(f"{work}/quarantine").drop("batch")


def stream_wide_events_landing(spark: SparkSession, base: str) -> DataFrame:
    """Wide rows landed per micro-batch by day, across a restart, without copies."""
    work = new_workdir(spark, "stream_wide_events_landing")
    halves = stage_halves(spark, T.read_envelopes(spark, base), f"{work}/source")
    rt = ranges(spark, base)

    def land(batch: DataFrame, batch_id: int) -> None:
        land_micro_batch(batch, batch_id, DEFAULT_FIELDS, f"{work}/wide", f"{work}/quarantine")

    for write_half in halves:
        write_half()
        wide = S.wide_stream(S.file_stream(spark, f"{work}/source", min_partitions=_tasks(T.read_envelopes(spark, base))), rt, carry=("line",))
        S.run_available(wide, f"{work}/checkpoint", "append", batch_fn=land)
    landed = read_landed(spark, f"{work}/wide", batched=True)
    return landed.select(*DEFAULT_FIELDS, "partition", "offset", "eventtime", "event_date")


def stream_replay(spark: SparkSession, base: str) -> DataFrame:
    """Replay from the earliest record, at most ``REPLAY_CAP`` records per micro-batch."""
    work = new_workdir(spark, "stream_replay")
    stage_capped(spark, T.read_envelopes(spark, base), f"{work}/source", REPLAY_CAP)
    records = S.file_stream(spark, f"{work}/source", max_files=1)
    projected = records.select(
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        "partition", "offset", F.col("timestamp").alias("eventtime"),
    )

    def tag(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{work}/out/batch={batch_id}"
        )

    S.run_available(projected, f"{work}/checkpoint", "append", batch_fn=tag)
    out = spark.read.option("basePath", f"{work}/out").parquet(f"{work}/out")
    return out.select("value", "partition", "offset", "eventtime", "batch_id")


def configured_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """One config row drives a shared landing query and two concurrent count queries.

    The wide table is parsed once by the landing query into a file table; the
    per-app and regional upsert queries both stream from it, each with its own
    checkpoint, and run side by side. Their tables carry the name that the
    configuration gives. A further run with the same ``root`` goes on where the last
    one stopped; without it, the job starts from the stored counts in a new folder.
    """
    cfg = load_config(T.read_table(spark, base, T.CONFIGS), MAIN_JOB)
    fmt = get_format(cfg.formator)
    work = root or new_workdir(spark, "configured_job")
    wide = fmt(_records(spark, base, cfg.topics), ranges(spark, base), cfg.fields)
    S.run_available(wide, f"{work}/landing_checkpoint", "append", path=f"{work}/wide")

    shared = spark.readStream.schema(wide.schema).parquet(f"{work}/wide").withWatermark("eventtime", S.WATERMARK)
    stored = f"{work}/tables/{quote(cfg.table_name or cfg.streaming_key, safe='')}"
    active, position = active_store(spark, base, f"{stored}_active"), position_store(spark, base, f"{stored}_position")
    queries = []
    try:
        for name, table, count_fn in (("active", active, metrics.active_by_app), ("position", position, metrics.geo_distribution)):
            writer = count_fn(shared).writeStream.outputMode("update").option("checkpointLocation", f"{work}/{name}_checkpoint")
            queries.append(writer.foreachBatch(S.upsert_writer(table)).trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()  # raises if the query failed
    finally:
        for query in queries:
            query.stop()
    return active.read()


def job_fleet(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Per-minute app counts of every startable job of the configuration table, all run side by side.

    A further run with the same ``root`` goes on where the last one stopped.
    """
    return run_fleet(
        spark,
        T.read_table(spark, base, T.CONFIGS),
        lambda job: _records(spark, base, job.topics),
        ranges(spark, base),
        root or new_workdir(spark, "job_fleet"),
    )


def stream_state_health(spark: SparkSession, base: str) -> DataFrame:
    """Watermark, input and state of each micro-batch of the live counting stream."""
    cfg = load_config(T.read_table(spark, base, T.CONFIGS), MAIN_JOB)
    work = new_workdir(spark, "stream_state_health")
    records = counted_input(_records(spark, base, cfg.topics))
    counts = metrics.active_by_app(get_format(cfg.formator)(S.with_watermark(records), ranges(spark, base), cfg.fields))
    name = f"health {work}"
    health = HealthTable(spark, name, f"{work}/health")
    spark.streams.addListener(health)
    try:
        query = S.run_available(counts, f"{work}/checkpoint", "append", path=f"{work}/out", query_name=name)
        health.finish(query)
    finally:
        spark.streams.removeListener(health)
    return state_health(spark, f"{work}/health")


def merge_devices(spark: SparkSession, records: DataFrame, rt: RangeTable, work: str) -> MergedTable:
    """Merge all records available now into the device registry under ``work``, going on from its last run."""
    table = registry.registry_table(spark, f"{work}/registry")
    fields = ("appkey", "uuid", *registry.REGISTRY_FIELDS)
    wide = wide_events(records, rt, fields, keep_status=True, status_fields=DEFAULT_FIELDS)
    merge = lambda batch, batch_id: table.add(batch, batch_id)
    S.run_available(registry.registry_rows(wide), f"{work}/checkpoint", "append", batch_fn=merge)
    return table


def device_registry_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """First and last contact, client version, network and place of every device per app.

    Each micro-batch is merged into the registry; no record is too late. A further run
    with the same ``root`` goes on where the last one stopped.
    """
    work = root or new_workdir(spark, "device_registry_job")
    return registry.registered_devices(merge_devices(spark, _records(spark, base), ranges(spark, base), work))


def publish_sessions(spark: SparkSession, records: DataFrame, work: str) -> DataFrame:
    """Add the sessions that ended by now to the table under ``work``, going on from its last run."""
    return _published(spark, finished_sessions(S.wide_stream(records, None, ("uuid",))), work)


def live_sessions_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Viewing sessions of all devices, each published once it is over.

    A further run with the same ``root`` goes on where the last one stopped.
    """
    return publish_sessions(spark, _records(spark, base), root or new_workdir(spark, "live_sessions_job"))


def publish_conversions(spark: SparkSession, records: DataFrame, work: str) -> DataFrame:
    """Add the views decided by now to the table under ``work``, going on from its last run."""
    wide = S.wide_stream(records, None, ("appkey", "uuid", "ltype", "entrance"))
    return _published(spark, views_with_plays(wide), work)


def live_conversion_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every content view and when its device went on to play something from the same entrance.

    A further run with the same ``root`` goes on where the last one stopped.
    """
    return publish_conversions(spark, _records(spark, base), root or new_workdir(spark, "live_conversion_job"))
