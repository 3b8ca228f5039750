"""Structured Streaming over a landing zone of raw analyzer files.

Files land under ``<landing>/<arrival>/<file_path>``, where ``<arrival>`` is
the landing time written ``yyyyMMdd-HHmmss-ffffff``; the file source picks
each file up once (``binaryFile``, in arrival order) and the checkpoint makes
every query resume after a stop without loss or repeats. Each file arrives
whole, so its header travels with its lines and the parse needs no join.

* ``minute_stats_query``: one-minute statistics with bounded lateness, each
  minute emitted once when it closes.
* ``dedup_query``: the first reading of each site and instant, emitted at once,
  with the same bound.
* ``rejects_stream``: stateless, to the exactly-once parquet file sink.
* ``publish_query``: ``foreachBatch`` that recomputes every site-month a
  batch changes from all readings received so far.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from gasflow.config import GASES
from gasflow.functions import floor_minutes
from gasflow.operators.minutes import minute_gate, minute_stats, round_product
from gasflow.operators.readings import to_site_time
from gasflow.operators.sites import attach_site
from gasflow.plans import l0 as l0_plan
from gasflow.session import Scratch, cut_lineage
from gasflow.sources import store
from gasflow.sources.raw import parsed_files, readings_from, rejects_from
from gasflow.streaming.timely import StreamState, TimelyReadings, minute_end, timely_readings

ARRIVAL_FORMAT = "yyyyMMdd-HHmmss-SSSSSS"
BINARY_FILE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("modificationTime", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])
BATCH_BYTES = 1 << 30
DEFAULT_LATENESS = dt.timedelta(hours=2)
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def landed_files(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of whole landed files: site, file_path, received_at, content. A
    micro-batch takes up to ``BATCH_BYTES`` of them, so a backlog of many small
    files needs few batches, or ``files_per_batch`` files if that is given.

    Every batch lists the landing zone several times. Unless their number is
    limited, Spark starts a task for each arrival folder, so the session's limit
    is set to a few tasks per core."""
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    files = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
        .option(*limit)
        .load(landing)
    )
    return files_to_rows(files, landing)


def files_to_rows(files: DataFrame, landing: str) -> DataFrame:
    """Landing path to (site, file_path, received_at, content)."""
    root = landing.rstrip("/").split(":", 1)[-1] if landing.startswith("file:") else landing.rstrip("/")
    relative = F.regexp_extract("path", r"^.*?" + _quote(root.rstrip("/")) + r"/(.*)$", 1)
    arrival = F.regexp_extract(relative, r"^([^/]+)/", 1)
    file_path = F.regexp_extract(relative, r"^[^/]+/(.*)$", 1)
    return files.select(
        F.regexp_extract(file_path, r"([^/]+)/raw/", 1).alias("site"),
        file_path.alias("file_path"),
        F.to_timestamp_ntz(arrival, F.lit(ARRIVAL_FORMAT)).alias("received_at"),
        "content",
    )


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch not in "/_-" else ch for ch in text)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def rejects_stream(spark: SparkSession, landing: str, output: str, checkpoint: str,
                   files_per_batch: int | None = None) -> StreamingQuery:
    """Quarantine every rejected line of arriving files, exactly once (the
    file sink's commit log makes a replayed batch write nothing twice)."""
    rejects = rejects_from(parsed_files(landed_files(spark, landing, files_per_batch)))
    return (
        rejects.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start(output)
    )


def _timely_query(spark: SparkSession, landing: str, sites: DataFrame, output: str, checkpoint: str,
                  lateness: dt.timedelta, files_per_batch: int | None,
                  finished: Callable[[TimelyReadings], DataFrame]) -> StreamingQuery:
    """Appends what ``finished`` gives of each micro-batch to ``output``, in a
    folder of its own that a repeated batch writes anew. The state lies in the
    query's checkpoint folder."""
    state = StreamState(f"{checkpoint}/timely")

    def write(batch: DataFrame, epoch: int) -> None:
        timely = timely_readings(readings_from(parsed_files(batch)), epoch, sites, state, lateness)
        finished(timely).write.mode("overwrite").parquet(f"{output}/epoch={epoch}")

    return (
        landed_files(spark, landing, files_per_batch).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def minute_stats_query(spark: SparkSession, landing: str, sites: DataFrame, output: str, checkpoint: str,
                       lateness: dt.timedelta = DEFAULT_LATENESS, files_per_batch: int | None = None) -> StreamingQuery:
    """Gated one-minute statistics per site. A minute is written once, as soon
    as ``lateness`` has passed since its end; open minutes are carried on."""

    def closed_minutes(timely: TimelyReadings) -> DataFrame:
        end = minute_end(F.col("minute"), F.col("utc_offset"))
        closed = timely.kept.where(end <= F.lit(timely.closed) if timely.closed else F.lit(False))
        if timely.closed_before:
            closed = closed.where(end > F.lit(timely.closed_before))
        return round_product(minute_gate(minute_stats(closed))).drop("Height", "MPVPosition")

    return _timely_query(spark, landing, sites, output, checkpoint, lateness, files_per_batch, closed_minutes)


def dedup_query(spark: SparkSession, landing: str, sites: DataFrame, output: str, checkpoint: str,
                lateness: dt.timedelta = DEFAULT_LATENESS, files_per_batch: int | None = None) -> StreamingQuery:
    """Per site and instant, the first reading: earliest arrival, then least
    file_path and line_no. It is written at once, as no later arrival can
    replace it; only instants within ``lateness`` are remembered."""

    def first_readings(timely: TimelyReadings) -> DataFrame:
        return timely.kept.where("fresh").select(
            "site", F.col("ts_local").alias("ts"), "file_path", "line_no", "received_at",
            *[gas.raw for gas in GASES], "MPVPosition",
        )

    return _timely_query(spark, landing, sites, output, checkpoint, lateness, files_per_batch, first_readings)


def months_to_rebuild(local: DataFrame, earlier: DataFrame) -> DataFrame:
    """(site, month, start, end): the minutes of every month that a batch
    changes. ``earlier`` has each site's (site, oldest, newest) reading so far.

    Besides the months of its readings, a batch that goes beyond the newest or
    oldest one adds empty minutes up to there."""
    month = lambda ts: F.trunc(F.to_date(ts), "month")
    batch = local.groupBy("site").agg(
        F.collect_set(month("ts_local")).alias("months"), F.min("ts_local").alias("first"), F.max("ts_local").alias("last")
    )
    none = F.array().cast("array<date>")
    months = lambda start, end: F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).otherwise(none)
    ahead = months(month(F.coalesce("newest", "first")), month("last"))
    behind = F.coalesce(months(month("first"), F.add_months(month("oldest"), -1)), none)
    changed = batch.join(earlier, "site", "left").select(
        "site", F.explode(F.array_distinct(F.concat("months", ahead, behind))).alias("month"),
        floor_minutes(F.greatest("last", "newest"), 1).alias("newest"),
    )
    start, last = F.col("month").cast("timestamp_ntz"), F.add_months("month", 1).cast("timestamp_ntz")
    return changed.select(
        "site", "month", start.alias("start"), F.least(last - F.lit(dt.timedelta(minutes=1)), "newest").alias("end")
    )


def publish_batch(batch_files: DataFrame, epoch: int, sites: DataFrame, site_variables: DataFrame,
                  paths: l0_plan.L0Paths) -> None:
    """One micro-batch of stream publishing: keep its readings, then rebuild
    the site-months it changes from all their readings received so far and
    overwrite those partitions, their reports, then the marks. Other months are
    neither read nor written. A batch replayed after a restart rewrites its own
    rows instead of adding copies.
    """
    spark, name = batch_files.sparkSession, f"epoch-{epoch}"
    scratch = Scratch(spark, "stream")
    parsed = scratch.write(l0_plan.with_reject_text(parsed_files(batch_files)), "parsed")
    store.write_batch(rejects_from(parsed), paths.quarantine, name)
    readings = readings_from(parsed)
    store.store_readings(readings, paths.readings, name)

    local = to_site_time(attach_site(readings, sites))
    state = StreamState(f"{paths.root}/stream")
    oldest, newest = F.min("oldest").alias("oldest"), F.max("newest").alias("newest")
    bounds = local.groupBy("site").agg(F.min("ts_local").alias("oldest"), F.max("ts_local").alias("newest"))
    earlier = state.read(spark, "bounds", epoch - 1) if epoch else bounds.limit(0)
    state.write(earlier.unionByName(bounds).groupBy("site").agg(oldest, newest), "bounds", epoch)
    spans = cut_lineage(months_to_rebuild(local, earlier))
    if not spans.isEmpty():
        received = store.stored_readings(readings.schema, paths.readings, spans)
        frames = l0_plan.L0Frames(received, sites, site_variables, spans.drop("month"))
        l0_plan.publish(scratch.write(frames.product, "product"), paths, name)
        scratch.drop("product")
    scratch.drop("parsed")


def publish_query(spark: SparkSession, landing: str, sites: DataFrame, site_variables: DataFrame,
                  paths: l0_plan.L0Paths, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Continuously publish landed files into the monthly product. Every
    batch recomputes the months it touches from all readings so far, so the
    result does not depend on how files are grouped into batches, and a
    batch may take many files."""
    files = landed_files(spark, landing, files_per_batch)

    def write(batch: DataFrame, epoch: int) -> None:
        publish_batch(batch, epoch, sites, site_variables, paths)

    return (
        files.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
