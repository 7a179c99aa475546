"""Structured Streaming jobs over arriving files.

Each job reads a table's folder as a file stream (new files matching the
table's name are picked up as they land), keeps its state in a checkpoint
folder, and writes its result through ``foreachBatch`` in an idempotent way
(each micro-batch overwrites its own output folder), so a restart from the
checkpoint neither loses nor repeats work. Aggregating streams run in update
mode, so a micro-batch writes only the keys it changed. With ``trigger(availableNow=True)`` a run
processes everything that has arrived and stops; a scheduler can start it
again later and it resumes from the checkpoint.

Late data is never dropped: no watermark discards rows, and exact
de-duplication keeps the seen keys in the state store, which is partitioned
by key across executors. Seen keys are never forgotten, so long-running
streams should set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider, which keeps them on disk instead of in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import changes as chg
from tallyspark.operators import ledger as led
from tallyspark.session import read_table, table_path, work_path
from tallyspark.sources.files import path_exists


# Expected results of the streams once every file has arrived, in plain SQL.
ARRIVALS_SQL = """
SELECT engagement_id, CAST(received_at AS DATE) AS arrival_day, count(*)::BIGINT AS lines,
  count(DISTINCT line_id)::BIGINT AS distinct_lines
FROM journal_lines GROUP BY 1, 2
"""

RUN_STATUS_SQL = """
SELECT file_id, validation_id, log_id, status, start_time, end_time FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id, validation_id ORDER BY start_time DESC, log_id DESC) AS rn
  FROM run_log) WHERE rn = 1
"""


def file_stream(spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of one table, as its files land in ``data_dir``.

    The table is ``<table>.parquet``, a file or a folder of part files, and
    any numbered deliveries beside it, such as ``<table>_0007.parquet``. Other
    tables whose names begin alike are not read.
    """
    schema = spark.read.parquet(table_path(data_dir, table)).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir.rstrip('/')}/{table}{{,[-_.][0-9]*}}.parquet")


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _batch_sink(path: str):
    """Write each micro-batch's updated rows to their own folder (a replay overwrites it)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def latest_per_key(path: str, spark: SparkSession, keys: list[str], values: list[str]) -> DataFrame:
    """The newest written row of every key across the per-batch folders of an update-mode sink."""
    rows = spark.read.parquet(path)
    newest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch"))
    return rows.groupBy(*keys).agg(newest.alias("__v")).select(*keys, *[F.col("__v")[v].alias(v) for v in values])


# --------------------------------------------------------------------------
# arrivals per engagement and day


def arrivals_per_day(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Raw lines per engagement and arrival day as the extract streams in.

    Two stateful queries share the stream: one counts every arriving row, the
    other first drops re-delivered line ids (exactly, across restarts) and
    counts distinct lines. Both run in update mode: each micro-batch writes
    only the counts it changed, and a read takes each key's newest count.
    Returns ``engagement_id, arrival_day, lines, distinct_lines``.
    """
    state_dir = state_dir or work_path(spark, "arrivals-stream")
    day = F.to_date("received_at").alias("arrival_day")
    lines = file_stream(spark, data_dir, "journal_lines", files_per_batch)
    counts = lines.groupBy("engagement_id", day).agg(F.count(F.lit(1)).alias("lines"))
    _run(counts.writeStream.outputMode("update").foreachBatch(_batch_sink(f"{state_dir}/lines")), f"{state_dir}/ck_lines")
    distinct = (
        file_stream(spark, data_dir, "journal_lines", files_per_batch)
        .dropDuplicates(["line_id"])
        .groupBy("engagement_id", day)
        .agg(F.count(F.lit(1)).alias("distinct_lines"))
    )
    _run(
        distinct.writeStream.outputMode("update").foreachBatch(_batch_sink(f"{state_dir}/distinct")),
        f"{state_dir}/ck_distinct",
    )
    keys = ["engagement_id", "arrival_day"]
    a = latest_per_key(f"{state_dir}/lines", spark, keys, ["lines"])
    b = latest_per_key(f"{state_dir}/distinct", spark, keys, ["distinct_lines"])
    return a.join(b, keys, "left").select(
        "engagement_id",
        "arrival_day",
        F.col("lines").cast("long"),
        F.coalesce("distinct_lines", F.lit(0)).cast("long").alias("distinct_lines"),
    )


# --------------------------------------------------------------------------
# latest run status per file and rule


def latest_run_status(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The latest run of every rule on every file as run-log records stream in.

    The latest run is the greatest (start_time, log_id), kept as a ``max``
    over a struct in the state store, so any arrival order gives the same
    result.
    """
    state_dir = state_dir or work_path(spark, "run-status-stream")
    runs = file_stream(spark, data_dir, "run_log", files_per_batch)
    latest = runs.groupBy("file_id", "validation_id").agg(
        F.max(F.struct("start_time", "log_id", "status", "end_time")).alias("r")
    )
    _run(latest.writeStream.outputMode("update").foreachBatch(_batch_sink(f"{state_dir}/status")), f"{state_dir}/ck")
    rows = spark.read.parquet(f"{state_dir}/status")
    # the state only moves forward, so the greatest run per key is also the latest written
    best = rows.groupBy("file_id", "validation_id").agg(F.max("r").alias("r"))
    return best.select("file_id", "validation_id", "r.log_id", "r.status", "r.start_time", "r.end_time")


# --------------------------------------------------------------------------
# lines on their way from one layer to the other


def migration_lag(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """How many journal lines of each load day have reached the destination, and the longest time one took.

    Both layers are read as one stream. A line enters a layer at its earliest
    load time there, and the earliest of several batches is the earliest of
    all. So each micro-batch writes the earliest times of its own lines, no
    state is held between batches, and lines may come in any order, at any
    distance and more than once. The lag is negative if a line entered the
    destination first, and NULL for a day without arrivals.
    """
    state_dir = state_dir or work_path(spark, "lag-stream")
    entered = {"journal_staged": "source_time", "journal_migrated": "destination_time"}
    sides = []
    for table, column in entered.items():
        times = [F.when(F.lit(c == column), F.col("loaded_at")).alias(c) for c in entered.values()]
        sides.append(file_stream(spark, data_dir, table, files_per_batch).select("line_id", *times))
    earliest = [F.min(c).alias(c) for c in entered.values()]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("line_id").agg(*earliest).write.mode("overwrite").parquet(f"{state_dir}/lines/batch={batch_id}")

    _run(sides[0].union(sides[1]).writeStream.foreachBatch(write), f"{state_dir}/ck")
    lines = spark.read.parquet(f"{state_dir}/lines").groupBy("line_id").agg(*earliest).where("source_time is not null")
    lag = F.expr("cast(cast(destination_time - source_time as interval second) as decimal(18, 6))")
    return lines.groupBy(F.to_date("source_time").alias("load_day")).agg(
        F.count("*").alias("source_lines"), F.count("destination_time").alias("arrived_lines"), F.max(lag).cast("double").alias("longest_lag_seconds")
    )


MIGRATION_LAG_SQL = """
WITH s AS (SELECT line_id, min(loaded_at) AS t FROM journal_staged GROUP BY line_id),
d AS (SELECT line_id, min(loaded_at) AS t FROM journal_migrated GROUP BY line_id)
SELECT s.t::DATE AS load_day, count(*) AS source_lines, count(d.t) AS arrived_lines,
  max(epoch_us(d.t) - epoch_us(s.t)) / 1e6 AS longest_lag_seconds
FROM s LEFT JOIN d USING (line_id) GROUP BY load_day
"""


# --------------------------------------------------------------------------
# continuous ingestion


def ingest_stream(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Typed staged journal built continuously from arriving raw lines.

    Re-delivered line ids are dropped by the stream's de-duplication state;
    each micro-batch is joined to the (static) file list, typed, and written to
    its own folders of the staged table and of the quarantine, so a replayed
    batch overwrites itself. Returns the staged table.
    """
    state_dir = state_dir or work_path(spark, "ingest-stream")
    files = read_table(spark, data_dir, "input_files")
    lines = file_stream(spark, data_dir, "journal_lines", files_per_batch).dropDuplicates(["line_id"])
    columns = lines.columns

    def write(batch: DataFrame, batch_id: int) -> None:
        known = led.with_file_meta(batch, files, "inner")
        led.type_journal_lines(known, columns).write.mode("overwrite").parquet(f"{state_dir}/staged/batch={batch_id}")
        led.unknown_files(batch, files).select(*columns).write.mode("overwrite").parquet(
            f"{state_dir}/quarantine/batch={batch_id}"
        )

    _run(lines.writeStream.foreachBatch(write), f"{state_dir}/ck")
    return spark.read.parquet(f"{state_dir}/staged").select(*columns)


# --------------------------------------------------------------------------
# change feed per landed version


def change_feed_stream(
    spark: SparkSession,
    data_dir: str,
    keys: list[str],
    compare: list[str],
    state_dir: str | None = None,
    table: str = "balance_snapshots",
    files_per_batch: int | None = None,
) -> DataFrame:
    """The change feed of a snapshot table, brought up to date as its rows land.

    A version may land in several files and batches, in any order. Each
    micro-batch stores its rows under their version and derives the changes of
    every version that it adds to, and of the one after it, from all rows
    stored so far. Both go to folders of their own, so a replayed batch rewrites
    rather than repeats them. Once a version has landed whole, its changes are
    final. Returns the whole feed.
    """
    state_dir = state_dir or work_path(spark, "change-feed-stream")
    snaps = file_stream(spark, data_dir, table, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = f"{state_dir}/rows"
        batch.write.mode("overwrite").partitionBy("version").parquet(f"{stored}/batch={batch_id}")
        rows = spark.read.schema(batch.schema).parquet(stored).select(*batch.columns)
        landed = {r[0] for r in spark.read.parquet(f"{stored}/batch={batch_id}").select("version").distinct().collect()}
        versions = sorted(r[0] for r in rows.select("version").distinct().collect())
        for before, version in zip(versions, versions[1:]):
            if landed & {before, version}:
                both = rows.filter(F.col("version").isin(before, version))
                feed = chg.change_feed(both, keys, compare, [before, version])
                feed.drop("_commit_version").write.mode("overwrite").parquet(f"{state_dir}/feed/_commit_version={version}")

    _run(snaps.writeStream.foreachBatch(write), f"{state_dir}/ck")
    feed_path = f"{state_dir}/feed"
    cols = [c for c in spark.read.parquet(table_path(data_dir, table)).columns if c != "version"]
    if not path_exists(spark, feed_path):
        return chg.change_feed(spark.read.parquet(table_path(data_dir, table)).limit(0), keys, compare, [])
    out = spark.read.parquet(feed_path)
    return out.select(*cols, "_change_type", F.col("_commit_version").cast("int").alias("_commit_version"))

