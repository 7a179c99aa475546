"""Tasks of writes and folder listings, and comparison text of nested maps."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from tallyspark.functions.joins import input_bytes
from tallyspark.functions.text import compare_text
from tallyspark.operators.compare import keeps_raw
from tallyspark.session import read_table
from tallyspark.sinks import files
from tallyspark.sources.files import LISTING_TASKS, read_parquet


def test_write_tasks_follow_the_input(spark, small_dir, monkeypatch):
    lines, sources = (read_table(spark, small_dir, t) for t in ("journal_lines", "input_files"))
    joined = lines.join(sources, "file_id")
    assert input_bytes(lines) < input_bytes(joined) <= input_bytes(lines) + input_bytes(sources)
    assert files.write_tasks(joined) == 8
    monkeypatch.setattr(files, "WRITE_TASK_BYTES", input_bytes(joined) // 20)
    assert files.write_tasks(joined) in (20, 21)


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    spark.range(40).withColumn("folder", F.col("id")).coalesce(1).write.partitionBy("folder").parquet(f"{tmp_path}/t")
    before, tracker = spark.conf.get(LISTING_TASKS), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("many-folders", "read 40 folders")
    try:
        rows = read_parquet(spark, [f"{tmp_path}/t/folder={i}" for i in range(40)])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [s for job in tracker.getJobIdsForGroup("many-folders") for s in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(s).numTasks for s in stages) == 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(LISTING_TASKS) == before
    assert sorted(r.id for r in rows.collect()) == list(range(40))


def test_equal_maps_at_any_depth_share_one_text(spark):
    one, other = "map('a', 1, 'b', 2)", "map('b', 2, 'a', 1)"
    for shape in ("{}", "array({})", "named_struct('x', array(named_struct('m', {})))", "map('k', {})"):
        df = spark.range(1).select(F.expr(shape.format(one)).alias("a"), F.expr(shape.format(other)).alias("b"))
        texts = df.select(*[compare_text(F.col(f.name), f.dataType) for f in df.schema]).first()
        assert texts[0] == texts[1] and '"a"' in texts[0]
    missing = spark.sql("select cast(null as struct<m: map<string, int>>) as a")
    assert missing.select(compare_text(F.col("a"), missing.schema["a"].dataType)).first()[0] is None


def test_instants_compare_as_text():
    assert not keeps_raw(TimestampType(), TimestampType())
    assert keeps_raw(TimestampNTZType(), TimestampNTZType())
