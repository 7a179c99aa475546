"""State that outlives a run, and input columns that share a name with the library's own."""

from __future__ import annotations

from tallyspark.llm import exact, quality


def test_an_index_opened_with_other_settings_knows_its_texts(spark, scratch_dir):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(300)], "doc_id long, text string")
    path = f"{scratch_dir}/index"
    assert exact.deduplicate(docs, path, buckets=4).where("kept").count() == 300
    spark.sql(f"DROP TABLE {exact.open_index(spark, path, 4)}")  # as a new session has it; the files stay
    later = docs.selectExpr("doc_id + 1000 doc_id", "text")
    again = exact.deduplicate(later, path, buckets=7)
    assert (again.count(), again.where("kept").count()) == (300, 0)


def test_documents_may_have_a_column_named_votes(spark):
    docs = spark.createDataFrame([(i, f"Some words about thing {i}, and a few more of them.", "x", 1.0) for i in range(20)], "doc_id long, text string, votes string, x double")
    assert quality.good_documents(docs).columns == docs.columns
    assert quality.judge(docs).count() == 20
