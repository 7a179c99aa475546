"""Ready jobs over a data folder (``<folder>/<table>.parquet``), each a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import exact, language, licenses, mixing, packing, pages, passages, phrases, quality, scoring, simhash, whitening
from tallyspark.session import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    return packing.pack_documents(_documents(spark, data_dir), packing.read_tokenizer())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, data_dir))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources by weight 1, 2, 3, repeating, takes from every document."""
    return mixing.mix(_documents(spark, data_dir))


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it stays, learned from all documents without labels."""
    return quality.judge(_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document of the same text stays."""
    return exact.deduplicate(_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return pages.extract_pages(read_table(spark, data_dir, "pages"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page and every document; one of ``page_id`` and ``doc_id`` is set.

    The text model learns from the documents' own language labels.
    """
    docs = _documents(spark, data_dir)
    model = language.train_text_model(docs)
    found = language.identify_documents(docs, model).withColumn("page_id", F.lit(None).cast("long"))
    return found.unionByName(language.identify_pages(read_table(spark, data_dir, "pages"), model), allowMissingColumns=True)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that a document shares with an earlier one."""
    return passages.shared_passages(_documents(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.find_licenses(_documents(spark, data_dir))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of two to five words, seen 100 times or more, that attract each other most in each language."""
    return phrases.collocations(_documents(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components, each scaled to variance one."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, by a model that nine of ten documents train."""
    return scoring.score_texts(_documents(spark, data_dir))


def documents_without_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with the passages that they share with earlier ones cut out of their texts."""
    docs = _documents(spark, data_dir)
    return passages.without_passages(docs, passages.shared_passages(docs))


def documents_of_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that the quality classifier, trained on them without labels, takes for good."""
    return quality.good_documents(_documents(spark, data_dir))
