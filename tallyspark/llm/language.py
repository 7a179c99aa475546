"""Language of texts, from everything that speaks for it.

The text itself, the language its markup declares, the suffix of its address
and its host are combined by Bayes' rule. What a suffix or a host says is
learned by grouped aggregation over all rows; a host seen rarely is judged
mostly by its suffix, and a rare suffix by the whole.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.store import written

GRAMS = 1 << 14
# About so many labelled documents of each language, picked by hash, fit the text model; all of a language that has no more.
TRAINING_ROWS = 20_000
# A text's trigrams depend on each other, so it never weighs more than this many independent ones.
MOST_EVIDENCE = 40
# Rows of its own that a host, suffix or declaration needs to weigh as much as what stands above it.
PRIOR_ROWS = 10.0

_UNSEEN = re.compile(r"<!--.*?-->|<(script|style|head)\b.*?</\1\s*>|<[^>]*>", re.DOTALL | re.IGNORECASE)


# Digits, signs and white space belong to no language; they only mark where words end.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 0x20 for b in range(256))
_BLANK = 0x202020


def trigrams(text: str) -> np.ndarray:
    """Bucket of every byte triplet of the lower-case text that holds a letter."""
    data = np.frombuffer(text.lower().encode().translate(_LETTERS), dtype=np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, dtype=np.uint32)
    triplets = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return triplets[triplets != _BLANK] * np.uint32(2654435761) >> np.uint32(18)


@dataclass
class TextModel:
    """Log-probability of every trigram bucket in every language."""

    languages: list[str]
    logs: np.ndarray

    def evidence(self, text: str) -> list[float]:
        """Log-likelihood of a text per language, relative to the best one."""
        grams = trigrams(text)
        if not len(grams):
            return [0.0] * len(self.languages)
        total = np.zeros(len(self.languages))
        for start in range(0, len(grams), 1 << 18):
            total += self.logs[grams[start : start + (1 << 18)]].sum(axis=0, dtype=float)
        total *= min(1.0, MOST_EVIDENCE / len(grams))
        return (total - total.max()).tolist()


def train_text_model(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> TextModel:
    """Count the trigrams of each language in about ``training_rows`` of its rows of ``(doc_id, text, lang)``.

    A language with no more rows than that is used whole, so a rare one is
    known however many documents the others have.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))  # from 0 to 1
    sample = known.join(F.broadcast(sizes), "lang").where(draw * F.col("size") < training_rows)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"]):
                if lang not in counts:
                    counts[lang] = np.zeros(GRAMS, dtype=np.int64)
                counts[lang] += np.bincount(trigrams(text), minlength=GRAMS)
        for lang, found in counts.items():
            gram = np.flatnonzero(found)
            yield pd.DataFrame({"lang": lang, "gram": gram, "n": found[gram]})

    counts = sample.select("text", "lang").mapInPandas(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counts.toPandas()  # at most one row per language and bucket
    languages = sorted(table["lang"].unique())
    smoothed = np.full((GRAMS, max(1, len(languages))), 0.5)
    smoothed[table["gram"].to_numpy(int), [languages.index(x) for x in table["lang"]]] += table["n"].to_numpy(float)
    return TextModel(languages or ["und"], np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32))


def declared_language(markup: Column) -> Column:
    """Primary language that a page's html element declares, in lower case; missing if it declares none."""
    found = F.regexp_extract(markup, r"(?is)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})\b", 1)
    return F.when(found != "", F.lower(found))


def plain_text(markup: str) -> str:
    return html.unescape(_UNSEEN.sub(" ", markup))


def gather_evidence(rows: DataFrame, model: TextModel, is_markup: bool = False) -> DataFrame:
    """Text evidence of each row, beside its ``id``, ``declared`` language, ``suffix`` and ``host``."""

    def weigh(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda t: model.evidence(plain_text(t) if is_markup else t))

    evidence = F.pandas_udf(weigh, "array<double>")("text")
    return rows.select("id", "declared", "suffix", "host", evidence.alias("evidence"))


def fuse(gathered: DataFrame, languages: list[str]) -> DataFrame:
    """Combine the evidence of all rows; returns ``id``, ``language``, ``probability`` and ``text_language``.

    Every row first votes for the language of its text. The votes of all other
    rows with the same suffix and host form the row's prior; its own is left
    out, so that no text counts twice. How reliable a declaration is follows
    from how often it agrees with the votes.
    """
    size = len(languages)
    vote = F.when(F.array_min("evidence") < 0, F.array_position("evidence", 0.0).cast("int") - 1)
    voted = written(gathered.withColumn("vote", vote), "language-votes")
    tally = F.array(*(F.count(F.when(F.col("vote") == i, 1)) for i in range(size)))
    hosts = written(voted.groupBy("suffix", "host").agg(tally.alias("host_votes")), "host-votes")
    summed = F.array(*(F.sum(F.col("host_votes")[i]) for i in range(size)))
    suffixes = hosts.groupBy(F.col("suffix").alias("_suffix")).agg(summed.alias("suffix_votes"))
    whole = np.array(hosts.agg(summed.alias("n")).first()["n"], dtype=float) if not hosts.isEmpty() else np.zeros(size)
    known = F.when(F.col("declared").isin(languages), F.col("declared"))
    agreed = np.ones((size + 1, size))  # rows: the declared language, the last for none
    for row in voted.where("vote is not null").groupBy(known.alias("said"), "vote").count().collect():
        agreed[languages.index(row["said"]) if row["said"] else size, row["vote"]] += row["count"]
    reliable = np.log(agreed / agreed.sum(axis=0))

    def posterior(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            own = np.eye(size + 1)[frame["vote"].fillna(size).astype(int)][:, :size]
            prior = _smoothed(whole - own, np.full(size, 1 / size))
            prior = _smoothed(np.stack(frame["suffix_votes"]) - own, prior)
            prior = _smoothed(np.stack(frame["host_votes"]) - own, prior)
            said = frame["declared"].map({lang: i for i, lang in enumerate(languages)}).fillna(size).astype(int)
            text = np.stack(frame["evidence"])
            log = text + reliable[said] + np.log(prior)
            chance = np.exp(log - log.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            names = np.array([*languages, None], dtype=object)
            yield pd.DataFrame(
                {
                    "id": frame["id"],
                    "language": names[chance.argmax(axis=1)],
                    "probability": chance.max(axis=1),
                    "text_language": names[frame["vote"].fillna(size).astype(int)],
                }
            )

    placed = hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("_suffix"))).select(
        F.col("suffix").alias("_suffix"), F.col("host").alias("_host"), "host_votes", "suffix_votes"
    )
    at = voted["suffix"].eqNullSafe(F.col("_suffix")) & voted["host"].eqNullSafe(F.col("_host"))
    return (
        voted.join(placed, at)
        .select("id", "declared", "evidence", "vote", "host_votes", "suffix_votes")
        .mapInPandas(posterior, "id long, language string, probability double, text_language string")
    )


def _smoothed(votes: np.ndarray, above: np.ndarray) -> np.ndarray:
    votes = np.maximum(votes, 0)
    return (votes + PRIOR_ROWS * above) / (votes.sum(axis=1, keepdims=True) + PRIOR_ROWS)


def identify_pages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Language of every page, from its text, its markup, the suffix of its address and its host.

    Returns ``page_id``, ``language``, ``probability`` and ``text_language``
    (what the text alone says; missing if it says nothing). One row per row of
    ``pages``. Missing pages, addresses and declarations say nothing and leave
    the rest to decide. Other columns are ignored, and an empty table gives an
    empty result.
    """
    host = F.lower(F.try_parse_url(F.col("url"), F.lit("HOST")))
    rows = pages.select(
        F.col("page_id").alias("id"), F.col("html").alias("text"), declared_language(F.col("html")).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"), host.alias("host"),
    )
    return fuse(gather_evidence(rows, model, is_markup=True), model.languages).withColumnRenamed("id", "page_id")


def identify_documents(docs: DataFrame, model: TextModel) -> DataFrame:
    """Language of every document, with its source in the place of a host; as ``identify_pages``, with ``doc_id``."""
    rows = docs.select(
        F.col("doc_id").alias("id"), "text", F.lit(None).cast("string").alias("declared"), F.lit(None).cast("string").alias("suffix"),
        F.col("source").alias("host"),
    )
    return fuse(gather_evidence(rows, model), model.languages).withColumnRenamed("id", "doc_id")
