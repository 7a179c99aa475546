"""A quality classifier trained without labels.

Simple heuristics vote on every document. They overlap and err, so
expectation-maximisation estimates from their agreements how accurate each
one is, and turns a document's votes into a probability of being good. These
probabilities train a linear scorer over hashed features, which also judges
documents on which the heuristics are silent.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.store import text_key, without_rows, written

# Per heuristic: the highest value that speaks for a good text and the lowest that speaks against one.
THRESHOLDS = {
    "symbols": (0.05, 0.25),  # signs that prose hardly uses, per word
    "capitals": (0.15, 0.50),  # share of A-Z among A-Z and a-z
    "exclamations": (0.03, 0.20),  # exclamation marks per word
    "punctuation": (0.30, 0.50),  # ASCII characters other than letters, digits and white space, per word
    "stutter": (0.03, 0.15),  # share of words equal to the word before
    "repeated_sentences": (0.15, 0.50),  # share of sentences or lines seen before in the text
    "repeated_words": (0.80, 0.90),  # share of words seen before in the text
    "long_sentences": (60.0, 200.0),  # words per sentence
}
# Texts with fewer words get no votes; the scorer alone judges them.
MIN_WORDS = 8
FEATURES = 2048
# Documents that the scorer is fitted on, picked by hash. Votes and their statistics cover all documents.
TRAINING_ROWS = 5_000

_UPPER, _LOWER = ascii_uppercase.encode(), ascii_lowercase.encode()
_SYMBOLS = b"|#$%&*<>{}[]\\^~=+_@"
_PUNCTUATION = punctuation.encode()
# Character classes: a-z, A-Z, bytes beyond ASCII, digits, white space, and eleven classes of other characters.
_CLASSES = bytes(
    0 if b in _LOWER else 1 if b in _UPPER else 2 if b > 127 else 3 if chr(b).isdigit() else 4 if chr(b).isspace() else 5 + b % 11
    for b in range(256)
)


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def repetition(text: str, words: list[str]) -> list[float]:
    """Share of words equal to the one before, of repeated sentences, and of repeated words."""
    sentences = text.replace("\n", ". ").split(". ")
    return [
        sum(map(eq, words, words[1:])) / max(1, len(words)),
        1 - len(set(sentences)) / len(sentences),
        1 - len(set(words)) / max(1, len(words)),
    ]


def measures(text: str, words: list[str]) -> list[float]:
    """The heuristics' values in the order of ``THRESHOLDS``."""
    raw, n = text.encode(), max(1, len(words))
    capitals = _count(raw, _UPPER)
    return [
        _count(raw, _SYMBOLS) / n,
        capitals / max(1, capitals + _count(raw, _LOWER)),
        raw.count(b"!") / n,
        _count(raw, _PUNCTUATION) / n,
        *repetition(text, words),
        n / (1 + raw.count(b". ") + raw.count(b"\n")),
    ]


def _bucket(feature):
    """Multiplicative hash of a feature number."""
    return feature * 2654435761 % 2**32 * FEATURES // 2**32


_BUCKETS = _bucket(np.arange(4096))


def vote(text: str) -> str:
    """One character per heuristic: ``+`` for good, ``-`` for bad, ``.`` for no vote."""
    words = text.split()
    if len(words) < MIN_WORDS:
        return "." * len(THRESHOLDS)
    limits = zip(measures(text, words), THRESHOLDS.values())
    return "".join("+" if value <= good else "-" if value >= bad else "." for value, (good, bad) in limits)


def features(text: str) -> np.ndarray:
    """Hashed features of one text: its runs of three character classes, and how much it repeats itself."""
    out = np.zeros(FEATURES, dtype=np.float32)
    classes = np.frombuffer(text.encode().translate(_CLASSES), dtype=np.uint8).astype(np.int64)
    if len(classes) > 2:
        runs = (classes[:-2] * 16 + classes[1:-1]) * 16 + classes[2:]
        counts = np.bincount(runs, minlength=4096)
        out += np.bincount(_BUCKETS, weights=np.sqrt(counts / len(runs)), minlength=FEATURES).astype(np.float32)
    for name, value in enumerate(repetition(text, text.split())):
        out[_bucket(4096 + name * 11 + int(value * 10))] += 0.5
    return out


def posteriors(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability of a good document for every pattern of votes.

    ``patterns`` counts the documents per pattern. The heuristics are taken as
    independent given the true quality, and a missing vote says nothing. Each
    has its own rate of voting right on good and on bad documents; these rates
    and the share of good documents are fitted in turn with the probabilities.
    The start is the belief that one vote against a document outweighs several
    for it.
    """
    names = sorted(patterns)
    if not names:
        return {}
    counts = np.array([patterns[p] for p in names], dtype=float)
    cast = np.array([[[c == kind for kind in "+-"] for c in p] for p in names], dtype=float)
    good = np.array([0.1 if "-" in p else 0.9 if "+" in p else 0.5 for p in names])
    for _ in range(rounds):
        log = []
        for belief in (good, 1 - good):
            weight = counts * belief
            rates = np.einsum("p,phk->hk", weight, cast) + 1
            rates /= rates.sum(axis=1, keepdims=True)
            log.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.einsum("phk,hk->p", cast, np.log(rates)))
        good = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
    return dict(zip(names, good.tolist()))


@dataclass
class Scorer:
    """Linear scorer over ``features``."""

    weights: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -50, 50)))


def fit(x: np.ndarray, good: np.ndarray, steps: int = 400, rate: float = 2.0, decay: float = 1e-5) -> Scorer:
    """Logistic regression on probabilities, by gradient descent with momentum."""
    scorer = Scorer(np.zeros(x.shape[1], dtype=np.float32), 0.0)
    speed, bias_speed = np.zeros_like(scorer.weights), 0.0
    for _ in range(steps if len(x) else 0):
        error = scorer.score(x) - good
        speed = 0.9 * speed - rate * ((error @ x / len(x)).astype(np.float32) + decay * scorer.weights)
        bias_speed = 0.9 * bias_speed - rate * float(error.mean())
        scorer = Scorer(scorer.weights + speed, scorer.bias + bias_speed)
    return scorer


def train(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> Scorer:
    """Fit the scorer: votes of all documents, then features of at most ``training_rows`` of them."""
    cast = F.pandas_udf(lambda texts: texts.fillna("").map(vote), "string")
    votes = written(docs.select("doc_id", text_key().alias("text_key"), cast("text").alias("votes")), "quality-votes")
    # at most three votes to the power of the number of heuristics
    beliefs = posteriors({r["votes"]: r["n"] for r in votes.groupBy("votes").agg(F.count("*").alias("n")).collect()})
    chosen = votes.orderBy(F.xxhash64("doc_id", "text_key"), "doc_id").limit(training_rows)
    keys = chosen.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("votes").alias("_votes")).distinct()
    docs = docs.select("doc_id", "text")
    match = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key"))
    packed = F.pandas_udf(lambda texts: texts.fillna("").map(lambda t: features(t).tobytes()), "binary")
    sample = docs.join(F.broadcast(keys), match).select(F.col("_votes").alias("votes"), packed(docs["text"]).alias("x")).toPandas()
    x = np.frombuffer(b"".join(sample["x"]), dtype=np.float32).reshape(-1, FEATURES)
    return fit(x, sample["votes"].map(beliefs).to_numpy(dtype=np.float32))


def judge(docs: DataFrame, scorer: Scorer | None = None, threshold: float = 0.5) -> DataFrame:
    """Score every document; one row ``doc_id``, ``score`` (0 to 1), ``kept``, ``text_key`` per row of ``docs``.

    Without a ``scorer`` one is trained on ``docs`` first. A missing text
    counts as empty; an empty text gets the scorer's base rate. Other columns
    are ignored, and an empty table gives an empty result.
    """
    scorer = scorer or train(docs)

    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([float(scorer.score(features(t))) for t in texts.fillna("")], dtype="float64")

    score = F.pandas_udf(scores, "double")
    scored = docs.select("doc_id", text_key().alias("text_key"), score("text").alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= threshold).alias("kept"), "text_key")


def good_documents(docs: DataFrame, scorer: Scorer | None = None, threshold: float = 0.5) -> DataFrame:
    """The documents that the classifier keeps, columns unchanged."""
    rejected = written(judge(docs, scorer, threshold).where("not kept").select("doc_id", "text_key"), "rejected")
    return without_rows(docs, rejected)
