"""Passages that several documents share, found by content-defined chunks.

A rolling gear hash over the last 16 bytes cuts texts where it is lowest among
its neighbours. An insertion therefore moves no cut but those near it, and a
passage is cut alike wherever it stands, with two cuts or more if it is long enough. Chunks with equal digests are copies; runs of
copied chunks, extended to where the texts begin to differ, are repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.filters import KeyFilter
from tallyspark.llm.store import written

# One random 32-bit value per byte.
GEAR = np.random.default_rng(16).integers(0, 1 << 32, 256, dtype=np.uint32)
# Shortest passage, in bytes.
MIN_BYTES = 128
# Bits of the filter of repeated chunks, 32 MB. It keeps out most others up to about 100 million repeated ones.
FILTER_BITS = 1 << 28
# A hash depends on so many bytes.
HASHED = 16


def cut_window(min_bytes: int) -> int:
    """Neighbours to compare hashes with, so that every copy of ``min_bytes`` has two cuts that the original has too.

    All but the first 15 hashes of a copy equal the original's. Every window
    of neighbours holds a cut, so two windows side by side hold two.
    """
    return max(1, (min_bytes - HASHED + 1) // 2)


def _of_windows(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: size - width], values[width - size :]) if size < width else values


def chunk_ends(text: np.ndarray, window: int) -> np.ndarray:
    """End positions of the chunks of a text given as bytes.

    The gear hash ``h = 2 * h + gear[byte]`` runs over 16 bytes. It is built
    for all positions at once by doubling: the hash of ``2 * n`` bytes is that
    of the last ``n`` plus the shifted one before. A cut falls wherever a hash
    is the lowest of some ``window`` neighbours, which is after one byte in
    ``window / 2`` on average. Where a text repeats itself in steps shorter
    than the window, only the first repeat is cut.
    """
    if len(text) < window:
        return np.full(min(1, len(text)), len(text), dtype=np.int64)
    rolled = GEAR[text]
    for n in (1, 2, 4, 8):
        shifted = np.zeros_like(rolled)
        shifted[n:] = rolled[:-n] << np.uint32(n)
        rolled = rolled + shifted
    lowest = np.pad(_of_windows(np.minimum, rolled, window), window - 1)
    cuts = np.flatnonzero(rolled == _of_windows(np.maximum, lowest, window))
    hashes = rolled[cuts]
    cuts = cuts[np.append(True, hashes[1:] != hashes[:-1])[: len(cuts)]] + 1
    return cuts if len(cuts) and cuts[-1] == len(text) else np.append(cuts, len(text))


def _digests(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Digest of each chunk with the 16 bytes that made the cut before it, since a few bytes alone recur by accident."""
    view = memoryview(text)
    return np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(np.maximum(starts - HASHED, 0).tolist(), ends.tolist())), "<u8", len(ends)).view("<i8")


def _chunks(frames: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for doc_id, text in zip(frame["doc_id"], frame["text"]):
            ends = chunk_ends(np.frombuffer(text, dtype=np.uint8), window)
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            yield pd.DataFrame({"doc_id": doc_id, "start": starts, "length": ends - starts, "digest": _digests(text, starts, ends)})


def shared_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """List the passages that a document shares with one of a smaller doc_id.

    Returns ``doc_id``, ``start`` and ``length`` (in bytes of the UTF-8 text)
    and ``first_doc_id``, the document that keeps the passage. A passage is a
    run of chunks that each occur in an earlier document. It is extended at
    both ends for as long as the text agrees with the document that holds the
    run's outermost chunk first, up to whole characters, and must then be at
    least ``min_bytes`` long. Neighbouring passages can overlap. Every copy of
    that length holds a whole chunk to be found by, unless it repeats itself
    in short steps, as ruled lines do.

    Repeats within one document do not count. Rows without text or doc_id take
    no part, rows that repeat a document are listed once, and an empty table
    gives an empty result. Other columns are ignored.
    """
    texts = docs.where("doc_id is not null and text <> ''").select("doc_id", F.col("text").cast("binary").alias("text"))
    window = cut_window(min_bytes)
    chunks = written(texts.mapInPandas(lambda frames: _batched(frames, window), "doc_id long, start int, length int, digest long"), "chunks")
    firsts = written(
        chunks.groupBy("digest")
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
        .where("first_doc_id < last_doc_id"),
        "repeated-chunks",
    )
    # most chunks occur once; they are left out before the join shuffles the rest
    repeated = docs.sparkSession.sparkContext.broadcast(KeyFilter(firsts.select(F.col("digest").alias("key")), FILTER_BITS))
    may_repeat = F.pandas_udf(lambda digests: pd.Series(repeated.value.has(digests.to_numpy().view(np.uint64))), "boolean")
    copied = chunks.where(may_repeat("digest")).join(firsts, "digest").where("doc_id > first_doc_id").select("doc_id", "start", "length", "digest", "first_doc_id").distinct()
    in_order = Window.partitionBy("doc_id").orderBy("start", "length")
    begins = F.coalesce(F.lag(F.col("start") + F.col("length")).over(in_order) != F.col("start"), F.lit(True))
    runs = copied.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_order))
    outermost = lambda pick, column: pick(column, "start").alias(f"{pick.__name__}_{column}")
    found = runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.sum("length").alias("length"), F.mode("first_doc_id", True).alias("first_doc_id"),
        *(outermost(pick, column) for pick in (F.min_by, F.max_by) for column in ("first_doc_id", "digest")),
    )
    run = F.array(*(F.col(c).cast("long") for c in found.columns[2:]))
    # each run is looked up in its own text, and its outermost chunks in the texts that hold them first
    lookups = F.array(
        F.struct("doc_id", run.alias("run"), F.lit(None).cast("long").alias("digest")),
        *(F.struct(F.col(f"{pick}_first_doc_id").alias("doc_id"), F.lit(None).cast("array<long>").alias("run"), F.col(f"{pick}_digest").alias("digest"))
          for pick in ("min_by", "max_by")),
    )
    wanted = found.select(F.explode(lookups).alias("x")).groupBy("x.doc_id").agg(
        F.collect_list("x.run").alias("runs"), F.collect_set("x.digest").alias("digests")
    )
    around = written(
        texts.join(wanted, "doc_id").mapInPandas(lambda frames: _surroundings(frames, min_bytes), SURROUNDINGS), "passage-surroundings"
    )
    held = around.where("start is null").select("holder", "digest", "side", F.col("text").alias("held_text")).distinct()
    agreeing = F.pandas_udf(lambda *sides: pd.Series(list(map(_agreeing, *sides)), dtype="int32"), "int")
    more = (
        around.where("start is not null")
        .join(held, ["holder", "digest", "side"])
        .withColumn("more", agreeing("text", "held_text", "side"))
    )
    side = lambda n: F.coalesce(F.max(F.when(F.col("side") == n, F.col("more"))), F.lit(0))
    return (
        more.groupBy("doc_id", "start", "length", "first_doc_id")
        .agg(side(0).alias("before"), side(1).alias("after"))
        .select(
            "doc_id", (F.col("start") - F.col("before")).alias("start"),
            (F.col("length") + F.col("before") + F.col("after")).alias("length"), "first_doc_id",
        )
        .where(F.col("length") >= min_bytes)
    )


SURROUNDINGS = "doc_id long, start int, length long, first_doc_id long, holder long, digest long, side int, text binary"


def _surroundings(frames: Iterator[pd.DataFrame], min_bytes: int) -> Iterator[pd.DataFrame]:
    """Text before (side 0, backwards) and after (side 1) the runs and chunks looked up in each document.

    It reaches as far as a copy can go without containing another common chunk.
    Runs that cannot become long enough are left out.
    """
    columns = [column.split()[0] for column in SURROUNDINGS.split(", ")]
    window = cut_window(min_bytes)
    for frame in frames:
        rows = []
        for doc_id, text, runs, digests in zip(frame["doc_id"], frame["text"], frame["runs"], frame["digests"]):
            ends = chunk_ends(np.frombuffer(text, dtype=np.uint8), window)
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)

            def around(start: int, end: int) -> tuple[bytes, bytes]:
                # cuts so near the edges of a copy can differ from the original's
                before = min(starts[max(0, np.searchsorted(starts, start) - 1)], start - window) - HASHED
                after = max(ends[min(len(ends) - 1, np.searchsorted(ends, end, "right"))], end + window)
                return text[max(0, before) : start][::-1], text[end:after]

            for start, length, first_doc_id, *outermost in (map(int, run) for run in runs):
                sides = around(start, start + length)
                if length + len(sides[0]) + len(sides[1]) >= min_bytes:
                    rows += [(doc_id, start, length, first_doc_id, *outermost[2 * i : 2 * i + 2], i, sides[i]) for i in (0, 1)]
            if len(digests):
                own_digests = _digests(text, starts, ends)
                for i in np.flatnonzero(np.isin(own_digests, digests)):  # a chunk may occur several times; the longest agreement counts
                    sides = around(starts[i], ends[i])
                    rows += [(None, None, None, None, doc_id, own_digests[i], side, sides[side]) for side in (0, 1)]
        yield pd.DataFrame(rows, columns=columns).astype({c: "Int64" for c in columns[:-1]})


def _agreeing(own: bytes, held: bytes, side: int) -> int:
    """Length of the common beginning of two surroundings, without a character that it would cut."""
    n = len(commonprefix([own, held]))
    # the byte at which the text after the copy, or the copy itself, begins must not continue a character
    while 0 < n < len(own) + (side == 0) and own[n - (side == 0)] & 0xC0 == 0x80:
        n -= 1
    return n


def _batched(frames: Iterator[pd.DataFrame], window: int, rows: int = 200_000) -> Iterator[pd.DataFrame]:
    """Chunks of many documents in one frame each, since small frames are slow to pass on."""
    waiting, size = [], 0
    for frame in _chunks(frames, window):
        waiting.append(frame)
        size += len(frame)
        if size >= rows:
            yield pd.concat(waiting)
            waiting, size = [], 0
    if waiting:
        yield pd.concat(waiting)


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents with their listed passages cut out of the text, other columns unchanged."""

    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, s) for t, s in zip(texts, spans)], dtype=object)

    spans = passages.groupBy(F.col("doc_id").alias("_id")).agg(
        F.sort_array(F.collect_list(F.array(F.col("start").cast("long"), F.col("start") + F.col("length")))).alias("_spans")
    )
    rest = F.pandas_udf(cut, "string")(docs["text"].cast("binary"), F.col("_spans"))
    text = F.when(F.col("_spans").isNull(), docs["text"]).otherwise(rest)
    return docs.join(spans, docs["doc_id"] == spans["_id"], "left").select(
        *(text.alias(c) if c == "text" else docs[c] for c in docs.columns)
    )


def _cut(text: bytes | None, spans) -> str | None:
    if text is None or spans is None:
        return None
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = max(at, end)
    return b"".join([*kept, text[at:]]).decode("utf-8", "ignore")
