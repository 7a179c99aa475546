"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A fingerprint has 64 bits; two documents are near-duplicates when their
fingerprints differ in at most ``radius`` bits. Candidate search uses
covering locality-sensitive hashing: each of ``2**(radius + 1) - 1`` tables
looks at a fixed subset of the bits, and the subsets are built so that for
every choice of ``radius`` differing bits some table looks at none of them.
Hence every pair within the radius shares a bucket in some table; nothing
depends on chance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.store import text_key, without_rows, written

BITS = 64
HASH_SEED = 42
# Shingles whose bits are counted together, which bounds the memory of very long texts.
BLOCK = 1 << 16


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_text(text: bytes | None, shingle: int) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or b"").lower().split()  # on bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, BLOCK):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), HASH_SEED) for i in range(start, min(count, start + BLOCK))),
            dtype="<u8",
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """Fingerprint column of a text column."""

    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle) for t in texts], dtype="int64")

    return F.pandas_udf(fingerprints, "long")(text.cast("binary"))


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` bits lie outside at least one of them.

    Bit ``i`` gets a non-zero vector of ``radius + 1`` binary digits, and the
    mask of vector ``v`` holds the bits whose vectors have an odd overlap with
    ``v``. ``radius`` vectors never span the whole space, so some ``v`` is
    orthogonal to all of them, and its mask leaves those bits out.
    """
    vectors = 2 ** (radius + 1) - 1
    return [
        sum(1 << i for i in range(BITS) if ((1 + i % vectors) & v).bit_count() % 2) for v in range(1, vectors + 1)
    ]


def _links(points: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all ``points`` (fingerprint, node) within ``radius`` bits.

    Fingerprints that share a bucket with no other are done. For the rest,
    two lie within the radius exactly if flipping at most half of the radius
    in each can make them meet. Each therefore visits the fingerprints it can
    reach by flipping bits that its shared buckets leave open, and those who
    meet are linked to the smallest node there. The work grows with the number
    of fingerprints, not with the pairs in a bucket, and at most
    ``1 + 64 + ...`` fingerprints can meet in one place.
    """
    tables = F.array(
        *(
            F.struct(
                F.lit(i).alias("table"),
                F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("key"),
                F.lit(_signed(~mask % (1 << 64))).alias("open"),
            )
            for i, mask in enumerate(covering_masks(radius))
        )
    )
    entries = points.select("fingerprint", "node", F.explode(tables).alias("t")).select("fingerprint", "node", "t.*")
    shared = entries.groupBy("table", "key").count().where("count > 1").select("table", "key")
    met = (
        entries.join(shared, ["table", "key"], "left_semi")
        .groupBy("fingerprint", "node")
        .agg(F.expr("bit_or(open)").alias("open"))
    )
    flips = [_signed(sum(1 << i for i in c)) for n in range(radius // 2 + 1) for c in combinations(range(BITS), n)]
    reachable = F.filter(
        F.array(*map(F.lit, flips)), lambda flip: flip.bitwiseAND(F.bitwise_not(F.col("open"))) == F.lit(0).cast("long")
    )
    return (
        met.select("node", "fingerprint", F.explode(reachable).alias("flip"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("place"))
        .agg(F.collect_set("node").alias("nodes"))
        .where(F.size("nodes") > 1)
        .select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b"))
        .where("a <> b")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group the documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits), ``component_id`` (the smallest doc_id of the group, the
    document's own if it has no partner) and ``text_key``.

    A missing or blank text has fingerprint zero and is linked like any other.
    Rows with a missing doc_id join the group of their fingerprint; a group
    without any doc_id has a missing component_id. Other columns of ``docs``
    are ignored, and an empty table gives an empty result.
    """
    if radius < 0 or radius % 2:
        raise ValueError("radius must be an even number of bits")
    prints = written(
        docs.select("doc_id", text_key().alias("text_key"), simhash(docs["text"], shingle).alias("fingerprint")), "fingerprints"
    )
    points = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(_links(points.where("node is not null"), radius))
    named = points.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "text_key"
    )


def one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, columns unchanged.

    Rows without a doc_id stay only if no row of their group has one.
    """
    groups = near_duplicates(docs, shingle, radius)
    dropped = written(groups.where("component_id is not null and not (doc_id <=> component_id)").select("doc_id", "text_key"), "near-copies")
    return without_rows(docs, dropped)
