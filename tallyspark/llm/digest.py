"""Short fingerprints that stay alike when a text is edited.

A text's byte triplets are hashed into buckets and counted. The fingerprint
says for each bucket in which quarter of all buckets its count lies, and how
long the text is. Two fingerprints are compared by how far their quarters and
lengths are apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 256
# Distances of a triplet's bytes. Bytes further apart say more about this text and less about its language.
SECOND, THIRD = 4, 9
# Texts too short for such a triplet are counted by triplets of neighbours, with this on both sides.
MARGIN = b"\0\0"
# One step of the length code is a tenth more bytes; beyond so many steps, lengths count as wholly different.
LENGTH_STEP, LENGTH_STEPS = 1.1, 24
# Weight of the length beside the buckets' total of one.
LENGTH_WEIGHT = 0.15
BLOCK = 1 << 20


def fingerprint_text(text: bytes | None) -> str:
    """Fingerprint of one UTF-8 text: two hex digits for the length, then two bits per bucket."""
    text = text or b""
    second, third = SECOND, THIRD
    if 0 < len(text) <= THIRD:
        second, third = 1, 2
    data = np.frombuffer(text if third == THIRD else MARGIN + text + MARGIN, dtype=np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, max(0, len(data) - third), BLOCK):
        part = data[start : start + BLOCK + third]
        n = len(part) - third
        triplets = part[:n] | part[second : second + n] << np.uint32(8) | part[third:] << np.uint32(16)
        hashes = triplets * np.uint32(2654435761)
        hashes = (hashes ^ hashes >> np.uint32(15)) * np.uint32(2246822519)
        counts += np.bincount(hashes >> np.uint32(24), minlength=BUCKETS)
    limits = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quarters = (counts[:, None] > limits).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    length = min(255, round(np.log1p(len(text)) / np.log(LENGTH_STEP)))
    return bytes([length]).hex() + (quarters << np.array([6, 4, 2, 0], dtype=np.uint8)).sum(axis=1, dtype=np.uint8).tobytes().hex()


def _unpacked(fingerprints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(fingerprints)), dtype=np.uint8).reshape(len(fingerprints), -1)
    quarters = raw[:, 1:, None] >> np.array([6, 4, 2, 0], dtype=np.uint8) & 3
    return raw[:, 0].astype(int), quarters.reshape(len(raw), BUCKETS).astype(np.int8)


def fingerprint(text: Column) -> Column:
    """Fingerprint column of a text column; a missing text counts as empty."""
    return F.pandas_udf(lambda texts: pd.Series([fingerprint_text(t) for t in texts], dtype=object), "string")(text.cast("binary"))


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; 1 for equal ones, missing if either is missing.

    The difference is the mean distance of the buckets' quarters plus a
    weighted, capped distance of the lengths, so no single part can outgrow
    its share of the score.
    """

    def score(a: pd.Series, b: pd.Series) -> pd.Series:
        out = pd.Series(np.nan, index=a.index)
        both = a.notna() & b.notna()
        if both.any():
            (length_a, a), (length_b, b) = _unpacked(a[both]), _unpacked(b[both])
            buckets = np.abs(a - b).mean(axis=1) / 3
            lengths = np.minimum(np.abs(length_a - length_b), LENGTH_STEPS) / LENGTH_STEPS
            out[both] = 1 - (buckets + LENGTH_WEIGHT * lengths) / (1 + LENGTH_WEIGHT)
        return out

    return F.nanvl(F.pandas_udf(score, "double")(left, right), F.lit(None))
