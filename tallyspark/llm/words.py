"""Words of many texts at once, as Arrow columns.

Texts are split on their UTF-8 bytes: characters are sorted into letters,
gaps and stops by a table over the byte values. A stop ends a piece, which a
phrase may not cross.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GAPS = b" \t"
STOPS = b".,;:!?\n\v\f\r"
BLANKS = b" \t\n\v\f\r"
# Bytes of text taken apart at once; a longer text is taken alone.
BLOCK_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[list(ascii_uppercase.encode())] = list(ascii_lowercase.encode())


@dataclass
class Words:
    """The words of a run of texts in reading order.

    ``text`` numbers each word's text within the run. ``code`` is the word's
    place in ``vocabulary``. ``piece`` grows wherever a stop or the end of a
    text lies between two words.
    """

    text: np.ndarray
    piece: np.ndarray
    code: np.ndarray
    vocabulary: pa.StringArray


def split_words(texts: pa.Array, gaps: bytes = BLANKS, stops: bytes = b"") -> Words:
    """Words of ``texts`` with A-Z in lower case; a missing text has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    limits = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = (int(limits[0]), int(limits[-1])) if len(texts) else (0, 0)
    if first == last:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, pa.array([], pa.string()))
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[first:last]
    limits = limits - first
    letters = np.ones(256, dtype=bool)
    letters[list(gaps + stops)] = False
    inside = letters[data]
    starts_text = np.zeros(len(data) + 1, dtype=bool)
    starts_text[limits] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | starts_text[1:-1]
    places = np.flatnonzero(begins)
    text = np.repeat(np.arange(len(limits) - 1), np.diff(np.searchsorted(places, limits)))
    ends = np.zeros(256, dtype=bool)
    ends[list(stops)] = True
    piece = np.cumsum(ends[data], dtype=np.int64)[places] + text if stops else text
    kept = np.cumsum(inside, dtype=np.int64)
    offsets = np.append(kept[places] - 1, kept[-1]).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(), len(places), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])]
    ).dictionary_encode()
    return Words(text, piece, words.indices.to_numpy(zero_copy_only=False).astype(np.int64), words.dictionary)


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows with about ``limit`` bytes of text each, so that memory stays bounded."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64)
    run = np.cumsum(sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(sizes)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)
