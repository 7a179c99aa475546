"""Packing tokenised documents into training sequences.

Each example asks for tokens, one segment, and loss-bearing tokens (those
after its prompt); a sequence has a limit on each of the three. Every task
packs the documents of its own partition while they stream by, so nothing is
shuffled and memory holds one pool of pending examples.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT = 2
# Word cache of one Python worker; it starts again when full.
CACHED_WORDS = 600_000
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, loss_tokens long, sequence_length long"
)


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Token ids of whole texts, with the ids of recently seen words kept.

    The vocabulary ignores case, and splits at white space and drops it, so a
    text's ids are the ids of its space-separated words in a row. A plain word
    goes straight to the vocabulary's merges; one with a full stop or comma at
    its end is that word and the mark. Everything else is encoded as it stands.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letters = byte_letters()
        self.marks = {mark: self._encoded([mark])[0] for mark in ".,"}
        self.ids: dict[str, bytes] = {"": b""}

    def _encoded(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _word(self, word: str) -> bytes | None:
        """Ids of a word of lower-case letters, or None if it is anything else."""
        if not word.isalpha() or word != word.lower() or not is_normalized("NFC", word):
            return None
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(spelled)]).tobytes()

    def _learn(self, words: list[str]) -> None:
        if len(self.ids) > CACHED_WORDS:
            self.ids = {"": b""}
        others = []
        for word in dict.fromkeys(words):
            if word not in self.ids:
                mark = self.marks.get(word[-1], b"")
                stem = word[:-1] if mark else word
                ids = self._word(stem)
                if ids is None:
                    others.append(word)
                else:
                    self.ids[word] = ids + mark
        self.ids.update(zip(others, self._encoded(others)))

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers."""
        if "<|" not in text:  # special tokens alone are spelled in one case only
            text = text.encode().lower().decode()
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.ids.__getitem__, words))
        except KeyError:
            self._learn(words)
            return b"".join(map(self.ids.__getitem__, words))


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is the only one it has
    return WordEncoder(tokenizer_json)


@dataclass
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 4096
    loss_tokens: int = 4096


@dataclass
class Example:
    """A tokenised document, of which the ids before ``start`` are already placed."""

    doc_id: int | None
    ids: bytes
    prompt: int = 0
    start: int = 0

    @property
    def total(self) -> int:
        return len(self.ids) // 4

    def loss(self, length: int) -> int:
        end = self.start + length
        return max(0, end - max(self.start, self.prompt))

    def fitting(self, tokens: int, loss_tokens: int) -> int:
        """Length of the longest next piece within both limits."""
        without_loss = max(0, self.prompt - self.start)
        return min(self.total - self.start, tokens, without_loss + loss_tokens)


class Pool:
    """Pending examples, with their demands as one matrix for the dot products."""

    def __init__(self, limits: Limits):
        self.scale = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self.examples: list[Example] = []
        self.needs = np.empty((0, 3))

    def extend(self, examples: list[Example]) -> None:
        if examples:
            self.examples += examples
            self.needs = np.vstack([self.needs, *(self._need(e) for e in examples)])

    def _need(self, example: Example) -> np.ndarray:
        left = example.total - example.start
        return np.array([[left, 1, example.loss(left)]], dtype=float)

    def best(self, room: np.ndarray) -> tuple[int, bool]:
        """The example whose demand has the largest dot product with the room left, and whether it fits whole."""
        score = (self.needs / self.scale) @ (room / self.scale)
        fits = (self.needs <= room).all(axis=1)
        if fits.any():
            return int(np.where(fits, score, -1.0).argmax()), True
        return int(score.argmax()), False

    def placed(self, index: int, length: int) -> None:
        example = self.examples[index]
        example.start += length
        if example.start == example.total:
            del self.examples[index]
            self.needs = np.delete(self.needs, index, axis=0)
        else:
            self.needs[index] = self._need(example)[0]

    @property
    def tokens(self) -> int:
        return int(self.needs[:, 0].sum())


def pack(examples: Iterator[Example], limits: Limits, cut: bool = True, pool_size: int = 512) -> Iterator[list[tuple[Example, int, int]]]:
    """Yield sequences, each a list of ``(example, start, length)``.

    The longest-waiting example opens a sequence, so none is left behind. Then
    the example whose demand is best aligned with the remaining room (largest
    dot product) joins, as long as one fits. With ``cut``, the room that is
    still left takes the next part of the best-aligned example. At the end of
    the stream, what no longer fills a sequence goes into shorter ones whose
    lengths are powers of two, which need no padding.

    Without ``cut``, an example longer than a sequence is still cut, since it
    fits nowhere whole.
    """
    pool, more = Pool(limits), True
    while True:
        arrived, waiting = [], pool.tokens
        # many examples to choose from, and enough short ones to fill a sequence
        while more and (waiting < limits.tokens or len(pool.examples) + len(arrived) < pool_size and waiting < pool_size * limits.tokens):
            example = next(examples, None)
            more = example is not None
            if more:
                arrived.append(example)
                waiting += example.total
        pool.extend(arrived)
        if not pool.examples:
            return
        tokens = limits.tokens
        if cut and not more and waiting < tokens:
            tokens = 1 << (waiting.bit_length() - 1)
        room = np.array([tokens, limits.segments, limits.loss_tokens], dtype=float)
        sequence: list[tuple[Example, int, int]] = []
        index, whole = 0, bool((pool.needs[0] <= room).all())
        while whole or cut or not sequence:
            example = pool.examples[index]
            length = example.fitting(int(room[0]), int(room[2]))
            if not length:
                break
            sequence.append((example, example.start, length))
            room -= [length, 1, example.loss(length)]
            pool.placed(index, length)
            if room[0] < 1 or room[1] < 1 or not pool.examples:
                break
            index, whole = pool.best(room)
        yield sequence


def pack_documents(
    docs: DataFrame, tokenizer_json: str, limits: Limits | None = None, cut: bool = True, end_id: int = END_OF_TEXT
) -> DataFrame:
    """Tokenise all documents and pack them into sequences; one row per placed piece.

    A document's ids are those of its whole text and then ``end_id``. Each id
    lies in exactly one piece. A piece says where it starts in its document
    (``start``), how long it is, the CRC-32 of its ids, its document's length,
    and its place: ``sequence_id`` and the gapless ``offset`` in it.

    If ``docs`` has an integer column ``prompt_tokens``, that many leading ids
    bear no loss; otherwise all do. A missing text is empty and still brings
    ``end_id``; rows that share a doc_id are packed one by one; an empty table
    gives an empty result. Other columns are ignored.
    """
    limits = limits or Limits()
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    has_prompt = "prompt_tokens" in docs.columns
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value)

        def examples() -> Iterator[Example]:
            for frame in frames:
                ids = [None if pd.isna(i) else int(i) for i in frame["doc_id"]]
                prompts = frame["prompt_tokens"].fillna(0).astype(int) if has_prompt else [0] * len(frame)
                for doc_id, text, prompt in zip(ids, frame["text"], prompts):
                    yield Example(doc_id, encoder.encode(text or "") + end, prompt)

        rows = []
        first = TaskContext.get().partitionId() << 40
        for number, sequence in enumerate(pack(examples(), limits, cut)):
            offset, length = 0, sum(n for _, _, n in sequence)
            for example, start, n in sequence:
                crc = zlib.crc32(memoryview(example.ids)[4 * start : 4 * (start + n)])
                loss = max(0, start + n - max(start, example.prompt))
                rows.append((example.doc_id, start, n, crc, example.total, first + number, offset, loss, length))
                offset += n
            if len(rows) >= 10_000:
                yield _frame(rows)
                rows = []
        yield _frame(rows)

    columns = ["doc_id", "text", *["prompt_tokens"] * has_prompt]
    return docs.select(*columns).mapInPandas(pieces, PIECES)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [part.split()[0] for part in PIECES.split(", ")]
    return pd.DataFrame(rows, columns=names).astype("Int64")


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()
