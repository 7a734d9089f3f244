"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A subword encoder's time and memory grow faster than the text. A huge text is
therefore encoded in chunks that overlap. Two neighbouring chunks are spliced
at a position inside the overlap where both have a token boundary and where
the vocabulary proves it stable: no piece of the vocabulary contains the two
characters on its sides next to each other, so no merge can ever cross it,
whatever stands further away. If an overlap has no such position, it is
widened; in the worst case the chunks grow together and the count stays exact.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"


class ChunkedCounter:
    """Counts tokens as the sentencepiece model does for the whole text.

    Texts of over ``chunk`` UTF-8 bytes are encoded in chunks of that size
    that share ``overlap`` bytes at first.
    """

    def __init__(self, model_file: str, chunk: int = 1 << 16, overlap: int = 256):
        from sentencepiece import SentencePieceProcessor
        self._model = SentencePieceProcessor(model_file=model_file)
        self._chunk, self._overlap = chunk, overlap
        # [a, b] is True when some piece has a character ending in byte a before one starting with byte b.
        self._joined = np.zeros((256, 256), dtype=bool)
        for i in range(self._model.vocab_size()):
            piece = [c.encode() for c in self._model.id_to_piece(i).replace(_SPACE_MARK, " ")]
            for left, right in zip(piece, piece[1:], strict=False):
                self._joined[left[-1], right[0]] = True

    def count(self, texts: list[str]) -> list[int]:
        huge = {i for i, t in enumerate(texts) if len(t) > self._chunk // 4 and len(t.encode()) > self._chunk}
        rest = iter(self._model.encode([t for i, t in enumerate(texts) if i not in huge], num_threads=1))
        return [self._count_chunks(t.encode()) if i in huge else len(next(rest)) for i, t in enumerate(texts)]

    def _starts(self, raw: bytes, first: int, last: int) -> np.ndarray:
        """Where the tokens of this stretch start, as positions in ``raw``."""
        pieces = self._model.encode(raw[first:last].decode(), return_type="proto").pieces
        return np.fromiter((p.begin for p in pieces), np.int64, len(pieces)) + first

    def _stable(self, raw: bytes, starts: np.ndarray) -> np.ndarray:
        data = np.frombuffer(raw, np.uint8)
        return starts[~self._joined[data[starts - 1], data[starts]]]

    @staticmethod
    def _character(raw: bytes, at: int) -> int:
        """The start of the character at this position."""
        while at < len(raw) and raw[at] & 0xC0 == 0x80:
            at -= 1
        return at

    def _count_chunks(self, raw: bytes) -> int:
        total = done = first = 0  # tokens that start before `done` are counted
        last = self._character(raw, self._chunk)
        starts = self._starts(raw, first, last)
        while last < len(raw):
            overlap = self._overlap
            end = self._character(raw, min(last + self._chunk, len(raw)))
            while True:
                begin = self._character(raw, max(first, last - overlap))
                following = self._starts(raw, begin, end)
                common = np.intersect1d(starts[starts > max(begin, done)], following)
                common = self._stable(raw, common)
                if len(common) or begin == first:
                    break
                overlap *= 4
            if len(common):
                splice = common[len(common) // 2]
                total += int(np.count_nonzero((starts >= done) & (starts < splice)))
                done, first = int(splice), begin
            starts, last = following, end  # without a splice, this stretch now covers both chunks
        return total + int(np.count_nonzero(starts >= done))


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: the id column, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``limit`` tokens).

    The whole text counts, without begin or end tokens; NULL counts as empty,
    which has no tokens. Other columns of ``docs`` are not read.
    """
    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ChunkedCounter(model_file)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                tokens = counter.count(part.column(2).to_pylist())
                yield pa.record_batch([part.column(0), part.column(1), pa.array(tokens, pa.int64())],
                                      names=[id_col, "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(id_col, F.octet_length(text).cast("long").alias("n_bytes"), text.alias("__text"))
    return rows.mapInArrow(add_counts, f"`{id_col}` {kind}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
