"""Best-fit packing of tokenised documents into fixed-length sequences.

Long pieces (over a third of the capacity) share a sequence with at most one
other long piece, so they are matched greedily: the longest first, each with
the longest partner that still fits. Shorter pieces then go, longest first,
into the smallest gap that holds them.

Lengths are whole numbers up to the capacity, so the plan needs only the
number of pieces of each length. Pieces of one length are interchangeable:
the plan treats a run of equal sequences as one entry, which makes it as good
as packing piece by piece while its size depends on the capacity alone, never
on the number of documents. Each piece then finds its place from its position
among all pieces ordered by length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.functions.numbering import dense_number
from careflow.llm.encoders import shared_text_ids
from careflow.llm.joins import small_side, stored
from careflow.session import materialize
from careflow.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
_TEXT_BYTES = 1 << 19  # text that a worker encodes at a time, or one longer document


class PackingPlan:
    """Places for ``counts[length]`` pieces of each length.

    ``runs`` holds (first piece, length, pieces per sequence, first sequence,
    offset): from that piece on, pieces ordered by falling length are laid
    into consecutive sequences, so many to each, starting at the offset.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self._left = dict(sorted(((int(k), int(v)) for k, v in counts.items() if v), reverse=True))
        self._next, at = {}, 0
        for length, count in self._left.items():
            self._next[length] = at
            at += count
        self._gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, number of sequences), sorted
        self._match_long([n for n in self._left if 3 * n > capacity])
        for length in [n for n in self._left if 3 * n <= capacity]:
            self._fill(length)
        self.runs.sort()

    def _place(self, length: int, per_sequence: int, sequence: int, offset: int, pieces: int) -> None:
        self.runs.append((self._next[length], length, per_sequence, sequence, offset))
        self._next[length] += pieces
        self._left[length] -= pieces

    def _open(self, sequences: int) -> int:
        self.sequences += sequences
        return self.sequences - sequences

    def _match_long(self, lengths: list[int]) -> None:
        rising = sorted(lengths)
        for length in lengths:
            while self._left[length]:
                fits = bisect_left(rising, self.capacity - length + 1) - 1
                while fits >= 0 and not self._left[rising[fits]]:
                    rising.pop(fits)
                    fits -= 1
                partner = rising[fits] if fits >= 0 else None
                own = self._left[length]
                if partner == length and own == 1:
                    partner = rising[fits - 1] if fits and self._left[rising[fits - 1]] else None
                pairs = own if partner is None else min(own, self._left[partner])
                if partner == length:
                    pairs = own // 2
                first = self._open(pairs)
                self._place(length, 1, first, 0, pairs)
                if partner is not None:
                    self._place(partner, 1, first, length, pairs)
                if gap := self.capacity - length - (partner or 0):
                    insort(self._gaps, (gap, first, pairs))

    def _fill(self, length: int) -> None:
        while left := self._left[length]:
            at = bisect_left(self._gaps, (length, -1, -1))
            if at < len(self._gaps):
                gap, first, sequences = self._gaps.pop(at)
            else:
                sequences = -(-left // (self.capacity // length))
                gap, first = self.capacity, self._open(sequences)
            each = gap // length
            full = min(sequences, left // each)
            if full:
                self._place(length, each, first, self.capacity - gap, full * each)
                if rest := gap - each * length:
                    insort(self._gaps, (rest, first, full))
            some = self._left[length] if full < sequences else 0
            if some:
                self._place(length, some, first + full, self.capacity - gap, some)
                insort(self._gaps, (gap - some * length, first + full, 1))
            if untouched := sequences - full - bool(some):
                insort(self._gaps, (gap, first + full + bool(some), untouched))

    def places(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces at these positions."""
        start, length, each, sequence, offset = np.array(self.runs, dtype=np.int64).reshape(-1, 5).T
        run = np.searchsorted(start, positions, side="right") - 1
        nth = positions - start[run]
        return sequence[run] + nth // each[run], offset[run] + nth % each[run] * length[run]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document in pieces of at most ``capacity``.

    A document is its whole text's ids followed by ``end_id``; a NULL or empty
    text is the end id alone. Only longer documents are cut, into pieces of
    exactly ``capacity`` ids but for the first, which takes the remainder.
    Returns the id column, ``piece`` (from 0), ``start`` (the document's ids
    before the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers; ``numpy.frombuffer(ids, "<u4")``).
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_text_ids(tokenizer_file)
        for batch in batches:
            read = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False), dtype=np.int64)
            ends = np.flatnonzero(np.diff(read // _TEXT_BYTES, append=-1)) + 1
            for first, last in zip([0, *ends], ends, strict=False):
                rows = []
                texts = batch.column(1).slice(first, last - first).to_pylist()
                for row, ids in enumerate(encoder.encode(texts), first):
                    ids += end
                    total = len(ids) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    rows += [(row, n, a, b - a, ids[4 * a:4 * b])
                             for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                row, piece, start, length, ids = zip(*rows, strict=True)
                yield pa.record_batch([batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()),
                                       pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                                       pa.array(ids, pa.binary())], names=[id_col, "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("__text"))
    return texts.mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to
    ``capacity``; within a sequence the offsets have no gaps or overlaps.

    ``order`` settles which of several equally long pieces goes where. All
    other columns are carried along, so keep them small and attach token ids
    later, or drop them. An empty table stays empty.
    """
    # The range sort reads its input twice; storing the rows first keeps the tokeniser from running twice.
    numbered = dense_number(materialize(pieces), [F.col("length").desc(), *map(F.col, order)],
                            out="__position", start=0)
    # One row per distinct length: at most `capacity` rows reach the driver.
    counts = {r["length"]: r["count"] for r in numbered.groupBy("length").count().collect()}
    if any(not 1 <= n <= capacity for n in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan = PackingPlan(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(position: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.places(position.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    kept = [F.col(c) for c in pieces.columns if c not in ("sequence_id", "offset")]
    return numbered.withColumn("__place", place("__position")).select(*kept, "__place.sequence_id", "__place.offset")


def sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Join packed pieces that still carry ``ids`` into one row per sequence:
    ``sequence_id``, ``length``, ``doc_ids`` (the document of each piece) and
    ``ids``, both in offset order. A group holds at most one sequence's ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", F.col(id_col).alias("doc_id"))))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("__parts")).select(
        "sequence_id", "length", F.transform("__parts", lambda part: part["doc_id"]).alias("doc_ids"),
        F.aggregate("__parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids"))


def pack_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """All documents as packed token sequences, one row each (see ``sequences``).

    Pieces are encoded once and stored. Only their lengths take part in the
    packing; the ids join their places at the end.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, capacity).withColumn("row", F.monotonically_increasing_id()))
    places = materialize(pack(pieces.select("row", "length"), capacity, order=("row",)).drop("length"))
    return sequences(pieces.join(small_side(places), "row"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Place every document's token pieces; ids are reduced to a CRC-32."""
    pieces = token_pieces(docs, tokenizer_file, capacity)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
