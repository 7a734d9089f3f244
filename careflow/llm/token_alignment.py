"""Alignment of the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes; a token is the stretch between two cuts.
Places where both cut split the text into groups, and tokens whose bytes
overlap are linked. Most groups hold one token of each side, so the aligner
compares the two arrays of cuts at their present index shift, in steps that
double while they agree, and walks only the irregular groups token by token.

From all texts together follows how many documents hold each linked pair of
ids, and with it which partner is the usual one of an id.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.encoders import shared_text_ids
from careflow.llm.joins import stored
from careflow.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
_BLOCK = 8_000_000  # linked pairs that a task counts at a time


def diagonal_runs(cuts_a: np.ndarray, cuts_b: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Groups between common cuts of two rising arrays that end alike.

    Yields (i, j, run, size_a, size_b): from tokens i and j on, ``run`` groups of
    one token each, then one group of size_a and size_b tokens (0 and 0 when
    the text ends before one).
    """
    a, b = cuts_a.astype("<i4").tobytes(), cuts_b.astype("<i4").tobytes()
    ends_a, ends_b = cuts_a.tolist(), cuts_b.tolist()
    n, i, j = len(ends_a), 0, 0
    while i < n:
        x, y, step = i, j, 1
        while x < n and a[4 * x:4 * (x + step)] == b[4 * y:4 * (y + step)]:
            x, y, step = x + step, y + step, 2 * step
        while step > 1 and x < n:
            step //= 2
            if a[4 * x:4 * (x + step)] == b[4 * y:4 * (y + step)]:
                x, y = x + step, y + step
        run = min(x, n) - i
        p, q = i + run, j + run
        if p == n:
            yield i, j, run, 0, 0
            return
        while (end_a := ends_a[p]) != (end_b := ends_b[q]):
            if end_a < end_b:
                p += 1
            else:
                q += 1
        yield i, j, run, p + 1 - i - run, q + 1 - j - run
        i, j = p + 1, q + 1


def _counting(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many numbers as its size."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def link_tokens(cuts_a: np.ndarray, cuts_b: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Token positions of every linked pair, and for each side whether a token
    ends a group. One-to-one groups pair off as they stand; inside an irregular
    group each cut of either side starts a pair."""
    i, j, run, size_a, size_b = runs.T
    first_a, first_b = _counting(i, run), _counting(j, run)
    rough = size_a > 0
    i, j, size_a, size_b = (i + run)[rough], (j + run)[rough], size_a[rough], size_b[rough]
    tokens_a, tokens_b = _counting(i, size_a), _counting(j, size_b)
    cuts = np.union1d(cuts_a[tokens_a], cuts_b[tokens_b])
    ends_a, ends_b = np.zeros(len(cuts_a), bool), np.zeros(len(cuts_b), bool)
    ends_a[first_a] = ends_a[i + size_a - 1] = ends_b[first_b] = ends_b[j + size_b - 1] = True
    return (np.append(first_a, tokens_a[np.searchsorted(cuts_a[tokens_a], cuts)]),
            np.append(first_b, tokens_b[np.searchsorted(cuts_b[tokens_b], cuts)]), ends_a, ends_b)


class TokenAligner:
    """Encodes a text with a byte-level BPE file and a sentencepiece model, and aligns them."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        self._bytes = shared_text_ids(byte_file, special_as_text=True)
        self._pieces = model = SentencePieceProcessor(model_file=piece_file)
        names = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self._piece_bytes = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
                             for i, name in enumerate(names)]
        self._sizes_a = np.array([len(t) for t in self._bytes.token_bytes])
        self._sizes_b = np.array([len(t) for t in self._piece_bytes])
        self.sizes = len(self._sizes_a), len(self._sizes_b)
        # Each id as text: of A within and at the end of a group, then of B.
        self._written = [f"{i}{mark}".encode() for size, marks in zip(self.sizes, (",|", ",;"), strict=True)
                         for i in range(size) for mark in marks]

    def _groups(self, ids_a: np.ndarray, ids_b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> bytes:
        """The groups as text: A's ids, a bar, B's ids; a semicolon between groups."""
        last_a, last_b = np.flatnonzero(ends_a), np.flatnonzero(ends_b)
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + np.append(0, last_b + 1)[group_a]] = 2 * ids_a + ends_a
        order[np.arange(len(ids_b)) + (last_a + 1)[group_b]] = 2 * (self.sizes[0] + ids_b) + ends_b
        return b"".join(map(self._written.__getitem__, order.tolist()))[:-1]

    def align(self, text: str) -> tuple[int, int, int, int, str, np.ndarray]:
        """Token counts of both sides, groups, links, the SHA-256 of the groups'
        ids, and a number for each linked pair of ids (A's id times B's
        vocabulary size plus B's id)."""
        nothing = 0, 0, 0, 0, "", np.zeros(0, np.int64)
        ids_b = self._pieces.encode(text)
        if not text or b"".join(map(self._piece_bytes.__getitem__, ids_b)) != (" " + text).encode():
            return nothing
        ids_a = self._bytes.ids(" " + text).astype(np.int64)
        ids_b = np.array(ids_b)
        cuts_a, cuts_b = np.cumsum(self._sizes_a[ids_a]), np.cumsum(self._sizes_b[ids_b])
        runs = np.array(list(diagonal_runs(cuts_a, cuts_b)))
        at_a, at_b, ends_a, ends_b = link_tokens(cuts_a, cuts_b, runs)
        digest = hashlib.sha256(self._groups(ids_a, ids_b, ends_a, ends_b)).hexdigest()
        return (len(ids_a), len(ids_b), int(ends_a.sum()), len(at_a), digest,
                ids_a[at_a] * self.sizes[1] + ids_b[at_b])


@lru_cache(maxsize=1)
def shared_aligner(byte_file: str, piece_file: str) -> TokenAligner:
    """One aligner per worker process, built by its first task."""
    return TokenAligner(byte_file, piece_file)


def _aligned_texts(docs: DataFrame, byte_file: str, piece_file: str, id_col: str, text_col: str) -> DataFrame:
    """One row per document with its distinct linked pairs and how often each occurs."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(byte_file, piece_file)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                rows = []
                for text in part.column(1).to_pylist():
                    *figures, codes = aligner.align(text)
                    pairs, times = np.unique(codes, return_counts=True)
                    rows.append((*figures, pairs.astype(kind).tobytes(), times.astype("<u4").tobytes()))
                yield pa.record_batch([part.column(0), *map(pa.array, zip(*rows, strict=True))], schema=schema)

    kind = pair_type(shared_aligner(byte_file, piece_file).sizes)
    columns = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"
    id_type = docs.schema[id_col].dataType
    from pyspark.sql.pandas.types import to_arrow_type
    schema = pa.schema([("id", to_arrow_type(id_type)), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")),
                        ("groups_sha256", pa.string()), ("pairs", pa.binary()), ("times", pa.binary())])
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(align, f"id {id_type.simpleString()}, {columns}")


def pair_type(sizes: tuple[int, int]) -> str:
    """The smallest unsigned type that numbers every pair of ids."""
    return "<u4" if sizes[0] * sizes[1] <= 1 << 32 else "<u8"


def _numbers(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _pair_counts(aligned: DataFrame, kind: str, size_b: int) -> DataFrame:
    """Documents per linked pair, and whether no pair of the same A id has more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            pairs, documents = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.record_batch([pa.array(pairs.astype(np.int64)), pa.array(documents)], names=["pair", "documents"])

        for batch in batches:
            for at in range(0, len(batch), 500):
                waiting.append(_numbers(batch.column(0).slice(at, 500), kind))
                size += len(waiting[-1])
                if size >= _BLOCK:
                    yield counted()
                    waiting, size = [], 0
        if waiting:
            yield counted()

    counts = stored(aligned.select("pairs").mapInArrow(count, "pair long, documents long")
                    .groupBy("pair").agg(F.sum("documents").alias("documents")))
    id_a = F.expr(f"pair div {size_b}")
    highest = counts.groupBy(id_a.alias("id_a")).agg(F.max("documents").alias("highest"))
    # At most one row per id of A's vocabulary.
    return counts.withColumn("id_a", id_a).join(F.broadcast(highest), "id_a").select(
        "pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, frequent_pairs: int = 2_000_000,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers in every whole text.

    ``byte_file`` (A) is a byte-level BPE ``.json`` and encodes the text after
    one space; ``piece_file`` (B) is a sentencepiece model, which adds that
    space itself. Strings of special tokens are plain text to both. Returns per
    row of ``docs``: the id column, ``n_a`` and ``n_b`` (tokens), ``n_groups``
    (between common cuts), ``n_links`` (pairs of tokens that share bytes),
    ``n_best`` (links whose pair of ids is in as many documents as any pair of
    that A id), ``count_sum`` (documents that hold the pair, summed over links)
    and ``groups_sha256``.

    A text that is NULL or empty, or that B's normalisation changes, has zeros
    and an empty hash. Repeated rows count as documents of their own. Other
    columns are not read; an empty table gives an empty one. A task holds one
    text's tokens at a time, however long.

    At most ``frequent_pairs`` pairs, the ones in most documents, are sent to
    all tasks; links of rarer pairs meet their counts in a shuffle, where no
    key is hot because each is rare. The result is the same for any number.
    """
    size_a, size_b = shared_aligner(byte_file, piece_file).sizes
    kind = pair_type((size_a, size_b))
    aligned = stored(_aligned_texts(docs, byte_file, piece_file, id_col, text_col)
                     .withColumn("row", F.monotonically_increasing_id()))
    counts = stored(_pair_counts(aligned, kind, size_b))

    # Powers of two of the counts: a few dozen rows.
    power = F.floor(F.log2("documents")).cast("int")
    least, total = 64, 0
    for p, n in sorted(counts.groupBy(power.alias("p")).count().collect(), reverse=True):
        total += n
        if total > frequent_pairs:
            break
        least = p
    top = counts.filter(power >= least).toPandas().sort_values("pair")
    last = np.iinfo(np.int64).max  # stands for "not frequent"
    frequent = docs.sparkSession.sparkContext.broadcast(
        (np.append(top["pair"].to_numpy(np.int64), last), np.append(top["documents"].to_numpy(np.int64), 0),
         np.append(top["best"].to_numpy(np.int64), 0)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = frequent.value
        names = ["row", "pair", "times", "n_best", "count_sum"]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = part.column(0).to_numpy()
                pairs, times = _numbers(part.column(1), kind).astype(np.int64), _numbers(part.column(2), "<u4")
                sizes = np.array([len(t) // 4 for t in part.column(2).to_pylist()])
                place = np.searchsorted(known, pairs)
                rare = known[place] != pairs
                place[rare] = len(known) - 1
                ends = np.cumsum(sizes)
                sums = [np.diff(np.append(0, np.cumsum(values[place] * times)[ends - 1] * (ends > 0)), prepend=0)[1:]
                        if len(pairs) else np.zeros(len(rows), np.int64) for values in (best, documents)]
                # A row of its own for each document; its negative number is no pair's.
                yield pa.record_batch([pa.array(rows), pa.array(-1 - rows), pa.array(np.zeros(len(rows), np.int64)),
                                       *map(pa.array, sums)], names=names)
                if rare.any():
                    none = pa.array(np.zeros(int(rare.sum()), np.int64))
                    yield pa.record_batch([pa.array(np.repeat(rows, sizes)[rare]), pa.array(pairs[rare]),
                                           pa.array(times[rare].astype(np.int64)), none, none], names=names)

    looked_up = aligned.select("row", "pairs", "times").mapInArrow(
        look_up, "row long, pair long, times long, n_best long, count_sum long")
    rest = counts.filter(power < least)
    sums = looked_up.join(rest, "pair", "left").groupBy("row").agg(
        F.sum(F.col("n_best") + F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count_sum") + F.coalesce("documents", F.lit(0)) * F.col("times")).alias("count_sum"))
    return aligned.join(sums, "row").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Both tokenizers aligned over all documents."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align_documents(read_table(spark, folder, "documents"), os.path.join(tokenizers, BYTE_TOKENIZER),
                           os.path.join(tokenizers, PIECE_TOKENIZER))
