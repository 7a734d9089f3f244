"""Short codes for vectors: a codebook for each part of the vector.

Vectors become whole numbers and are cut into equal parts. Each part position
has a codebook that Lloyd's rounds improve: every part goes to the nearest
entry, then each entry moves to the mean of its parts.

A task finds the nearest entries with two trees of boxes, one over its parts
and one over the entries. The distance bounds of a pair of boxes rule out most
combinations at once. Where one entry is left for a whole box, the box's
cached sum goes to it; only parts in undecided small boxes are measured one by
one, in exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.joins import join_group_totals, stored
from careflow.sources.tables import read_table

SCALE = 256
_LEAF = 16  # parts in the smallest boxes


class BoxTree:
    """A balanced tree over points. Level k has 2**k boxes with equal numbers of
    places; places beyond the points repeat the first point and weigh nothing."""

    def __init__(self, points: np.ndarray, leaf: int):
        levels = max(0, (-(-len(points) // leaf) - 1).bit_length())
        places = leaf << levels
        order = np.concatenate((np.arange(len(points)), np.zeros(places - len(points), np.int64)))
        weight = np.arange(places) < len(points)
        self.low, self.high, self.sums, self.counts = [], [], [], []
        for level in range(levels + 1):
            boxes = points[order].reshape(1 << level, -1, points.shape[1])
            weights = weight.reshape(1 << level, -1)
            self.low.append(boxes.min(axis=1))
            self.high.append(boxes.max(axis=1))
            self.sums.append((boxes * weights[:, :, None]).sum(axis=1))
            self.counts.append(weights.sum(axis=1))
            if level < levels:  # halve each box along its longest side
                side = (self.high[-1] - self.low[-1]).argmax(axis=1)
                along = np.take_along_axis(boxes, side[:, None, None], axis=2)[:, :, 0]
                rank = np.argsort(along, axis=1, kind="stable") + np.arange(1 << level)[:, None] * boxes.shape[1]
                order, weight = order[rank.ravel()], weight[rank.ravel()]
        self.order, self.weight, self.levels = order, weight, levels


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For points and entries of whole numbers: the index of each point's
    nearest entry (the lower of equally near ones), and each entry's sum and
    number of points."""
    parts, book = BoxTree(points, _LEAF), BoxTree(entries, 1)
    nearest = np.zeros(len(parts.order), np.int64)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    box, other = np.zeros(1, np.int64), np.zeros(1, np.int64)
    level = depth = 0
    while True:
        low, high = parts.low[level][box], parts.high[level][box]
        low2, high2 = book.low[depth][other], book.high[depth][other]
        least = np.square(np.maximum(0, np.maximum(low - high2, low2 - high))).sum(axis=1)
        most = np.square(np.maximum(high - low2, high2 - low)).sum(axis=1)
        starts = np.flatnonzero(np.diff(box, prepend=-1))  # pairs are ordered by box
        sizes = np.diff(starts, append=len(box))
        possible = least <= np.repeat(np.minimum.reduceat(most, starts), sizes)
        box, other = box[possible], other[possible]
        if depth == book.levels:
            alone = np.bincount(box, minlength=1 << level)[box] == 1
            width = len(parts.order) >> level
            entry = book.order[other[alone]]
            nearest.reshape(-1, width)[box[alone]] = entry[:, None]
            np.add.at(sums, entry, parts.sums[level][box[alone]])
            np.add.at(counts, entry, parts.counts[level][box[alone]])
            box, other = box[~alone], other[~alone]
            if level == parts.levels or not len(box):
                break
        if depth < book.levels:
            depth += 1
            box, other = np.repeat(box, 2), np.repeat(2 * other, 2) + np.tile([0, 1], len(other))
        if level < parts.levels:
            level += 1
            # Both halves of a box keep its whole list of entries, one half after the other.
            starts = np.flatnonzero(np.diff(box, prepend=-1))
            sizes = np.diff(starts, append=len(box))
            rows = np.repeat(starts, 2), np.repeat(sizes, 2)
            take = np.arange(int(rows[1].sum())) + np.repeat(rows[0] - (np.cumsum(rows[1]) - rows[1]), rows[1])
            half = np.repeat(np.tile([0, 1], len(starts)), rows[1])
            box, other = 2 * box[take] + half, other[take]
    if len(box):
        entry = book.order[other]
        members = parts.order.reshape(-1, _LEAF)[box]
        distance = np.square(points[members] - entries[entry][:, None, :]).sum(axis=2)
        starts = np.flatnonzero(np.diff(box, prepend=-1))
        best = np.minimum.reduceat(distance * len(entries) + entry[:, None], starts, axis=0) % len(entries)
        nearest.reshape(-1, _LEAF)[box[starts]] = best
        real = parts.weight.reshape(-1, _LEAF)[box[starts]]
        np.add.at(sums, best[real], points[members[starts][real]])
        counts += np.bincount(best[real], minlength=len(entries))
    out = np.empty(len(points), np.int64)
    out[parts.order[parts.weight]] = nearest[parts.weight]
    return out, sums, counts


def _whole(column: pa.Array, parts: int, entries: int) -> np.ndarray:
    """Vectors as integers floor(256 x), shaped (rows, parts, part length).
    Magnitudes stop where squared distances would leave 64 bits (2**26 for
    parts of four), far beyond any embedding."""
    values = np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(column), parts, -1)
    largest = isqrt((1 << 62) // (max(entries, 1) * values.shape[2])) // 2
    return np.floor(np.clip(values * SCALE, -largest, largest)).astype(np.int64)


def usable(vector_col: str, size: int | None = None):
    """True for a vector without NULL or non-finite components, and of this length if given."""
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0 if size is None else F.size(vector) == size), F.lit(False))


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                  id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """Codebooks shaped (parts, entries, part length), from ``rounds`` of Lloyd's method.

    The first entries are the parts of the ``entries`` vectors with the
    smallest ids, so fewer vectors give fewer entries. Each round moves an
    entry to the rounded-down mean of its parts; an entry without parts stays.
    The driver receives one sum per part position and entry.
    """
    kept = vectors.filter(usable(vector_col)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    size = len(first[0]["vector"])
    if size % parts or any(len(r["vector"]) != size for r in first):
        raise ValueError(f"vectors must have one length that {parts} divides")
    books = _whole(pa.array([list(r["vector"]) for r in first]), parts, entries).transpose(1, 0, 2).copy()
    same = kept.filter(F.size("vector") == size).select("vector")
    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                if len(batch):
                    values = _whole(batch.column(0), parts, entries)
                    for p in range(parts):
                        _, s, n = nearest_entries(values[:, p], books[p])
                        sums[p] += s
                        counts[p] += n
            place = np.flatnonzero(counts.ravel())
            yield pa.record_batch([pa.array(place), pa.array(counts.ravel()[place]),
                                   pa.array(list(sums.reshape(-1, books.shape[2])[place]), pa.list_(pa.int64()))],
                                  names=["place", "n", "sums"])

        totals = same.mapInArrow(add_up, "place long, n long, sums array<long>").groupBy("place").agg(
            F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(size // parts)]).collect()
        moved = books.reshape(-1, books.shape[2]).copy()
        for place, n, *sums in totals:
            moved[place] = [s // n for s in sums]
        books = moved.reshape(books.shape)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Per usable vector: the id and label columns, ``code`` (the index of each
    part's nearest entry, two hex digits each; parts in order) and ``error``
    (squared distances to these entries, summed)."""
    parts, entries, width = books.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = _whole(batch.column(2), parts, entries)
                codes, error = np.empty((len(values), parts), np.uint8), np.zeros(len(values), np.int64)
                for p in range(parts):
                    found = nearest_entries(values[:, p], books[p])[0]
                    codes[:, p] = found
                    error += np.square(values[:, p] - books[p][found]).sum(axis=1)
                yield pa.record_batch([batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes]),
                                       pa.array(error)], names=["id", "label", "code", "error"])

    id_type, label_type = (vectors.schema[c].dataType.simpleString() for c in (id_col, label_col))
    rows = vectors.filter(usable(vector_col, parts * width)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    return rows.mapInArrow(encode, f"id {id_type}, label {label_type}, code string, error long").select(
        F.col("id").alias(id_col), F.col("label").alias(label_col), "code", "error")


def codebooks_sha256(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id",
                     vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Fit codebooks to all vectors and encode each with them.

    Returns the id column, ``code``, ``error``, ``label_error`` (error summed
    over the vectors of equal label; NULL labels are one group) and
    ``codebooks_sha256``. ``entries`` is at most 256.

    Vectors that are NULL or empty, or that have NULL or non-finite components,
    are left out, as are vectors of another length than those with the smallest
    ids. Repeated rows each count and each return. An empty table gives an
    empty one; other columns are not read. A task holds one Arrow batch of
    vectors at a time.
    """
    books = fit_codebooks(vectors, parts, entries, rounds, id_col, vector_col)
    coded = stored(encode_vectors(vectors, books, id_col, vector_col, label_col))
    return join_group_totals(coded, label_col, "error", "label_error").select(
        id_col, "code", "error", "label_error", F.lit(codebooks_sha256(books)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings: 16 parts, 64 entries each, two rounds."""
    return compress_vectors(read_table(spark, folder, "embeddings"))
