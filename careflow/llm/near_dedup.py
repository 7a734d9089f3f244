"""Near duplicates by ProbMinHash (Ertl, 2020) over word shingles.

A document is the set of its five-word shingles. All weigh the same, however
often they occur, so that sketches estimate the very similarity by which pairs
are verified. Every shingle sends a random stream of arrivals, and each register
of the sketch keeps the shingle that arrives first. Two registers agree with the
Jaccard similarity of the documents. Streams end as soon as they can no longer
win a register.

Registers are grouped into bands. Documents that share a band are candidates.
Those whose sketches agree far too little are dropped, and the others are
verified by the exact Jaccard similarity of their whole texts. A band shared by
very many documents never produces all pairs: its most connected document is
compared with the others first. Only documents that are still in different
groups after that are compared further, in blocks of a fixed size that return
no more links than they have documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.components import connected_components
from careflow.llm.exact_dedup import keep_winners
from careflow.llm.hashing import mix, windows, word_hashes
from careflow.llm.joins import small_side, stored
from careflow.session import materialize
from careflow.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5  # two texts of similarity 0.8 share no band once in 14,000 cases
MARGIN = 0.25  # over five standard deviations of the similarity that two sketches estimate
FEW = 32  # bands of more members are compared in blocks instead of by pairs
BLOCK = 256  # documents on each side of a block

_STEP = np.uint64(0x9E3779B97F4A7C15)


def distinct_shingles(words: np.ndarray) -> np.ndarray:
    """A text of fewer words than a shingle has one shingle, its words; a text
    without words has none."""
    return np.unique(windows(words, min(SHINGLE_WORDS, len(words))) if len(words) else words)


def sketches(documents: list[np.ndarray], registers: int) -> np.ndarray:
    """The winning shingle of each register, one row per document."""
    sizes = [len(s) for s in documents]
    shingle = np.concatenate(documents) if documents else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(documents)), sizes)
    first = np.full(len(documents) * registers, np.inf)
    winner = np.zeros(len(documents) * registers, np.uint64)
    time, active, step = np.zeros(len(shingle)), np.arange(len(shingle)), 0
    while len(active):
        step += 1
        random = mix(shingle[active] + np.uint64(step * int(_STEP) % 2**64))
        uniform = ((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53
        time[active] -= np.log(uniform)
        register = owner[active] * registers + (mix(random) % np.uint64(registers)).astype(np.int64)
        arrived = time[active]
        np.minimum.at(first, register, arrived)
        won = first[register] == arrived
        winner[register[won]] = shingle[active][won]
        last = first.reshape(-1, registers).max(axis=1)
        active = active[arrived < last[owner[active]]]
    return winner.reshape(-1, registers)


def similarity(x: np.ndarray, y: np.ndarray) -> float:
    """Share of distinct shingles that two texts have in common (Jaccard)."""
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return shared / max(len(x) + len(y) - shared, 1)


def _text_sketches(docs: DataFrame) -> DataFrame:
    """(id, raw, words, bands, marks): names of the text and of its word sequence,
    band hashes, and one byte of every register."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                words = [word_hashes(t.lower()) for t in part.column(2).to_pylist()]
                found = sketches([distinct_shingles(w) for w in words], BANDS * ROWS).reshape(-1, BANDS, ROWS)
                band = salt + np.zeros((len(words), 1), np.uint64)
                for i in range(ROWS):
                    band = mix(band * _STEP + found[:, :, i])
                names = [hashlib.blake2b(w.tobytes(), digest_size=16).digest() for w in words]
                bands = [b.view(np.int64) if len(w) else [] for b, w in zip(band, words, strict=True)]
                marks = [m.tobytes() for m in mix(found.reshape(len(words), -1)).astype(np.uint8)]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(names, pa.binary()),
                                       pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                                      names=["id", "raw", "words", "bands", "marks"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", F.unhex(F.md5("text")).alias("raw"), "text").mapInArrow(
        sketch, f"id {kind}, raw binary, words binary, bands array<long>, marks binary")


def _text_similarities(a: pd.Series, b: pd.Series) -> pd.Series:
    shingles = lru_cache(2048)(lambda text: distinct_shingles(word_hashes(text.lower())))
    return pd.Series([similarity(shingles(x), shingles(y)) for x, y in zip(a, b, strict=True)], dtype="float64")


def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    x, y = (np.frombuffer(b"".join(m), np.uint8).reshape(-1, BANDS * ROWS) for m in (a, b))
    return pd.Series((x == y).mean(axis=1), dtype="float64")


def _promising(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose sketches do not rule out the similarity, so that only their texts travel."""
    marks = small_side(stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(
        nodes, "node").select("node", "marks")))
    joined = pairs.join(marks.toDF("a", "a_marks"), "a").join(marks.toDF("b", "b_marks"), "b")
    agreement = F.pandas_udf(_agreement, "double")
    return joined.filter(agreement("a_marks", "b_marks") >= threshold - MARGIN).select("a", "b")


def _texts(wanted: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, text) of the wanted nodes."""
    named = small_side(stored(wanted.join(nodes, "node").select("node", "raw")))
    return docs.select(F.unhex(F.md5("text")).alias("raw"), "text").join(named, "raw").dropDuplicates(
        ["node"]).select("node", "text")


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of nodes whose whole texts are similar enough."""
    pairs = stored(_promising(pairs, nodes, threshold))
    texts = _texts(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), nodes, docs)
    joined = pairs.join(texts.toDF("a", "a_text"), "a").join(texts.toDF("b", "b_text"), "b")
    measure = F.pandas_udf(_text_similarities, "double")
    return joined.filter(measure("a_text", "b_text") >= threshold).select("a", "b")


def _block_links(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the waiting documents of a block and its other ones, as
    many as it takes to connect the groups that they belong to."""
    block = block.drop_duplicates(["waits", "node"])
    waits = block["waits"].to_numpy()
    nodes, roots = block["node"].to_numpy(), block["root"].tolist()
    shingles = [distinct_shingles(word_hashes(text.lower())) for text in block["text"]]
    sizes = np.array([len(s) for s in shingles])
    distinct, codes = np.unique(np.concatenate(shingles), return_inverse=True)
    ends = np.cumsum(sizes)
    others = np.flatnonzero(~waits)
    owner = np.repeat(np.arange(len(others)), sizes[others])
    theirs = np.concatenate([codes[ends[i] - sizes[i]:ends[i]] for i in others]) if len(others) else codes[:0]
    joined: dict[int, int] = {}

    def top(root: int) -> int:
        while root in joined:
            root = joined[root]
        return root

    links = []
    for i in np.flatnonzero(waits):
        own = np.zeros(len(distinct), dtype=bool)
        own[codes[ends[i] - sizes[i]:ends[i]]] = True
        shared = np.bincount(owner[own[theirs]], minlength=len(others))
        alike = shared >= threshold * (sizes[i] + sizes[others] - shared)
        for j in others[alike]:
            x, y = top(roots[i]), top(roots[j])
            if x != y:
                joined[x] = y
                links.append((nodes[i], nodes[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _linked_by_blocks(rows: DataFrame, nodes: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between each waiting member of a band and all its members in other groups."""
    part = lambda sides: F.pmod(F.xxhash64("node"), F.col(sides))
    each = lambda sides: F.explode(F.sequence(F.lit(0).cast("long"), F.col(sides) - 1))
    rows = rows.withColumn("rows", F.ceil(F.col("n_waiting") / BLOCK)).withColumn(
        "columns", F.ceil(F.col("members") / BLOCK))
    kept = ["band", "node", "root"]
    blocks = rows.filter("waits").select(
        *kept, F.lit(True).alias("waits"), part("rows").alias("x"), each("columns").alias("y")).unionByName(
        rows.select(*kept, F.lit(False).alias("waits"), each("rows").alias("x"), part("columns").alias("y")))

    return blocks.join(_texts(rows.select("node").distinct(), nodes, docs), "node").groupBy(
        "band", "x", "y").applyInPandas(lambda block: _block_links(block, threshold), "a long, b long")


def similar_groups(nodes: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """(node, root) for nodes with a similar text; ``nodes`` holds distinct
    texts (node, raw, bands, marks), ``docs`` the texts themselves.

    First, the member of each band that shares the most bands with others is
    compared with all its members; that joins most true groups. Then each
    member outside the band's largest group is compared with all members of
    other groups, pair by pair in small bands and in blocks in large ones. Two
    members of the largest group are linked already, so no link between
    candidates is missed.
    """
    rows = nodes.select("node", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").count().filter("count > 1")
    rows = stored(rows.join(shared, "band"))
    popular = rows.groupBy("node").agg(F.sum("count").alias("popularity"))
    best = rows.join(popular, "node").groupBy("band").agg(F.max(F.struct("popularity", "node"))["node"].alias("probe"))
    compared = stored(rows.join(best, "band").filter("node != probe").select(
        F.least("node", "probe").alias("a"), F.greatest("node", "probe").alias("b")).distinct())
    links = stored(_verified(compared, nodes, docs, threshold))
    groups = connected_components(links)

    rows = rows.filter("count > 2").select("band", "node").join(groups, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    largest = rows.groupBy("band", "root").count().groupBy("band").agg(
        F.max(F.struct("count", "root")).alias("main"), F.sum("count").alias("members"))
    rows = stored(rows.join(largest.filter("main.count < members"), "band").select(
        "band", "node", "root", "members", (F.col("members") - F.col("main.count")).alias("n_waiting"),
        (F.col("root") != F.col("main.root")).alias("waits")))
    small = rows.filter(F.col("members") <= FEW)
    waiting = small.filter("waits").select("band", F.col("node").alias("other"), F.col("root").alias("other_root"))
    pairs = small.join(waiting, "band").filter("root != other_root").select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    pairs = stored(pairs.join(compared, ["a", "b"], "left_anti"))
    found = _verified(pairs, nodes, docs, threshold).unionByName(
        _linked_by_blocks(rows.filter(F.col("members") > FEW), nodes, docs, threshold))
    return connected_components(links.unionByName(found))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                threshold: float = SIMILARITY) -> DataFrame:
    """Group documents whose texts are linked by similarity ``threshold`` or more.

    Returns one row per input row: the id column, ``class_id`` (the smallest id
    in its group), ``class_size``, ``kept`` (true for one row of each group,
    with that id) and ``raw`` (16 bytes that name the text). Texts with the
    same words in the same order are always one group, whatever their case and
    white space; that includes all texts without words and NULL texts. An
    empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = materialize(_text_sketches(texts).withColumn("row", F.monotonically_increasing_id()))
    nodes = stored(rows.select("raw", "words", "bands", "marks").dropDuplicates(["words"])
                        .withColumn("node", F.monotonically_increasing_id()))
    groups = similar_groups(nodes.select("node", "raw", "bands", "marks"), texts, threshold)
    named = nodes.select("words", "node").join(groups, "node", "left").select(
        "words", F.coalesce("root", "node").alias("root"))
    placed = materialize(rows.select("id", "raw", "row", "words").join(named, "words").drop("words"))
    best = placed.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"),
                                      F.count(F.lit(1)).alias("class_size"))
    return placed.join(best, "root").select(
        F.col("id").alias(id_col), F.col("first.id").alias("class_id"), "class_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "raw")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row per group of near copies; all columns are kept."""
    copies = near_copies(docs, id_col, text_col, threshold).filter(F.col(id_col).eqNullSafe(F.col("class_id")))
    winners = copies.groupBy(F.col("raw").alias("digest")).agg(
        F.first("class_id").alias("keep_id"), F.max("kept").alias("any"), (F.count(F.lit(1)) > 1).alias("repeated"))
    return keep_winners(docs, winners.filter("any"), F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")))), id_col)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the group of similar texts they belong to."""
    return near_copies(read_table(spark, folder, "documents")).select("doc_id", "class_id", "class_size", "kept")
