"""Exact duplicates, with frequent texts removed before the shuffle.

Misra-Gries counting finds every digest that may hold more than a given share
of the rows. Their group sizes and winners are then counted exactly and
broadcast (at most 1 / share rows), so a text that fills a third of the table
never travels to one task. All remaining digests are grouped by an ordinary
shuffle, in which no group exceeds that share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.joins import small_side
from careflow.session import materialize
from careflow.sources.tables import read_table

WHITE_SPACE = " \t\n\v\f\r"
FREQUENT_SHARE = 0.001


def text_digest(text_col: str) -> Column:
    """SHA-256 of a text without its white space; NULL counts as empty."""
    bare = F.translate(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, "")
    return F.unhex(F.sha2(bare, 256))


def _winners(rows: DataFrame) -> DataFrame:
    """Per digest: the row that stays, and how many rows there are."""
    return rows.groupBy("digest").agg(
        F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id", "tag"))
        .alias("winner"), F.count(F.lit(1)).alias("group_size"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """Find each document's group of equal texts and the row that stays.

    Texts are equal when identical without white space; NULL counts as empty.
    The row with the most characters stays, then the smallest id (NULL ids
    last), then any one of fully repeated rows. Returns one row per input row:
    the id column, ``keep_id``, ``group_size``, ``kept``, ``digest`` (binary)
    and ``n_chars``. An empty table gives an empty result.
    """
    length = F.char_length(F.coalesce(F.col(text_col), F.lit("")))
    rows = materialize(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest"),
                                   length.cast("long").alias("n_chars"), F.monotonically_increasing_id().alias("tag")))
    found = rows.select(F.xxhash64("digest").alias("h")).stat.freqItems(["h"], frequent_share).first()
    frequent = F.xxhash64("digest").isin(list(found[0] or []) if found else [])
    heavy = F.broadcast(_winners(rows.filter(frequent)))
    rest = rows.filter(~frequent)
    marked = rows.filter(frequent).join(heavy, "digest").unionByName(rest.join(_winners(rest), "digest"))
    return marked.select(F.col("id").alias(id_col), F.col("winner.id").alias("keep_id"), "group_size",
                         (F.col("tag") == F.col("winner.tag")).alias("kept"), "digest", "n_chars")


def keep_winners(docs: DataFrame, winners: DataFrame, digest: Column, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` that ``winners`` names by ``digest`` and id, all columns
    kept; of repeated rows one stays. ``winners`` has one row per digest, with
    columns ``digest``, ``keep_id``."""
    names = docs.columns
    wanted = winners.select(F.col("digest").alias("__digest"), F.col("keep_id").alias("__keep_id"),
                            F.col("repeated").alias("__repeated"))
    found = docs.withColumn("__own", digest).join(
        small_side(materialize(wanted)), (F.col("__own") == F.col("__digest")) & F.col(id_col).eqNullSafe(F.col("__keep_id")))
    single = found.filter(~F.col("__repeated")).select(*names)
    again = found.filter("__repeated").groupBy("__own").agg(F.first(F.struct(*names)).alias("__row"))
    return single.unionByName(again.select("__row.*"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per group of equal texts, chosen as in
    ``exact_copies``; all columns are kept."""
    copies = exact_copies(docs, id_col, text_col)
    length = F.char_length(F.coalesce(F.col(text_col), F.lit(""))).cast("string")
    # The winner is named by digest, length and id; more than one such row means repeated rows.
    same = copies.filter(F.col(id_col).eqNullSafe(F.col("keep_id")))
    key = lambda digest, n: F.concat(digest, F.encode(n, "UTF-8"))
    named = same.groupBy(key(F.col("digest"), F.col("n_chars").cast("string")).alias("digest")).agg(
        F.first("keep_id").alias("keep_id"), F.max("kept").alias("any"), (F.count(F.lit(1)) > 1).alias("repeated"))
    return keep_winners(docs, named.filter("any"), key(text_digest(text_col), length), id_col)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the row that stands for their text."""
    copies = exact_copies(read_table(spark, folder, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
