"""Conversations in reply order, from messages that quote each other.

A line that starts with ``>`` quotes someone; each further ``>`` quotes a
quotation. Consecutive lines of one level form a passage, which is normalised,
hashed and looked up among the passages and lines that the conversation's
messages say themselves, so it does not matter where its lines were wrapped.
The latest earlier message that said it is the original. A passage that nobody
said as a whole is looked up line by line, and its original is the latest
message that can have said all the lines found. The original quoted at the
lowest level is what the message replies to. Messages are then ordered by
thread, each reply after its parent, and lose their quotations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.scan import running_aggregates
from careflow.session import materialize

_QUOTE = r"^\s*((?:>\s*)+)"


def _words(line: Column) -> Column:
    """Lines are the same when they agree in letters and digits, whatever their case."""
    return F.trim(F.lower(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " ")))


def _passages(rows: DataFrame) -> DataFrame:
    """(row, conversation, turn, passage, level, whole, lines): hashes of each run
    of lines of one level, as a whole and line by line. Lines without letters
    and digits end a passage."""
    level = lambda line: F.size(F.split(F.regexp_extract(line, _QUOTE, 1), ">")) - 1
    split = rows.select("row", "conversation", "turn", F.transform(F.split("text", "\n"), lambda line: F.struct(
        level(line).alias("level"), _words(F.regexp_replace(line, _QUOTE, "")).alias("words"))).alias("lines"))
    edge = F.array(F.struct(F.lit(-1).alias("level"), F.lit("").alias("words")))
    parts = F.zip_with(F.concat(edge, "lines"), F.concat("lines", edge), lambda a, b: (
        a["level"] != b["level"]) | (a["words"] == "") | (b["words"] == ""))
    cuts = split.select("*", F.filter(F.transform(parts, lambda cut, i: F.when(cut, i)), lambda i: i.isNotNull()).alias(
        "cuts"))
    runs = F.zip_with("cuts", F.slice("cuts", F.lit(2), F.size("cuts")),
                      lambda a, b: F.slice("lines", a + 1, F.coalesce(b - a, F.lit(0))))
    said = F.filter(runs, lambda run: F.coalesce(F.get(run, F.lit(0))["words"] != "", F.lit(False)))
    return cuts.select("row", "conversation", "turn", F.posexplode(said).alias("passage", "run")).select(
        "row", "conversation", "turn", "passage", F.col("run")[0]["level"].alias("level"),
        F.xxhash64(F.array_join("run.words", " ")).alias("whole"),
        F.transform("run.words", lambda words: F.xxhash64(words)).alias("lines"))


def _originals(passages: DataFrame) -> DataFrame:
    """(row, level, original, n_lines) of each quoted passage that an earlier turn said."""
    hashes = F.array_distinct(F.concat(F.array("whole"), "lines"))
    turns = passages.select("conversation", "turn", (F.col("level") == 0).alias("own"), F.explode(hashes).alias("hash"))
    # One entry per turn and hash, so repeated lines and messages do not lengthen the scan.
    turns = turns.groupBy("conversation", "hash", "turn").agg(
        F.max("own").alias("own"), F.min("own").alias("only_own")).withColumn("said", F.when(F.col("own"), F.col("turn")))
    earlier = running_aggregates(turns, ["conversation", "hash"], F.shiftright("turn", 10), [F.col("turn")],
                                 [("max", "said", "original")], inclusive=False).filter(
        "NOT only_own AND original IS NOT NULL").select("conversation", "turn", "hash", "original")
    wanted = passages.filter("level > 0").select(
        "row", "conversation", "turn", "passage", "level", F.size("lines").alias("n"),
        F.posexplode(F.concat(F.array("whole"), "lines")).alias("line", "hash"))
    whole = F.max(F.when(F.col("line") == 0, F.col("original")))
    return wanted.join(earlier, ["conversation", "turn", "hash"]).groupBy("row", "passage", "level", "n").agg(
        F.coalesce(whole, F.min("original")).alias("original"),
        F.when(whole.isNotNull(), F.col("n")).otherwise(F.count(F.lit(1))).alias("n_lines"))


def link_quotations(messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                    role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per message, in reply order and without quotations.

    Returns the conversation, turn and role columns; ``parent_turn``, the turn
    it replies to, or NULL; ``thread_turn``, the turn that began its thread;
    ``position`` in the thread, from 0; ``n_linked``, the quoted lines found in
    an earlier turn; ``text`` without quoted lines; and ``formatted``, the text
    under its role mark. A quoted line that nobody said earlier links nothing
    and is removed all the same. NULL texts count as empty and NULL roles as
    ``unknown``; messages with a NULL conversation form one conversation, and a
    NULL turn comes first. Repeated rows each keep a row. An empty table gives
    an empty result.
    """
    rows = materialize(messages.select(
        F.col(conversation_col).alias("own_id"), F.coalesce(F.col(conversation_col).cast("string"), F.lit("")).alias(
            "conversation"), F.col(turn_col).alias("own_turn"), F.coalesce(F.col(turn_col).cast("long"), F.lit(
                -1)).alias("turn"), F.coalesce(F.col(role_col), F.lit("unknown")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row")))
    parents = _originals(materialize(_passages(rows))).groupBy("row").agg(
        F.min(F.struct(F.col("level"), (-F.col("original")).alias("latest"))).alias("nearest"),
        F.sum("n_lines").alias("n_linked")).select("row", (-F.col("nearest.latest")).alias("parent"), "n_linked")
    replies = materialize(rows.select("row", "conversation", "turn").join(parents, "row", "left"))
    threads = _threads(replies)
    own = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~line.rlike(_QUOTE)), "\n")
    placed = running_aggregates(
        replies.join(threads, ["conversation", "turn"]), ["conversation", "thread"], F.shiftright("turn", 10),
        [F.col("turn"), F.col("row")], [("count", None, "before")], inclusive=False)
    told = rows.drop("conversation", "turn").join(placed, "row").withColumn("text", F.trim(own))
    present = lambda turn: F.when(F.col(turn) >= 0, F.col(turn))
    return told.select(
        F.col("own_id").alias(conversation_col), F.col("own_turn").alias(turn_col), F.col("role").alias(role_col),
        present("parent").alias("parent_turn"), present("thread").alias("thread_turn"),
        F.col("before").cast("long").alias("position"), F.coalesce("n_linked", F.lit(0)).alias("n_linked"),
        "text", F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"), F.col("text")).alias("formatted"))


def _threads(replies: DataFrame) -> DataFrame:
    """(conversation, turn, thread): follow each turn's parent up to the first
    turn, doubling the distance in every pass. Of several messages with one
    turn, the earliest parent counts."""
    up = materialize(replies.groupBy("conversation", "turn").agg(F.min("parent").alias("above")).select(
        "conversation", "turn", F.coalesce("above", "turn").alias("thread")))
    moved = True
    while moved:
        above = up.select("conversation", F.col("turn").alias("thread"), F.col("thread").alias("top"))
        jumped = materialize(up.join(above, ["conversation", "thread"]).select(
            "conversation", "turn", F.col("top").alias("thread"), (F.col("top") != F.col("thread")).alias("moved")))
        moved = not jumped.filter("moved").isEmpty()
        up = jumped.drop("moved")
    return up
