"""Quality rules on a document's own text and on lines it shares with others.

A text first has to pass two base rules: enough words, and not mostly
repetition. Then lines are compared across documents. A line that many
different documents of one host carry is page furniture, not content: such
lines are removed, and a document with too little left is rejected.

Equal texts of a host count as one document. Many near copies of a document
still make all its lines frequent, so all of them are rejected. A pipeline that
drops near copies later can spare one text for each line that is the rarest
frequent one of rejected texts: near copies have that line in common, and other
documents rarely do.

Everything is DataFrame functions. Arrays are only ever passed as arguments of
higher-order functions, never referenced from inside a lambda, so each is
computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.joins import small_side
from careflow.session import materialize
from careflow.sources.tables import read_table

_SPACE = r"[\x20\x09-\x0D]+"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_SHARE = 50  # per cent of words
MAX_DOCUMENTS = 50
MIN_LEFT_SHARE = 20  # per cent of the characters in distinct lines


def _windows(words: Column, n: Column) -> Column:
    """Hash of each run of three words."""
    pairs = F.zip_with(words, F.slice(words, F.lit(2), n), lambda a, b: F.xxhash64(a, b))
    triples = F.zip_with(pairs, F.slice(words, F.lit(3), n), lambda a, b: F.xxhash64(a, b))
    return F.slice(triples, F.lit(1), F.greatest(n - 2, F.lit(0)))


def _with_covered_words(df: DataFrame) -> DataFrame:
    """Replace ``windows`` by ``n_repeat_words``, the number of words inside
    windows that occur twice or more.

    Sorting the windows with their places puts equal ones side by side. The
    places of windows with an equal neighbour are ordered again, and each adds
    the words up to the next one, three at most. Texts without equal windows
    skip the sorting. Each array has a step of its own, because the next one
    reads it more than once.
    """
    others = [c for c in df.columns if c != "windows"]
    after_first = lambda array: F.slice(array, F.lit(2), F.greatest(F.size(array), F.lit(1)))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = df.select(*others, F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("window"), i.alias("place"))))).alias("placed"))
    twins = F.zip_with("placed", after_first("placed"), lambda a, b: F.when(
        a["window"] == b["window"], F.array(a["place"], b["place"])))
    places = placed.select(*others, F.sort_array(F.array_distinct(F.flatten(F.filter(
        twins, lambda t: t.isNotNull())))).alias("places"))
    steps = F.zip_with("places", after_first("places"),
                       lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    covered = F.aggregate(steps, F.lit(0), lambda total, step: total + step)
    return places.select(*others, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def text_key(text: Column) -> Column:
    """16 bytes that name a text."""
    return F.unhex(F.md5(text))


def base_measures(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Each row's text and counts, the base verdict, and its distinct normalised
    lines as (hash, characters). Words are runs without ASCII white space."""
    read = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    split = read.select(
        "id", "host", "text", text_key(F.col("text")).alias("text_key"),
        (F.size(F.split("text", _SYMBOL)) - 1).cast("long").alias("n_symbols"),
        F.array_remove(F.split("text", _SPACE), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(_NOT_SPACE)).alias("lines"))
    counted = split.select(
        "id", "host", "text", "text_key", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _windows(F.col("words"), F.greatest(F.size("words"), F.lit(1))).alias("windows"),
        F.array_distinct(F.transform("lines", _normalised_line)).alias("lines"))
    measured = _with_covered_words(counted)
    return measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words")))


def _normalised_line(line: Column) -> Column:
    """Lines are the same when they agree in lower case and without outer spaces."""
    return F.struct(_line_hash(line).alias("hash"), F.char_length(line).alias("chars"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def _without_lines(text: Column, hashes: str) -> Column:
    """The text without the lines whose hashes the column ``hashes`` lists."""
    left = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(hashes, _line_hash(line)))
    return F.when(F.size(hashes) > 0, F.array_join(left, "\n")).otherwise(text)


def frequent_lines(texts: DataFrame, max_documents: int) -> DataFrame:
    """(host, hash, documents) of lines in more than ``max_documents`` of the
    distinct ``texts`` of a host."""
    lines = texts.select("host", F.explode(F.array_distinct("lines.hash")).alias("hash"))
    return lines.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("documents")).filter(
        F.col("documents") > max_documents)


def _verdicts(measures: DataFrame, max_documents: int, spare_copies: bool = False) -> DataFrame:
    """(host, text_key, left_share, passed, frequent) of each text that failed the
    base rules or has frequent lines; ``frequent`` lists the lines to remove.
    With ``spare_copies``, one text passes for each rarest line of rejected ones."""
    texts = materialize(measures.select("host", "text_key", "base_failed", "lines").dropDuplicates(["host", "text_key"]))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda n, line: n + line["chars"])
    lines = texts.filter(~F.col("base_failed")).select("host", "text_key", total.alias("total"), F.inline("lines"))
    found = materialize(lines.join(frequent_lines(texts, max_documents), ["host", "hash"]).groupBy(
        "host", "text_key", "total").agg(
        F.sum("chars").alias("removed"), F.min(F.struct("documents", "hash")).alias("rarest"),
        F.collect_set("hash").alias("frequent")).select(
        "host", "text_key", (100 * (1 - F.col("removed") / F.col("total"))).alias("left_share"), "rarest", "frequent"))
    spared = found.filter((F.col("left_share") < MIN_LEFT_SHARE) & F.lit(spare_copies)).groupBy("host", "rarest").agg(
        F.min("text_key").alias("text_key")).select("host", "text_key", F.lit(True).alias("spared"))
    none = F.array().cast("array<long>")
    failed = texts.filter("base_failed").select("host", "text_key", F.lit(100.0).alias("left_share"),
                                                F.lit(False).alias("passed"), none.alias("frequent"))
    return found.join(spared, ["host", "text_key"], "left").select(
        "host", "text_key", "left_share",
        (F.col("spared").isNotNull() | (F.col("left_share") >= MIN_LEFT_SHARE)).alias("passed"),
        F.when(F.col("spared").isNull(), F.col("frequent")).otherwise(none).alias("frequent")).unionByName(failed)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Measures and verdict for every row of ``docs``.

    Returns the id column, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and
    ``left_share`` (per cent of characters in lines that are not frequent) and
    ``text`` without its frequent lines, besides ``host`` and ``text_key``, which
    decide the verdict together. A document with under a fifth of its
    characters left is rejected. A text that fails the base rules keeps its
    lines. A NULL text counts as empty and fails the base rules; rows with a NULL host
    form one host. Repeated rows each get a row.
    """
    # Texts are measured again rather than stored: only what became of a few travels.
    measures = base_measures(docs, id_col, text_col, host_col)
    verdicts = small_side(materialize(_verdicts(measures, max_documents)))
    return measures.join(verdicts, ["host", "text_key"], "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce("passed", F.lit(True)).alias("kept"), F.coalesce("left_share", F.lit(100.0)).alias("left_share"),
        _without_lines(F.col("text"), "frequent").alias("text"), "host", "text_key")


def drop_rejected(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                  max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``docs`` without the rejected rows, and their texts without frequent
    lines; all columns are kept. Of near copies that only reject each other, one
    stays with all its lines, so that no story is lost with its copies."""
    measures = base_measures(docs.select(text_col, host_col), text_col, text_col, host_col)
    verdicts = small_side(materialize(_verdicts(measures, max_documents, spare_copies=True).select(
        F.col("host").alias("__host"), F.col("text_key").alias("__key"), F.col("passed").alias("__passed"),
        F.col("frequent").alias("__frequent"))))
    own = [F.coalesce(docs[host_col].cast("string"), F.lit("")) == F.col("__host"),
           text_key(F.coalesce(docs[text_col], F.lit(""))) == F.col("__key")]
    passed = docs.join(verdicts, own, "left").filter(F.coalesce("__passed", F.lit(True)))
    return passed.withColumn(text_col, _without_lines(F.col(text_col), "__frequent")).select(*docs.columns)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, verdict and text without frequent lines for all documents; a
    document's host is its source."""
    judged = judge_documents(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "left_share", "text")
