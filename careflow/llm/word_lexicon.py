"""BPE encoding with frequent words compiled into a transducer.

The corpus's most frequent words are merged once and compiled into a minimal
acyclic automaton whose states share common suffixes (Daciuk et al. 2000).
Edges count the words that sort before them, so walking a word also yields its
number, and with it the word's token ids. The automaton is a few flat arrays
in one file; Spark ships the file to the executors, whose workers map it into
memory together instead of holding copies. Words it does not know are merged
by the tokenizer's own rules, so the ids are exact for every text.
"""

from __future__ import annotations

import json
import os
import tempfile
import unicodedata
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
FREQUENT_WORDS = 50_000


class WordMerger:
    """A word-level BPE tokenizer file: split, merge and decode rules."""

    def __init__(self, tokenizer_file: str):
        import regex
        from tokenizers import Tokenizer
        self._merges = Tokenizer.from_file(tokenizer_file).model
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (spec["model"]["vocab"] | self.special).items()}
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letter = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}

    @staticmethod
    def normalise(text: str) -> str:
        """Composed lower case. A capital sigma always becomes the same small one."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def merge(self, word: str) -> list[int]:
        """Ids of one word, by the vocabulary's merges."""
        return [t.id for t in self._merges.tokenize("".join([self.letter[b] for b in word.encode("utf-8")]))]


_EDGE = np.dtype([("key", "<i8"), ("target", "<i4"), ("before", "<i4")])


def compile_words(words: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Minimal automaton of distinct non-empty words.

    Returns its edges, sorted by ``key`` (state * 256 + byte), each with its
    target state and the number of words that leave the source state earlier;
    and a flag per state that tells whether a word may end there.
    """
    registry: dict[tuple, int] = {}
    sizes: list[int] = []
    states: list[tuple] = []

    def freeze(node: list) -> int:
        final, edges = node
        signature = (final, tuple(edges))
        if signature not in registry:
            registry[signature] = len(states)
            states.append(signature)
            sizes.append(final + sum(sizes[t] for _, t in edges))
        return registry[signature]

    path: list[list] = [[False, []]]
    previous = b""
    for word in [*sorted(set(words)), None]:
        shared = len(os.path.commonprefix((previous, word))) if word is not None else 0
        while len(path) > shared + 1:  # nothing can be added below this node any more
            done = freeze(path.pop())
            path[-1][1].append((previous[len(path) - 1], done))
        if word is not None:
            path += [[False, []] for _ in word[shared:]]
            path[-1][0] = True
            previous = word
    root = freeze(path[0])
    edges = []
    for number, (final, out) in enumerate(states):
        before = int(final)
        for byte, target in out:
            edges.append((number * 256 + byte, target, before))
            before += sizes[target]
    edges = np.array(sorted(edges), dtype=_EDGE)
    finals = np.array([final for final, _ in states] + [root], dtype="<i4")  # the last entry names the root
    return edges, finals


class Lexicon:
    """Words with their ids, as arrays that may lie in a mapped file."""

    PARTS = ("edges", "finals", "starts", "ids")

    def __init__(self, edges: np.ndarray, finals: np.ndarray, starts: np.ndarray, ids: np.ndarray):
        self.edges, self.finals, self.starts, self.ids = edges, finals, starts, ids

    @classmethod
    def build(cls, words: Iterable[str], merger: WordMerger) -> Lexicon:
        ordered = sorted({w.encode("utf-8") for w in words if w})
        edges, finals = compile_words(ordered)
        merged = [merger.merge(w.decode("utf-8")) for w in ordered]
        starts = np.cumsum([0, *map(len, merged)]).astype("<i4")
        return cls(edges, finals, starts, np.array([i for m in merged for i in m], dtype="<u4"))

    def save(self, file: str) -> None:
        """Write one file: the parts' byte lengths, then the parts."""
        parts = [np.ascontiguousarray(getattr(self, name)).tobytes() for name in self.PARTS]
        with open(file, "wb") as f:
            f.write(np.array([len(p) for p in parts], dtype="<i8").tobytes() + b"".join(parts))

    @classmethod
    def map(cls, file: str) -> Lexicon:
        """Open a saved lexicon without reading it into memory."""
        data = np.memmap(file, dtype=np.uint8, mode="r")
        ends = 32 + np.cumsum(data[:32].view("<i8"))
        kinds = (_EDGE, "<i4", "<i4", "<u4")
        return cls(*(data[a:b].view(k) for a, b, k in zip([32, *ends], ends, kinds, strict=False)))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Each word's number, or -1. All words take one step at a time together."""
        number = np.zeros(len(words), dtype=np.int64)
        state = np.full(len(words), self.finals[-1], dtype=np.int64)
        length = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        start = np.cumsum(length) - length
        active, step, keys = np.flatnonzero(length), 0, self.edges["key"]
        number[length == 0] = -1
        while len(active) and len(keys):
            wanted = state[active] * 256 + data[start[active] + step]
            edge = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            found = keys[edge] == wanted
            number[active[~found]] = -1
            active, edge = active[found], edge[found]
            state[active] = self.edges["target"][edge]
            number[active] += self.edges["before"][edge]
            step += 1
            active = active[length[active] > step]
        if not len(keys):
            number[:] = -1
        ended = (number >= 0) & (self.finals[:-1][state] == 1)
        return np.where(ended, number, -1)


class TextEncoder:
    """Ids of whole texts, through a lexicon and exact merges for other words."""

    def __init__(self, merger: WordMerger, lexicon: Lexicon, max_known: int = 300_000):
        self._merger, self._lexicon, self._max_known = merger, lexicon, max_known
        self._known: dict[str, bytes] = {}  # ids of stretches between spaces, which no token crosses

    def _learn(self, stretches: list[str]) -> None:
        if not stretches:
            return
        words = self._merger.words
        normal = self._merger.normalise(" ".join(stretches)).split(" ")  # no character composes with a space
        split = [[s] if s.isascii() and s.isalpha() else words(s) for s in normal]
        distinct = list({w for ws in split for w in ws})
        numbers = self._lexicon.numbers([w.encode("utf-8") for w in distinct])
        known, unseen = numbers >= 0, np.flatnonzero(numbers < 0)
        starts, ends = self._lexicon.starts[numbers[known]] * 4, self._lexicon.starts[numbers[known] + 1] * 4
        data = memoryview(self._lexicon.ids).cast("B")
        ids = {distinct[i]: data[a:b].tobytes() for i, a, b in zip(
            np.flatnonzero(known).tolist(), starts.tolist(), ends.tolist(), strict=True)}
        ids.update((distinct[i], array("I", self._merger.merge(distinct[i])).tobytes()) for i in unseen.tolist())
        self._known.update((s, ids[ws[0]] if len(ws) == 1 else b"".join([ids[w] for w in ws]))
                           for s, ws in zip(stretches, split, strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        merger, known = self._merger, self._known
        if len(known) > self._max_known:
            known.clear()
        plain = [[(p, None) if i % 2 == 0 else ("", merger.special[p]) for i, p in enumerate(merger.split_special(t))]
                 if "<|" in t else [(t, None)] for t in texts]
        parts = [[(p.split(" "), special) for p, special in pieces] for pieces in plain]
        self._learn(list({s for pieces in parts for ss, _ in pieces for s in ss} - known.keys()))
        out = []
        for pieces in parts:
            ids = b"".join([b"".join(map(known.__getitem__, ss)) if special is None
                            else np.array([special], dtype="<u4").tobytes() for ss, special in pieces])
            out.append(np.frombuffer(ids, dtype="<i4"))
        return out

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self._merger.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _shared_encoder(lexicon: str, tokenizer_file: str) -> TextEncoder:
    """One encoder per worker process, so that later tasks find what earlier ones learnt."""
    return TextEncoder(WordMerger(tokenizer_file), Lexicon.map(SparkFiles.get(lexicon)))


def frequent_words(docs: DataFrame, text_col: str, limit: int) -> list[str]:
    """The corpus's most frequent lower-case words, at most ``limit``."""
    word = F.explode(F.split(F.lower(F.col(text_col)), r"[^\p{L}]+")).alias("word")
    counts = docs.select(word).filter("word != ''").groupBy("word").count()
    # The aggregate lets one task merge the partitions' words, so only the final ones reach the driver.
    top = counts.orderBy(F.col("count").desc(), "word").limit(limit)
    return top.agg(F.collect_list("word").alias("words")).first()["words"]


def ship_lexicon(spark: SparkSession, words: list[str], tokenizer_file: str) -> str:
    """Compile words and hand the file to every executor, present and future.
    Returns the name under which ``SparkFiles.get`` finds it."""
    name = f"lexicon-{uuid.uuid4().hex}"
    file = os.path.join(tempfile.mkdtemp(prefix="careflow-"), name)
    Lexicon.build((WordMerger.normalise(w) for w in words), WordMerger(tokenizer_file)).save(file)
    spark.sparkContext.addFile(file)
    return name


def encode_texts(text: Column, lexicon: str, tokenizer_file: str) -> Column:
    """Token ids of whole texts and what they decode to, as a struct of ``ids``
    (array<int>) and ``decoded``. NULL counts as empty, which has no ids.

    Decoding includes special tokens; this kind of tokenizer has no decoder
    and joins its tokens by spaces. ``lexicon`` is a name from ``ship_lexicon``.
    """
    @F.arrow_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _shared_encoder(lexicon, tokenizer_file)
        for texts in batches:
            parts = [_encoded(encoder, texts[at:at + 500].to_pylist()) for at in range(0, max(len(texts), 1), 500)]
            yield pa.concat_arrays(parts)

    return encode(F.coalesce(text, F.lit("")))


def _encoded(encoder: TextEncoder, texts: list[str]) -> pa.Array:
    ids = encoder.encode(texts)
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))
    return pa.StructArray.from_arrays([lists, pa.array(map(encoder.decode, ids), pa.string())], ["ids", "decoded"])


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    lexicon = ship_lexicon(spark, frequent_words(docs, "text", FREQUENT_WORDS), tokenizer)
    encoded = docs.select("doc_id", encode_texts(F.col("text"), lexicon, tokenizer).alias("text")).select(
        "doc_id", "text.ids", "text.decoded")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
