"""Token alignment, vector codes and toxicity against plain restatements on small rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from careflow.llm import toxicity, vector_codes
from careflow.llm.joins import join_group_totals, stored
from careflow.llm.token_alignment import align_documents

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTE_BPE = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")

# Invented texts with odd characters, white space and special strings; NULL, empty and repeated rows.
TEXTS = [None, "", " ", "a", "It's the unbelievable thing, isn't it?", "It's the unbelievable thing, isn't it?",
         "é ñ 日本語  \t x<|endoftext|></s>", "▁ marked", "x" * 3000, "naïve\n\nfoo   bar " * 300, " wide　space\x00"]


def aligned_plainly(text: str):
    """Tokens as byte ranges; links and groups by comparing all of them."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    tokenizer, model = Tokenizer.from_file(BYTE_BPE), SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    letters = {c: i for i, c in enumerate(map(chr, range(256)))}
    others = [b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or 174 <= b)]
    letters.update({chr(256 + n): b for n, b in enumerate(others)})
    whole = (" " + text).encode()
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = model.encode(text)
    bytes_a = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
               else model.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return [], [], [], Counter()
    ends_a, ends_b = np.cumsum([*map(len, bytes_a)]), np.cumsum([*map(len, bytes_b)])
    links = Counter((x, y) for x, i, e in zip(a, ends_a, map(len, bytes_a), strict=True)
                    for y, j, f in zip(b, ends_b, map(len, bytes_b), strict=True) if max(i - e, j - f) < min(i, j))
    groups, start = [], 0
    for cut in sorted(set(ends_a.tolist()) & set(ends_b.tolist())):
        groups.append(",".join(str(i) for i, e in zip(a, ends_a, strict=True) if start < e <= cut) + "|"
                      + ",".join(str(i) for i, e in zip(b, ends_b, strict=True) if start < e <= cut))
        start = cut
    return a, b, groups, links


@pytest.mark.parametrize("frequent", [2_000_000, 3, 0])
def test_alignment_equals_comparing_all_tokens(spark, frequent):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, pair string, row string")
    plain = [aligned_plainly(t or "") for t in TEXTS]
    documents = Counter(pair for *_, links in plain for pair in links)
    highest = {a: max(n for (x, _), n in documents.items() if x == a) for a, _ in documents}
    rows = {r.doc_id: r for r in align_documents(docs, BYTE_BPE, PIECES, frequent_pairs=frequent).collect()}
    assert len(rows) == len(TEXTS)
    for i, (a, b, groups, links) in enumerate(plain):
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), links.total())
        assert r.count_sum == sum(documents[pair] * n for pair, n in links.items())
        assert r.n_best == sum(n for pair, n in links.items() if documents[pair] == highest[pair[0]])
        assert r.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
    assert rows[7].n_a == 0 and rows[9].n_groups > 1000
    assert align_documents(docs.limit(0), BYTE_BPE, PIECES).count() == 0


def test_nearest_entries_equal_measuring_all():
    draw = np.random.default_rng(3)
    for points, entries, spread in [(1, 1, 5), (17, 3, 2), (400, 64, 2), (3000, 64, 40), (500, 7, 1 << 26)]:
        x, e = draw.integers(-spread, spread, (points, 4)), draw.integers(-spread, spread, (entries, 4))
        e[-1] = e[0]  # equally near: the lower index wins
        nearest = np.square(x[:, None] - e[None]).sum(axis=2).argmin(axis=1)
        found, sums, counts = vector_codes.nearest_entries(x, e)
        assert (found == nearest).all() and (counts == np.bincount(nearest, minlength=entries)).all()
        assert all((sums[k] == x[nearest == k].sum(axis=0)).all() for k in range(entries))


def compressed_plainly(rows, parts, entries, rounds):
    kept = sorted((i, v, label) for i, v, label in rows if v and all(x is not None and np.isfinite(x) for x in v))
    x = np.floor(np.array([v for _, v, _ in kept]) * 256).astype(int).reshape(len(kept), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for r in range(rounds + 1):
        distance = np.square(x[:, :, None] - books[None]).sum(axis=3)
        codes = distance.argmin(axis=2)
        for p in range(parts if r < rounds else 0):
            for k in set(codes[:, p].tolist()):
                books[p, k] = x[codes[:, p] == k, p].sum(axis=0) // (codes[:, p] == k).sum()
    error = distance.min(axis=2).sum(axis=1).tolist()
    by_label = Counter()
    for (_, _, label), e in zip(kept, error, strict=True):
        by_label[label] += e
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return sorted((i, "".join(f"{c:02x}" for c in code), e, by_label[label], digest)
                  for (i, _, label), code, e in zip(kept, codes, error, strict=True))


def test_vector_codes_equal_plain_rounds(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=8).astype(np.float32).tolist(), i % 3 or None) for i in range(300)]
    rows += [(300, rows[0][1], 1), (301, None, 1), (302, [], 2), (303, [None] + [1.0] * 7, 1),
             (304, [float("nan")] + [1.0] * 7, 1), (-1, [float("inf")] + [1.0] * 7, 1)]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows],
                                    "vec_id long, embedding array<float>, label int, id string").repartition(3)
    found = vector_codes.compress_vectors(vectors, parts=4, entries=16)
    assert sorted(map(tuple, found.collect())) == compressed_plainly(rows, 4, 16, 2)
    few = vector_codes.compress_vectors(vectors.filter("vec_id < 5"), parts=4, entries=16)
    assert sorted(map(tuple, few.collect())) == compressed_plainly(rows[:5], 4, 16, 2)
    assert vector_codes.compress_vectors(vectors.limit(0)).count() == 0


def test_group_totals_with_and_without_large_groups(spark):
    rows = stored(spark.range(200).select((F.when(F.col("id") < 90, 1).when(F.col("id") > 99, F.col("id"))).alias("g"),
                                          F.col("id").alias("v")))
    want = Counter()
    for r in rows.collect():
        want[r.g] += r.v
    for most in (1, 4, 1000):
        found = join_group_totals(rows, "g", "v", "total", most).collect()
        assert len(found) == 200 and all(r.total == want[r.g] for r in found)


def test_toxic_texts_are_found_among_unlabelled_ones(spark):
    draw = np.random.default_rng(7)
    words = [f"w{i:03d}" for i in range(300)]
    # Made-up insults mark the toxic texts.
    rows = []
    for i in range(2000):
        text = [words[k] for k in draw.integers(0, 300, 60)]
        toxic = i % 8 == 0
        if toxic:
            for k in draw.integers(0, 60, 4):
                text[k] = ["blorknose", "grumpfhead", "blorkish"][k % 3]
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows] + [(None, None, "x"), (9999, "", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 2 == 0] + [(None, 1), (5, None)],
                                   "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_documents(docs, labels).collect()}
    held = [(found[i].predicted, y) for i, _, y in rows if found[i].held_out]
    assert len(found) == 2002 and len(held) > 300
    assert sum(p == y for p, y in held) / len(held) > 0.97
    assert found[9999].predicted == found[None].predicted == 0
    untaught = toxicity.score_documents(docs, labels.limit(0)).agg(F.max("score")).first()[0]
    assert untaught < 0.01
    assert toxicity.score_documents(docs.limit(0), labels).count() == 0
