"""The text operators on small rows, against plain restatements and the tokenizer libraries."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from careflow.llm import (exact_dedup, line_rules, near_dedup, packing, page_wrappers, quality_model, quotation_links,
                          sharding, token_counts, word_lexicon)
from careflow.llm.components import connected_components
from careflow.llm.encoders import TextIds

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTE_BPE = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, digest string, shard string"

# Invented texts: NULL, empty, repeated rows, odd white space and characters.
PROSE = " ".join(f"word{i % 97} of{i % 13}" for i in range(120))
TEXTS = [(1, PROSE), (2, PROSE.replace("word5 ", "other ")), (3, "a b\n\nc  d"), (3, "a b\n\nc  d"), (4, "ab cd"),
         (5, None), (6, ""), (None, "nobody"), (None, None), (7, "é ñ 日本\t語 <|endoftext|> it's"), (8, "x" * 9000),
         (9, PROSE * 40)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "s", "clash", "clash") for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_move_rows_only_into_the_new_shard(docs):
    keys = np.random.default_rng(1).integers(0, 2 ** 63, 20_000).astype(np.uint64)
    for n in (1, 8, 30):
        before, after = sharding.jump_hash(keys, n), sharding.jump_hash(keys, n + 1)
        moved = before != after
        assert (after[moved] == n).all() and abs(moved.mean() - 1 / (n + 1)) < 0.02
    rows = sharding.shard_layout(docs, 3).collect()
    assert len(rows) == len(TEXTS)
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_packing_plan_never_needs_many_more_sequences_than_tokens():
    for seed in range(30):
        rng = np.random.default_rng(seed)
        lengths = np.sort(rng.integers(1, 101, 400))[::-1]
        plan = packing.PackingPlan(dict(zip(*np.unique(lengths, return_counts=True), strict=True)), 100)
        sequence, offset = plan.places(np.arange(400))
        used = np.zeros((plan.sequences, 100), int)
        for n, s, o in zip(lengths, sequence, offset, strict=True):
            used[s, o:o + n] += 1
        assert used.max() == 1 and (np.diff(used, axis=1) <= 0).all()
        assert plan.sequences <= max(1.1 * lengths.sum() / 100 + 1, (lengths > 50).sum() + 1)


def test_packed_pieces_hold_every_token(docs, empty):
    from tokenizers import Tokenizer
    pieces = packing.token_pieces(docs, BYTE_BPE, 64)
    joined = packing.sequences(packing.pack(pieces, 64)).collect()
    expected = [Tokenizer.from_file(BYTE_BPE).encode(t or "", add_special_tokens=False).ids + [0] for _, t in TEXTS]
    assert sum(r.length for r in joined) == sum(map(len, expected)) == sum(len(r.ids) // 4 for r in joined)
    texts = [t or "" for _, t in TEXTS] + ["\n \n a", "a <|endoftext|>", "  ", "x \ny"]
    for text, ids in zip(texts, TextIds(BYTE_BPE).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(BYTE_BPE).encode(
            text, add_special_tokens=False).ids
    assert packing.pack_documents(empty, BYTE_BPE).count() == 0


def test_chunked_token_counts_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor
    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    whole, chunked = SentencePieceProcessor(model_file=file), token_counts.ChunkedCounter(file, chunk=200, overlap=4)
    texts = [t or "" for _, t in TEXTS] + ["é" * 900, "  " * 400 + "ab" * 300, "a\n" * 500]
    assert chunked.count(texts) == [len(whole.encode(t)) for t in texts]
    assert token_counts.count_tokens(docs, file).filter("n_tokens = 0").count() == 3


def test_lexicon_knows_exactly_its_words():
    words = [b"tap", b"taps", b"top", b"tops", b"stop", "é".encode()]
    edges, finals = word_lexicon.compile_words(words)
    lexicon = word_lexicon.Lexicon(edges, finals, np.zeros(1), np.zeros(1))
    assert len(finals) - 1 < 12  # suffixes are shared
    assert lexicon.numbers([*sorted(words), b"", b"ta", b"tapsy", b"x"]).tolist() == [0, 1, 2, 3, 4, 5, -1, -1, -1, -1]


def test_encoding_and_decoding_equal_the_library(spark, docs):
    from tokenizers import Tokenizer
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    name = word_lexicon.ship_lexicon(spark, word_lexicon.frequent_words(docs, "text", 20), file)
    more = docs.select("text").unionByName(spark.createDataFrame(
        [("J\u030c \u0130x  \u03a3\u039f\u03a3 don't<|endoftext|>a1b",), ("\u00e9 e\u0301 \u1fef \u2000x",)], "text string"))
    for r in more.select("text", word_lexicon.encode_texts(F.col("text"), name, file).alias("found")).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.found.ids == ids and r.found.decoded == library.decode(ids, skip_special_tokens=False)


def test_exact_copies_keep_the_longest_then_the_smallest_id(docs, empty):
    rows = exact_dedup.exact_copies(docs, frequent_share=0.2).collect()
    assert len(rows) == len(TEXTS)
    same = {(r.doc_id, r.keep_id, r.group_size) for r in rows if r.keep_id == 3}
    assert same == {(3, 3, 3), (4, 3, 3)}
    assert sum(r.kept for r in rows) == len({"".join((t or "").split()) for _, t in TEXTS})
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in rows)
    assert exact_dedup.drop_exact_copies(empty).count() == 0


def test_components_match_union_find(spark):
    pairs = np.random.default_rng(3).integers(0, 300, (220, 2)).tolist() + [[i, i + 1] for i in range(400, 440)]
    root = {i: i for p in pairs for i in p}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: root[i] for a, b in pairs if a != b for i in (a, b)}


def test_near_copies_find_every_similar_pair(spark, docs, empty):
    rng = np.random.default_rng(5)
    base = [[f"w{rng.integers(900)}" for _ in range(120)] for _ in range(12)]
    texts = [" ".join(words[:k] + ["new"] + words[k:]) for words in base for k in (5, 60, 90)]
    rows = near_dedup.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    group = {r.doc_id: r.class_id for r in rows}
    shingles = [{tuple(t.split()[i:i + 5]) for i in range(117)} for t in texts]
    for a, b in itertools.combinations(range(len(texts)), 2):
        similar = len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])
        assert (group[a] == group[b]) == similar
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.filter("doc_id IN (1, 2)").count() == 1
    assert near_dedup.drop_near_copies(empty).count() == 0


def test_near_copies_are_found_when_their_differences_repeat(spark):
    # Made-up pages with 416 shingles in common; each has 44 of its own, from a line repeated 20 times.
    line = lambda n, side: [f"{side}{n}x{i}" for i in range(40)] * 20
    texts = [(2 * n + k, " ".join([f"b{n}x{i}" for i in range(420)] + line(n, side)))
             for n in range(12) for k, side in enumerate("lr")]
    rows = near_dedup.near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i - i % 2 for i in range(24)}


def test_near_copies_link_every_variant_of_a_frequent_text(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "FEW", 4)
    monkeypatch.setattr(near_dedup, "BLOCK", 16)
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(150)]
    texts = [[f"n{n}.{i}" if i in changed else w for i, w in enumerate(words)]
             for n in range(90) for changed in [set(rng.choice(150, rng.integers(2, 7), replace=False))]]
    shingles = [{tuple(t[i:i + 5]) for i in range(146)} for t in texts]
    similar = [(a, b) for a, b in itertools.combinations(range(90), 2)
               if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])]
    root = list(range(90))
    for _ in root:
        for a, b in similar:
            root[a] = root[b] = min(root[a], root[b])
    rows = near_dedup.near_copies(spark.createDataFrame(
        [(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert 5 < len(set(root)) < 85
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(root))


def test_line_rules_drop_page_furniture_but_not_copies(spark, docs, empty):
    own = [" ".join(f"t{n}x{i}" for i in range(60)) for n in range(4)]
    shared = " ".join(f"same{i}" for i in range(300))
    rows = [(n, f"tiny{n}\n{shared}", "h") for n in range(4)] + [(10 + n, f"{own[0]}\n{own[1]}", "h") for n in range(9)]
    judged = line_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                                        max_documents=2).collect()
    assert all(r.kept for r in judged if r.doc_id >= 10)
    assert all(not r.kept and r.left_share < 20 for r in judged if r.doc_id < 10)
    measured = {r.doc_id: r for r in line_rules.judge_documents(docs).collect()}
    assert measured[5].n_words == 0 and not measured[5].kept
    assert measured[3].n_words == 4 and measured[9].base_failed
    assert line_rules.drop_rejected(docs).columns == docs.columns
    assert line_rules.judge_documents(empty).count() == 0


def test_line_rules_reject_depleted_documents_but_filtering_spares_one_near_copy(spark):
    long = lambda name: " ".join(f"{name}{i}" for i in range(40))
    # Made-up pages: 30 are furniture and one short line; 20 near copies each of two stories carry the furniture too.
    furniture = "\n".join(long(f"menu{k}x") for k in range(5))
    rows = [(n, f"{furniture}\nown {n}", "h") for n in range(30)]
    rows += [(100 * s + n, "\n".join([furniture, *(long(f"story{s}x{k}x") for k in range(4)), f"seen {n}"]), "h")
             for s in (1, 2) for n in range(20)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert not any(r.kept for r in line_rules.judge_documents(pages, max_documents=10).collect())
    assert sorted(r.doc_id // 100 for r in line_rules.drop_rejected(pages, max_documents=10).collect()) == [0, 1, 2]


def test_line_rule_measures_equal_plain_counting(spark, sf_small):
    import re
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    odd = spark.createDataFrame([(-1, "a b c a b c\n \n\x0b\na b c\na b c\u00a0|#"), (-2, None), (-3, "\n\n")],
                                "doc_id long, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True)
    found = {r.doc_id: r for r in line_rules.judge_documents(docs).collect()}
    for row in docs.collect():
        text, r = row.text or "", found[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen, covered = {}, set()
        for i, run in enumerate(runs):
            seen.setdefault(run, []).append(i)
        for places in seen.values():
            covered |= {i + k for i in places for k in range(3)} if len(places) > 1 else set()
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_line_rules_remove_frequent_lines_from_texts(spark):
    # Made-up pages: a menu line, in two spellings, around each page's own lines.
    own = [[" ".join(f"p{n}x{k}x{i}" for i in range(40)) for k in range(2)] for n in range(5)]
    pages = spark.createDataFrame([(n, f"Home News\n{a}\n\n{b}\n home news", "h") for n, (a, b) in enumerate(own)],
                                  "doc_id long, text string, source string")
    expected = {n: f"{a}\n\n{b}" for n, (a, b) in enumerate(own)}
    for found in (line_rules.judge_documents(pages, max_documents=3), line_rules.drop_rejected(pages, max_documents=3)):
        assert {r.doc_id: r.text for r in found.collect()} == expected


def test_repeated_word_windows_are_counted_once_per_word(spark):
    texts = ["a b c a b c", "a a a a", "a b c d", "x a b c y a b c a b c z"]
    rows = line_rules.judge_documents(spark.createDataFrame(
        [(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.n_repeat_words for r in rows} == {0: 6, 1: 4, 2: 0, 3: 9}


def test_quality_model_separates_held_out_rows(spark, sf_mid, empty):
    scored = quality_model.document_quality(spark, sf_mid)
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    held = scored.filter("held_out").join(labels, "doc_id").toPandas()
    assert all(zlib.crc32(str(i).encode()) % 5 == 0 for i in held["doc_id"])
    good, bad = held[held["quality"] == 1]["score"], held[held["quality"] == 0]["score"]
    assert np.mean(good.to_numpy()[:, None] > bad.to_numpy()) > 0.9
    weights = quality_model.train(empty, labels, "quality")
    assert not weights.any()


def test_page_texts_leave_out_furniture(spark):
    # Invented pages of two templates: one with an article element, one without.
    marked = "<nav><li>Home<li>News</nav><article><h1>T{0}</h1><p>One &amp; <b>t</b>wo {0}<p>x<div class=ad>Buy</div>" \
             "</article><div class='comments'>Hi</div><script>'</p>'</script>"
    plain = "<div id=top>Welcome</div><div class=body><p>Story {0}</p><p>More {0}</p></div><div>Imprint</div>"
    rows = [(n, f"https://{h}.example/{n}", page.format(n)) for h, page in (("a", marked), ("b", plain)) for n in range(3)]
    rows += [(9, None, None), (10, "https://a.example/", "")]
    found = page_wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = [(r.url, r.text) for r in found.collect()]
    for n in range(3):
        assert (f"https://a.example/{n}", f"T{n} One & two {n} x") in texts
        assert (f"https://b.example/{n}", f"Story {n} More {n}") in texts
    assert texts.count((None, "")) == 1


def test_page_texts_compare_pages_of_different_structure(spark):
    # Invented pages without article elements: two built differently, and two copies of one.
    top, end = "<div id=top>Welcome</div>", "<div id=end>Imprint</div>"
    rows = [("a", f"{top}<div class=body><p>Story one</p></div>{end}"),
            ("a", f"{top}<div class=body><h2>Title</h2><p>Story two</p></div>{end}"),
            ("b", "<div><p>Only page</p></div>"), ("b", "<div><p>Only page</p></div>")]
    found = page_wrappers.extract_main_text(spark.createDataFrame(
        [(n, f"https://{h}.example/{n}", page) for n, (h, page) in enumerate(rows)], "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {
        0: "Story one", 1: "Title Story two", 2: "Only page", 3: "Only page"}


def test_page_texts_survive_layout_classes(spark):
    # Invented pages whose layout classes name furniture.
    pages = ["<body class=has-sidebar><article>A</article><div class=sidebar>no</div></body>",
             "<main class='with-sidebar'><p>A</p><aside>no</aside></main>", "<article class=related-topics>A</article>",
             "<div class=with-sidebar><article>A</article><nav><article>no</article></nav></div>",
             "<article>A</article><div class=comments><article>no</article></div>"]
    found = page_wrappers.extract_main_text(spark.createDataFrame(
        [(n, f"https://h{n}.example/", page) for n, page in enumerate(pages)], "page_id long, url string, html string"))
    assert [r.text for r in found.collect()] == ["A"] * len(pages)


def test_replies_follow_what_they_quote(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "How deep is it?\nAnd how wide?"), (1, 1, "assistant", "> how deep is it\nTen metres."),
            (1, 2, "user", "> And how wide?\nStill open."), (1, 3, "assistant", "> Ten metres.\n>> How deep is it?\nYes."),
            (1, 4, "user", "> never said\nNew topic."), (2, 0, None, None), (None, None, "user", "x")]
    found = quotation_links.link_quotations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    first = {r.turn: r for r in found if r.conv_id == 1}
    assert [first[t].parent_turn for t in range(5)] == [None, 0, 0, 1, None]
    assert [(first[t].thread_turn, first[t].position) for t in range(5)] == [(0, 0), (0, 1), (0, 2), (0, 3), (4, 0)]
    assert first[3].text == "Yes." and first[3].n_linked == 2
    assert len(found) == len(rows)


def test_replies_link_the_latest_turn_that_said_a_passage(spark):
    # Made-up chat turns.
    texts = ["The bridge is closed until the end of May.\nTake the ferry.", "Thanks.", "Which ferry?", "Thanks.",
             "> Thanks.\nWelcome.", "> The bridge is closed\n> until the end of May. Take\n> the ferry.\nWhy?",
             "> Take the ferry.\n> Thanks.\nBoth."]
    found = quotation_links.link_quotations(spark.createDataFrame(
        [(1, n, "user", text) for n, text in enumerate(texts)], "conv_id long, turn long, role string, text string"))
    rows = {r.turn: r for r in found.collect()}
    assert [rows[n].parent_turn for n in range(7)] == [None, None, None, None, 3, 0, 0]
    assert [rows[n].n_linked for n in range(4, 7)] == [1, 3, 2]


def test_page_texts_keep_varying_blocks_with_telling_labels(spark):
    # Invented pages: labels that contain furniture words, around varying and constant text.
    page = "<article><p>Story {0}</p><div class='share-price'>Up {0}</div><section id='comment-on-war'>View {0}</section>" \
           "<div class='follow-related'>Read on</div><div class='comments'>Reader {0}</div></article>"
    rows = [(n, "https://a.example/", page.format(n)) for n in range(3)]
    schema = "page_id long, url string, html string"
    found = {r.page_id: r.text for r in page_wrappers.extract_main_text(spark.createDataFrame(rows, schema)).collect()}
    assert found == {n: f"Story {n} Up {n} View {n}" for n in range(3)}
    assert page_wrappers.extract_main_text(spark.createDataFrame([], schema)).count() == 0


def test_repeated_groups_fold_at_any_length():
    block = "".join(f"<div class=c{chr(97 + k)}><p>{{0}}</div>" for k in range(12))
    streams = {tuple(page_wrappers.page_stream("<main>" + "".join(block.format(n) for n in range(times)) + "</main>")[0])
               for times in (1, 2, 5)}
    assert len(streams) == 1
    for shape in ("abab", "aa", "abcdeabcde", "xabcdabcd", "abcdefgabcdefh", "abcabdabcabd", "", "a"):
        sizes = [k for k in range(1, len(shape) // 2 + 1) if shape[-k:] == shape[-2 * k:-k]]
        assert page_wrappers.repeated_end(shape) == (sizes or [0])[0]


def test_page_texts_of_stored_pages_are_their_articles(spark, sf_mid):
    """The stored pages hold their text in one article element."""
    import re
    from html import unescape
    pages = spark.read.parquet(f"{sf_mid}/pages.parquet")
    found = {r.page_id: r.text for r in page_wrappers.extract_main_text(pages).collect()}
    for row in pages.collect():
        article = re.search("<article>(.*?)(?:</article>|$)", row.html, re.S)[1]
        blocks = re.split(r"</?(?:p|h1|ul|li|div)>", article.replace("<br>", " "))
        texts = [" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks]
        assert found[row.page_id] == " ".join(filter(None, texts))
