"""The corpus pipeline on made-up documents, from raw rows to token sequences."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline


def test_pipeline_packs_each_kept_text_once(spark, scratch):
    from tokenizers import Tokenizer
    draw = np.random.default_rng(2)

    def prose(n):
        return " ".join(f"word{i}" for i in draw.integers(0, 5000, n))

    # Made-up texts: good prose, symbol noise that is labelled bad, copies, near copies, and odd rows.
    good = [prose(120) for _ in range(60)]
    noise = [" ".join(f"{w}###" for w in prose(120).split()) for _ in range(60)]
    near = good[0] + " and more"
    texts = [*good, *noise, good[1], good[1] + "  \n", near, None, "", "too short", prose(9000)]
    docs = spark.createDataFrame([(i, t, "en", f"host{i % 3}", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{scratch}/labels.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    found = sorted({i for r in rows for i in r.doc_ids})
    assert set(found) - {0, 122} == {*range(2, 60), 126} | ({1, 120, 121} & set(found))
    assert len({0, 122} & set(found)) == 1 and len({1, 120, 121} & set(found)) == 1
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = sum(len(tokenizer.encode(texts[i], add_special_tokens=False).ids) + 1 for i in found)
    assert sum(r.length for r in rows) == expected == sum(len(r.ids) // 4 for r in rows)
    assert max(r.length for r in rows) <= 2048
    whole = next(r for r in rows if r.doc_ids[0] in range(2, 60))
    ids = np.frombuffer(whole.ids, "<u4")
    assert tokenizer.decode(ids[:int(np.flatnonzero(ids == 0)[0])].tolist()) == texts[whole.doc_ids[0]]
