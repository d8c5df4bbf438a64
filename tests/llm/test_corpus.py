"""The whole corpus job on a small, made-up table whose columns are named like those of its steps."""

import random

import corpus_pipeline
from flowstats.llm.tokens import encoder


def test_documents_become_sequences(spark, scratch, tokenizer):
    draw = random.Random(8)
    kinds = {"xa": "aeiou", "xb": "zyxwq"}
    prose = lambda kind, n=60: " ".join("".join(draw.choices(kinds[kind], k=5)) for _ in range(n))
    rows = [(i, prose(k), k) for i, k in enumerate(["xa", "xb"] * 40)]
    item = prose("xa", 12)
    rows += [(100, rows[0][1] + " end", "xa"), (101, f"{prose('xa')} {item} {prose('xa')}", "xa"),
             (102, None, None), (103, "12 34", "xa"), (104, prose("xa") + " a.berg@mail.example.com", "xa")]
    docs = spark.createDataFrame([(i, t, k, "web", len(t or ""), 7, 7, 7, 7, 7) for i, t, k in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, score int, "
                                 "of int, repeated int, put_for int, text_key int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns and kept.filter("score <> 7 OR of <> 7 OR put_for <> 7").count() == 0, name
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert set(texts) == {*range(80), 104} and "a.berg@mail" not in texts[104]
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(texts)
    library = encoder(tokenizer).plain
    assert all(r.length == 1 + len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
               for r in packed if r.doc_id < 80)
