"""The whole corpus pipeline on made-up documents of which each stage has something to drop."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tripintent.sources.storage import new_folder


def test_each_stage_drops_what_it_should(spark, word_bpe):
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    good = {i: f"{words(70)}\n{words(20)}" for i in range(30)}
    notice, passage = words(60), words(13)
    # Made-up faults: too short, a notice that an earlier page has too, a near copy, a benchmark passage, no text.
    texts = good | {40: "too short", 41: f"{words(90)}\n{notice}", 42: f"{words(90)}\n{notice}\n{words(5)}",
                    43: f"{good[3]} ".replace("\n", " "), 44: f"{words(80)} {passage}", 45: None}
    base = new_folder(spark, "test-corpus")
    rows = [(i, t, "en", "site", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")

    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, base).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(bytes(r.ids), "<u4").tolist()))
    expected = good | {41: texts[41], 42: texts[42].replace(f"{notice}\n", "")}
    library = Tokenizer.from_file(word_bpe)
    assert {i: [t for _, ids in sorted(p) for t in ids] for i, p in pieces.items()} == {
        i: [*library.encode(t, add_special_tokens=False).ids, 2] for i, t in expected.items()}
