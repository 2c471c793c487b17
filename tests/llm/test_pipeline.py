"""The whole pipeline over small made-up documents."""

import os
import random

import corpus_pipeline
import numpy as np
from corpus import documents, labels, odd_documents, sentence
from tokenizers import Tokenizer


def test_stages_keep_the_columns_and_every_piece_is_placed(spark, tmp_path):
    rng = random.Random(12)
    rows = odd_documents() + [(i, sentence(rng, 60) + " vile vermin" * (i % 4 == 0), "en", "a", 1) for i in range(100, 260)]
    rows.append((900, "the token: " + "0123456789abcdef" * 3, "en", "b", 1))
    docs = documents(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels(spark, [(i, 1, int(i % 4 == 0)) for i in range(100, 260)]).write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns, name
    texts = [r.text or "" for r in kept.collect()]
    assert texts and not any("vermin" in t or "0123456789abcdef" in t for t in texts)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {r[0] for r in kept.select("doc_id").distinct().collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for r in kept.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        expected += [(str(r.doc_id), i // 2048, ids[i : i + 2048]) for i in range(0, len(ids), 2048)]
    assert sorted((str(r.doc_id), r.piece, np.frombuffer(r.ids, "<u4").tolist()) for r in packed.collect()) == sorted(expected)
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0
