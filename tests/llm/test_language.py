import random

from corpus import documents, odd_documents, sentence
from pyspark.sql import functions as F

from orderlake.llm import language as L

FRENCH = "le port des bateaux du nord portait le sel et le bois vers les vieux ponts de pierre chaque matin froid pendant que les marchands comptaient".split()


def test_held_out_documents(spark):
    rng = random.Random(11)
    text = lambda i: " ".join(rng.choice(FRENCH) for _ in range(30)) if i % 3 == 0 else sentence(rng, 30)
    rows = [(i, text(i), "fr" if i % 3 == 0 else "en", "a", 1) for i in range(400)]
    docs = documents(spark, rows)
    known = L.train_dictionaries(docs, F.col("doc_id") < 200)
    assert list(known) == ["en", "fr"]
    got = docs.filter("doc_id >= 200").select("lang", L.language(F.col("text"), known).alias("p")).collect()
    assert all(r.p.lang_pred == r.lang and r.p.accepted and r.p.score > 0.5 for r in got)


def test_odd_rows(spark):
    docs = documents(spark)
    known = L.train_dictionaries(docs, F.lit(True))
    got = {r.doc_id: r.p for r in docs.select("doc_id", L.language(F.col("text"), known).alias("p")).collect()}
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (12, 13, 14))
    assert docs.select(L.language(F.col("text"), {}).alias("p")).filter("p.lang_pred != 'und'").count() == 0
    assert L.train_dictionaries(documents(spark, []), F.lit(True)) == {}
    assert len(odd_documents()) == docs.count()
