"""Small made-up documents for the corpus operators, odd rows included."""

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Column names that operators use inside; extra columns must survive them.
CLASHING = {"row": "r", "id": "i", "fp": "f", "size": "s", "key": "k", "target": "t", "before": "b", "spans": "x", "weight": "w", "copy": "c"}


def sentence(rng: random.Random, n: int) -> str:
    words = "the harbour boats carried salt and timber north while traders counted barrels near old stone bridges every cold morning".split()
    return " ".join(rng.choice(words) for _ in range(n))


def odd_documents() -> list[tuple]:
    rng = random.Random(5)
    texts = [sentence(rng, n) for n in (3, 25, 60, 120, 400)]
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(texts)]
    rows += [(10, texts[3], "en", "b", 1), (11, texts[3] + " more", "en", None, None), (12, "", "en", "a", 0), (13, None, None, None, None)]
    rows += [(14, "   \n\t ", None, "b", 6), (15, "word " * 30_000, "en", "c", 150_000), (16, "é" * 300 + " naïve 😀 text", "fr", "c", None)]
    return rows + [rows[2], rows[2], (None, texts[4], "en", "a", 1), (None, None, "en", "a", 1)]


def documents(spark, rows=None, extra=False):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame(odd_documents() if rows is None else rows, DOC_SCHEMA)
    return docs.select("*", *[F.lit(v).alias(c) for c, v in CLASHING.items()]) if extra else docs


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")
