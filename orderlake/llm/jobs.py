"""Ready-to-run corpus jobs ``(spark, root)`` over the tables in ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import hard_negatives as negatives
from orderlake.llm import language, mixing, near_copies, packing, page_text, passages
from orderlake.llm import quality, repeats, resampling, search, secret_scan, toxicity
from orderlake.sources.tables import read_table


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near copies for every document."""
    groups = near_copies.near_copy_groups(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixing.mixed_sizes(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern matches, and all places."""
    docs = read_table(spark, root, "documents")
    found = secret_scan.secret_spans(docs, secret_scan.train_random_model(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s["name"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(secret_scan.written(F.col("base")), 256).alias("base_sha256"),
        secret_scan.written(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    texts = read_table(spark, root, "pages").select("page_id", "url", page_text.extract(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages that occur earlier are cut."""
    cut = repeats.remove_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether it passes the rules of its language."""
    judged = quality.judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *measures, "base_failed", "kept")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned without the held-out quarter."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    dictionaries = language.train_dictionaries(docs, ~held_out)
    predicted = language.language(F.col("text"), dictionaries).alias("p")
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), predicted)
    return rows.select("doc_id", "held_out", "p.lang_pred", "p.score", "p.accepted")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    pieces = packing.token_pieces(read_table(spark, root, "documents"))
    return packing.pack(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return search.top_k(search.integer_vectors(read_table(spark, root, "embeddings")), F.col("vec_id") % 50 == 0, k=5)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out fifth of the labels."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(docs, read_table(spark, root, "labels"), ~held_out)
    score = toxicity.toxicity(F.col("text"), model).alias("score")
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def unrepeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of 20 words that occur earlier are cut."""
    cut = passages.remove_repeated_passages(read_table(spark, root, "documents"), window=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh row has a wrong label, as if mislabelled."""
    wrong = F.col("vec_id") % 7 == 0
    label = F.when(wrong, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = negatives.labelled_vectors(read_table(spark, root, "embeddings"), label)
    return negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0, positives=5, negatives=3, low=50, high=95)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble the benchmark's."""
    drawn = resampling.draw_like(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
