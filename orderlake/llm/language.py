"""Language prediction by compression.

Each language has a dictionary of raw text.  A text belongs to the language whose dictionary
lets zstandard write it in the fewest bytes.
"""

from __future__ import annotations

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Passages taken for each language's dictionary, and their length in characters.
PASSAGES = 96
PASSAGE_CHARS = 400
UNKNOWN = "und"
#: Bytes, and share of the smaller size, by which the best language must lead.
MIN_LEAD_BYTES = 2
MIN_LEAD = 0.01


def _settings() -> zstandard.ZstdCompressionParameters:
    """Matches from three bytes on, and nothing in the output but the text itself."""
    return zstandard.ZstdCompressionParameters(
        compression_level=6,
        strategy=zstandard.STRATEGY_LAZY,
        min_match=3,
        search_log=3,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )


def train_dictionaries(docs: DataFrame, learn: Column) -> dict[str, bytes]:
    """Dictionaries for the languages of the documents for which ``learn`` holds, most frequent first.

    A dictionary holds one passage, lower-cased, from each of ``PASSAGES`` documents at most:
    those with the smallest hashed ids.  Only these passages reach the driver.
    """
    known = docs.filter(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    seed = F.xxhash64("doc_id", "text")
    start = 1 + F.pmod(seed, F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1)))
    passage = F.lower(F.substring("text", start.cast("int"), F.lit(PASSAGE_CHARS)))
    passages = known.select("lang", seed.alias("seed"), passage.alias("passage"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("seed", "passage"))
    chosen = passages.withColumn("n", number).filter(F.col("n") <= PASSAGES)
    by_language = chosen.groupBy("lang").agg(F.sort_array(F.collect_list("passage")).alias("texts"))
    texts = {r["lang"]: r["texts"] for r in by_language.collect()}
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    return {lang: "\n".join(texts[lang]).encode() for lang in sorted(texts, key=lambda x: (-counts[x], x))}


class Compressors:
    """One compressor per language."""

    def __init__(self, dictionaries: dict[str, bytes]):
        settings = _settings()
        self.by_language = {}
        for lang, content in dictionaries.items():
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(compression_params=settings)
            self.by_language[lang] = zstandard.ZstdCompressor(dict_data=raw, compression_params=settings)

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, score and whether the lead is wide enough; of equal sizes the more frequent language wins."""
        content = text.lower().encode("utf-8", "replace")
        sizes = [(len(c.compress(content)), i, lang) for i, (lang, c) in enumerate(self.by_language.items())]
        best = min(sizes)
        lead = min((s[0] for s in sizes if s is not best), default=best[0] + MIN_LEAD_BYTES) - best[0]
        return best[2], 1 / (1 + 2.0 ** -min(lead, 60)), lead >= max(MIN_LEAD_BYTES, MIN_LEAD * best[0])


def language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct ``lang_pred, score, accepted``.

    ``score`` is 0.5 without a lead and nears 1 as it grows.  ``accepted`` is false when the lead
    is narrow.  A text that is null or has no letter is ``und`` with score 0, and so is every text
    when no language was learned.
    """
    held: dict = {}

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if not held:
            held["by"] = Compressors(dictionaries)
        none = (UNKNOWN, 0.0, False)
        rows = [none if t is None or not dictionaries else held["by"].predict(t) for t in texts]
        return pd.DataFrame(rows, columns=["lang_pred", "score", "accepted"])

    return predict(F.when(text.rlike(r"\p{L}"), text))
