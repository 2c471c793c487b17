"""Finding and masking secrets: fixed patterns plus strings that look random.

Everything here is a column expression or a DataFrame operation.  A span is a struct
``(start, kind, end, name)`` in code points, end exclusive; ``kind`` is the position of the
span's name in ``KINDS`` and orders spans that start together.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")

#: A key word, a separator and a value; values under six characters do not count.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Strings that the random model judges: long and unbroken, with a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}+"

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Labelled strings of each class that the character models are counted on.
TRAINING_STRINGS = 20_000
#: Documents, on average, whose words the ordinary strings are made from, and groups of words taken from each at most.
TRAINING_DOCUMENTS = 1000
GROUPS = 200
#: Log-likelihood ratio, random over ordinary, from which a string counts as random.
MIN_RATIO = 6.0


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def running_sums(values: Column) -> Column:
    """Sums of a long array up to and including each element.

    Works through blocks of about the square root of the length, so long arrays stay cheap.
    """

    def by_blocks(v: Column) -> Column:
        n = F.size(v)
        width = F.greatest(F.lit(1), F.ceil(F.sqrt(n)).cast("int"))
        numbers = F.sequence(F.lit(0), F.floor((n - 1) / width).cast("int"))
        blocks = F.transform(numbers, lambda b: F.slice(v, b * width + 1, width))
        return _let(blocks, lambda parts: _let(F.transform(parts, _total), lambda totals: joined(parts, totals)))

    def joined(parts: Column, totals: Column) -> Column:
        within = lambda part, before: F.transform(part, lambda _, i: before + _total(F.slice(part, 1, i + 1)))
        blocks = F.transform(parts, lambda part, b: _let(_total(F.slice(totals, 1, b)), lambda before: within(part, before)))
        return F.flatten(blocks)

    return F.when(F.size(values) == 0, values).otherwise(_let(values, by_blocks))


def _where(values: Column, kept: Column) -> Column:
    """The elements of an array whose counterpart in ``kept`` is true."""
    pairs = F.zip_with(values, kept, lambda v, k: F.struct(v.alias("v"), k.alias("k")))
    return F.transform(F.filter(pairs, lambda p: p["k"]), lambda p: p["v"])


def matches(text: Column, pattern: str, kind: str, least: int = 0, group: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as spans.

    Matches whose ``group`` has fewer than ``least`` characters are used up but not returned.
    The text between matches gives the distance from one to the next.
    """
    number, empty = KINDS.index(kind), F.array().cast("array<struct<start:bigint,kind:int,end:bigint,name:string>>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g).cast("long"))

    def span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), F.lit(kind).alias("name"))

    def spans(m: Column) -> Column:
        steps = F.zip_with(F.slice(gaps, 1, F.size(m)), m, lambda g, x: g + F.length(x))
        ends = running_sums(steps)
        return F.zip_with(ends, m, lambda end, match: span(end - F.length(match), end))

    kept = _let(found, spans)
    if least:
        kept = _where(kept, F.transform(judged, lambda j: F.length(j) >= least))
    return F.when(text.rlike(pattern), kept).otherwise(empty)


def pattern_spans(text: Column) -> Column:
    """Spans of the fixed patterns, ordered by start and then by kind."""
    assigned = matches(text, ASSIGN, "assign", least=6, group=2)
    return F.array_sort(F.concat(assigned, matches(text, ACCESS, "access"), matches(text, HEX, "hex")))


def _pairs(string: Column) -> Column:
    """Numbers of the neighbouring character pairs; characters outside the alphabet share one place."""
    width = len(ALPHABET) + 1
    codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c))

    def neighbours(k: Column) -> Column:
        n = F.greatest(F.size(k) - 1, F.lit(0))
        return F.zip_with(F.slice(k, 1, n), F.slice(k, 2, n), lambda a, b: a * width + b)

    return _let(codes, neighbours)


def random_strings(spark: SparkSession, first: int, n: int) -> DataFrame:
    """``string``: ``n`` digests of a counter from ``first`` on, written in the alphabets that keys and tokens use."""
    digest = F.sha2(F.concat(F.lit("sample"), F.col("id")), 256)
    mixed = F.base64(F.unhex(digest))
    ways = F.array(digest, mixed, mixed, F.upper(mixed), F.lower(mixed), F.regexp_replace(mixed, "[^A-Za-z]", ""))
    chosen = F.element_at(ways, (F.col("id") % 6 + 1).cast("int"))
    return spark.range(first, first + n).select(F.substring(chosen, 1, 32).alias("string"))


def ordinary_strings(words: DataFrame) -> DataFrame:
    """``string``: names, paths and addresses made from ``words(word)``, each some words with spaces between.

    The words' own hash chooses how they are written (small, capital, capitalised or camel case),
    what joins them, and the number at the end: none, a counter, a year, a date or a long number.
    """
    hashed = F.xxhash64("word")
    pick = lambda shift, options: F.element_at(F.array(*options), F.pmod(F.shiftright(hashed, shift), F.lit(len(options))).cast("int") + 1)
    titled = F.initcap("word")
    camel = F.concat(F.lower(F.substring("word", 1, 1)), F.substring(titled, 2, 1 << 30))
    cased = pick(0, [F.lower("word"), F.upper("word"), titled, camel])
    joint = pick(8, list(map(F.lit, ("_", "-", "/", "", ""))))
    digits = F.pmod(F.shiftright(hashed, 16), F.lit(10**8)).cast("string")
    date = F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), F.pmod(F.shiftright(hashed, 16), F.lit(12000)).cast("int")), "yyyy-MM-dd")
    number = pick(24, [F.lit(""), F.right(digits, F.lit(2)), F.left(date, F.lit(4)), date, F.regexp_replace(date, "-", ""), digits])
    return words.select(F.concat(F.regexp_replace(cased, F.lit(" "), joint), joint, number).alias("string"))


def random_model(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each character given the one before.

    The list holds one value per pair of the alphabet.  Counts are smoothed by one half, so
    unseen pairs and an empty table are harmless.
    """
    width = len(ALPHABET) + 1
    pairs = labelled.select("random", F.explode(_pairs(F.col("string"))).alias("pair"))
    counts = pairs.groupBy("pair").pivot("random", [True, False]).count().collect()
    seen = {r["pair"]: (r["true"] or 0, r["false"] or 0) for r in counts}
    ratios = []
    for a in range(width):
        row = [seen.get(a * width + b, (0, 0)) for b in range(width)]
        random, ordinary = (sum(r[i] for r in row) + width / 2 for i in (0, 1))
        ratios += [log((r + 0.5) / random) - log((o + 0.5) / ordinary) for r, o in row]
    return ratios


def word_groups(docs: DataFrame, n: int) -> DataFrame:
    """``word``: up to ``n`` groups of three plain words from a sample of documents, the same ones at every run."""
    total = docs.count()
    place = F.pmod(F.xxhash64("doc_id", F.left("text", F.lit(64))), F.lit(1 << 30))
    sample = docs.filter(place * F.lit(max(total, 1)) < float(TRAINING_DOCUMENTS << 30))
    groups = F.regexp_extract_all(F.left("text", F.lit(100 * GROUPS)), F.lit(" ".join(["[A-Za-z]{2,12}"] * 3)), F.lit(0))
    words = sample.select(F.explode(F.slice(groups, 1, GROUPS)).alias("word")).distinct()
    return words.orderBy(F.xxhash64("word"), "word").limit(n)


def train_random_model(docs: DataFrame, n: int = TRAINING_STRINGS) -> list[float]:
    """Character models of ``n`` random strings, and of at most ``n`` ordinary ones made from words in ``docs``."""
    random = random_strings(docs.sparkSession, 0, n).withColumn("random", F.lit(True))
    return random_model(random.unionByName(ordinary_strings(word_groups(docs, n)).withColumn("random", F.lit(False))))


def random_ratio(string: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of a string, random over ordinary."""
    ratios = F.split(F.lit(",".join(f"{r:.5f}" for r in model)), ",").cast("array<double>")
    return F.aggregate(_pairs(string), F.lit(0.0), lambda total, pair: total + F.get(ratios, pair))


def random_spans(text: Column, model: list[float], min_ratio: float = MIN_RATIO) -> Column:
    """Candidate strings whose characters follow each other as in random strings."""
    strings = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    spans = matches(text, CANDIDATE, "random")
    return F.when(text.rlike(CANDIDATE), _where(spans, F.transform(strings, lambda x: random_ratio(x, model) >= min_ratio))).otherwise(spans)


def written(spans: Column) -> Column:
    """``name:start:end`` of each span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame, model: list[float]) -> DataFrame:
    """``doc_id``, ``text``, ``base`` (spans of the fixed patterns) and ``spans`` (all spans).

    One row per input row.  A null text is treated as empty and has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    added = random_spans(text, model).alias("added")
    rows = docs.select("doc_id", text.alias("text"), pattern_spans(text).alias("base"), added)
    return rows.select("doc_id", "text", "base", F.array_sort(F.concat("base", "added")).alias("spans"))


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every run of overlapping or touching spans replaced by ``mask``."""
    run = lambda start, end: F.array(F.struct(start.alias("start"), end.alias("end")))
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def merge(runs: Column, s: Column) -> Column:
        n = F.size(runs)
        last = F.get(runs, n - 1)
        grown = run(last["start"], F.greatest(last["end"], s["end"]))
        touching = (n > 0) & (last["end"] >= s["start"])
        return F.when(touching, F.concat(F.slice(runs, 1, n - 1), grown)).otherwise(F.concat(runs, run(s["start"], s["end"])))

    def cut(runs: Column) -> Column:
        begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(runs, lambda r: r["end"]))
        ends = F.concat(F.transform(runs, lambda r: r["start"]), F.array(F.length(text).cast("long")))
        between = lambda a, b: F.substring(text, a.cast("int") + 1, (b - a).cast("int"))
        return F.array_join(F.zip_with(begins, ends, between), mask)

    return F.when(F.size(spans) > 0, _let(F.aggregate(spans, empty, merge), cut)).otherwise(text)


def mask_secrets(docs: DataFrame, model: list[float]) -> DataFrame:
    """``docs`` with secrets masked in ``text``, and ``n_chars`` brought in line where it exists.

    Texts without secrets, nulls included, and all other columns stay as they were.
    """
    text = F.coalesce("text", F.lit(""))
    spans = F.array_sort(F.concat(pattern_spans(text), random_spans(text, model)))
    rows = docs.select(F.struct("*").alias("row"), spans.alias("spans"))
    rows = rows.select("row", F.size("spans").alias("n"), masked(F.col("row.text"), F.col("spans")).alias("clean"))
    changed = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n") > 0, F.length("clean")).otherwise(F.col("row.n_chars")).cast("long")
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
