"""Quality rules whose cutoffs are limited by the harm they may do.

A rule rejects documents whose value of one measure is at or above a cutoff.  All rules are
tightened together in fixed steps.  A step is safe if an exact binomial test on documents labelled
good shows that at most a given share of them is rejected by any rule.  Tests stop at the first step
that fails, so each may take the whole risk.  Of the cutoffs up to there, each rule takes the one
that does most good on the labels; rejecting less than a safe step does is safe as well.
"""

from __future__ import annotations

import re
from math import exp, lgamma, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.sources.tables import shared_dir

#: Share of good documents that all rules together may reject, and the risk of exceeding it anywhere.
MAX_FALSE_REJECTION = 0.02
RISK = 0.05
#: Bad documents that a rule must catch for each good one it rejects.
BAD_PER_GOOD = 20
MIN_WORDS = 20
WINDOW = 8
SYMBOLS = re.compile(r"[#*$%&|<>]")

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
#: Cutoffs tried for each rule, from strict to lax.
CUTOFFS = {
    "symbols_per_word": [round(0.02 * 1.25**i, 4) for i in range(24)],
    "chars_per_word": [round(5 + 0.25 * i, 2) for i in range(60)],
    "dup_line_share": [round(0.1 + 0.05 * i, 2) for i in range(18)],
    "repeat_word_share": [round(0.02 + 0.02 * i, 2) for i in range(15)],
}
#: Position of each rule's cutoff at every common step, from strict to lax.
STEPS = 60
STEP_CUTOFFS = {rule: [round(i * (len(c) - 1) / (STEPS - 1)) for i in range(STEPS)] for rule, c in CUTOFFS.items()}


def _repeated_words(words: list[bytes]) -> int:
    """Words inside windows of ``WINDOW`` words that occur at least twice, the first time included.

    Windows are named by number: names of two neighbouring windows of 1, 2 and 4 words give
    the name of the window twice as long.
    """
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    names = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    width = 1
    while width < WINDOW:
        names = names[:-width] * (int(names.max()) + 1) + names[width:]
        names = np.unique(names, return_inverse=True)[1]
        width *= 2
    starts = np.flatnonzero(np.bincount(names)[names] > 1)
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + WINDOW, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


def _measure(text: str) -> tuple[int, ...]:
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    blanks = sum(text.count(c) for c in " \t\n\r\x0b\x0c")
    symbols, copies = len(SYMBOLS.findall(text)), len(lines) - len(set(lines))
    return len(words), len(text) - blanks, symbols, copies, _repeated_words(words), len(lines)


def measures(text: Column) -> Column:
    """Struct of ``MEASURES`` over a whole text; all are 0 for null."""

    @F.pandas_udf(MEASURES)
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_measure(t or "") for t in texts], columns=[m.split()[0] for m in MEASURES.split(", ")])

    return measure(text)


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _rule_values() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "chars_per_word": F.col("word_chars") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_word_share": F.col("n_repeat_words") / words,
    }


def at_most(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials, for ``k`` below the mean."""
    term = exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k / (n - k + 1) * (1 - p) / p
        k -= 1
    return min(1.0, total)


def best_safe(good: list[int], bad: list[int], n: int, share: float, risk: float) -> int | None:
    """Position of the best safe cutoff, or None if no safe cutoff is worth having.

    ``good`` and ``bad`` hold the labelled documents rejected at each cutoff, strict to lax, and
    ``n`` the number of good ones.  A cutoff is safe if so few rejections would have a probability
    of ``risk`` at most were the true share ``share`` or more; this is the exact binomial
    (Clopper-Pearson) bound.  Of equally good cutoffs the most lax is taken.
    """
    gain = [b - BAD_PER_GOOD * g for g, b in zip(good, bad)]
    safe = [i for i, g in enumerate(good) if gain[i] > 0 and g < n * share and at_most(g, n, share) <= risk]
    return max(safe, key=lambda i: (gain[i], i), default=None)


def strictest_safe_step(good: list[int], n: int, share: float, risk: float) -> int | None:
    """The last step before the first that fails its test, going from lax to strict; None if the first fails.

    ``good`` holds the good documents rejected at each step, strict to lax, of ``n`` in all.
    """
    safe = None
    for step in range(len(good) - 1, -1, -1):
        if good[step] >= n * share or at_most(good[step], n, share) > risk:
            break
        safe = step
    return safe


def _cutoffs_reached(rule: str, value: Column) -> Column:
    """Number of the rule's cutoffs that a value reaches."""
    return F.size(F.filter(F.array(*map(F.lit, CUTOFFS[rule])), lambda cutoff: cutoff <= value))


def _steps_passed(rule: str, passed: Column) -> Column:
    """Common steps at which a rule rejects a document that reaches ``passed`` of its cutoffs."""
    steps = [sum(at < n for at in STEP_CUTOFFS[rule]) for n in range(len(CUTOFFS[rule]) + 1)]
    return F.element_at(F.array(*map(F.lit, steps)), passed + 1)


def choose_cutoffs(
    measured: DataFrame, labels: DataFrame, share: float = MAX_FALSE_REJECTION, risk: float = RISK
) -> dict[tuple[str | None, str], float]:
    """Cutoffs by ``(stratum, rule)``; a rule without a good safe cutoff in a stratum is missing there.

    ``measured`` has ``doc_id``, ``stratum`` and the measures.  The allowed share holds for
    all rules together, and the risk is split over the strata (Bonferroni).
    All labels count; only a table of counts reaches the driver.
    """
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.min("quality").alias("quality"))
    marks = marks.filter("quality in (0, 1)")
    known = measured.filter(~base_failed()).join(marks, F.col("doc_id") == F.col("labelled"))
    place = {rule: _cutoffs_reached(rule, value) for rule, value in _rule_values().items()}
    place["any"] = F.greatest(*[_steps_passed(rule, p) for rule, p in place.items()])
    passed = F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), p.alias("passed")) for r, p in place.items()]))
    places = known.select("stratum", "quality", passed)
    counts = places.groupBy("stratum", "quality", "rule", "passed").count().collect()
    table: dict[tuple[str | None, str], np.ndarray] = {}
    for r in counts:
        empty = np.zeros((2, len(CUTOFFS.get(r["rule"], range(STEPS))) + 1), np.int64)
        table.setdefault((r["stratum"], r["rule"]), empty)[r["quality"], r["passed"]] += r["count"]
    rejected = {key: by_passed[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:].tolist() for key, by_passed in table.items()}
    strata = {stratum for stratum, _ in table}
    found = {}
    for stratum in strata:
        n = int(table[stratum, "any"][1].sum())
        step = strictest_safe_step(rejected[stratum, "any"][1], n, share, risk / len(strata))
        for rule in CUTOFFS if step is not None else ():
            bad, good = rejected[stratum, rule]
            first = STEP_CUTOFFS[rule][step]
            at = best_safe(good[first:], bad[first:], n, share, risk / len(strata))
            if at is not None:
                found[stratum, rule] = CUTOFFS[rule][first + at]
    return found


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` and ``kept`` for every row of ``docs``.

    Strata are the values of one column, null among them.  Where labels are too few for a safe
    cutoff, only the base rules reject.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), measures(F.col("text")).alias("m"))
    measured = rows.select("doc_id", "stratum", "m.*").checkpoint()
    cutoffs = choose_cutoffs(measured, labels)
    values = _rule_values()
    rejected = F.lit(False)
    for (name, rule), cutoff in sorted(cutoffs.items(), key=str):
        rejected = rejected | (F.col("stratum").eqNullSafe(F.lit(name)) & (values[rule] >= cutoff))
    judged = measured.withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & ~rejected).drop("stratum")
