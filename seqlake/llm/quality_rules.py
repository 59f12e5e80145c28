"""Document quality from weak rules that vote or abstain.

Each rule reads simple counts of a text and votes good, votes bad or abstains.
No rule is trusted as it stands: expectation-maximisation over the vote
patterns of the whole corpus estimates how often each rule is right on good and
on bad documents, and the posterior probability of good text decides.  Two hard
limits come first: texts of under 50 words, and texts in which over half of the
words lie in repeated three-word runs, always fail.

Everything runs as DataFrame expressions.  The corpus is reduced to one count
for each vote pattern, of which there are at most 3 to the number of rules.
Null and empty texts have no words and fail.  An empty table gives no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlake.llm.common import read_table
from seqlake.sources.sinks import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_ABOVE = 0.5
EM_ROUNDS = 30
EM_TOLERANCE = 1e-3
# Share of good documents and accuracy of the rules that the estimation starts from.
START_GOOD, START_RIGHT = 0.8, 0.8

_SPACE = " \t\n\x0b\x0c\r"
_SPACES = r"[\x20\x09-\x0D]+"
# Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = ("the of and to in is that for it with as was on are by this be "
                  "le la les de des du et un une en que qui dans pour est "
                  "der die das und von zu den mit ist ein eine sich "
                  "el los las y del por con para su al").split()

# Rule: (measure, bad from, good up to).  A measure between the two abstains.
# The bounds may lie the other way round where high values are good.
RULES = {
    "symbols": ("n_symbols / word_chars", 0.05, 0.01),
    "function_words": ("n_function_words / n_words", 0.02, 0.08),
    "capitals": ("n_capitals / word_chars", 0.3, 0.1),
    "sentence_ends": ("n_sentence_ends / n_words", 0.005, 0.03),
    "exclamations": ("n_exclamations / n_words", 0.1, 0.02),
    "repeated_lines": ("n_dup_lines / n_lines", 0.3, 0.1),
    "repeated_words": ("n_repeat_words / n_words", 0.3, 0.15),
    "word_length": ("word_chars / n_words", 9.0, 7.5),
}


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is evaluated once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words inside three-word runs that occur at least twice, compared by 64-bit hashes."""
    def covered(runs: Column) -> Column:
        same = lambda a, b: a["run"] == b["run"]
        repeated = F.filter(runs, lambda r, i: (
            ((i > 0) & same(F.get(runs, i - 1), r)) | F.coalesce(same(F.get(runs, i + 1), r), F.lit(False))))
        places = F.sort_array(F.transform(repeated, lambda r: r["place"]))
        return F.aggregate(
            places, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda s, x: F.struct(x.alias("last"), (s["n"] + F.least(F.lit(3), x - s["last"])).alias("n")),
            lambda s: s["n"])

    def repeats(h: Column) -> Column:
        # Most texts repeat no run, which a set of the hashes tells without sorting.
        placed = F.sort_array(F.transform(h, lambda run, i: F.struct(run.alias("run"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_let(placed, covered))

    runs = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(
        _let(F.slice(runs, F.lit(1), F.size(words) - 2), repeats)).cast("long")


def text_measures(text: Column) -> Column:
    """Struct of the counts that the rules and the hard limits read."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACES))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "")
    counts = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        _repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: x.isin(FUNCTION_WORDS))).cast("long").alias("n_function_words"))
    line_counts = lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    return F.struct(
        _let(words, counts).alias("w"), _let(lines, line_counts).alias("l"),
        (F.char_length(text) - _count(text, _SPACES[:-1])).cast("long").alias("word_chars"),
        _count(text, "[#*$%&|<>]").alias("n_symbols"),
        (2 * _count(text, "[A-ZÀ-ÖØ-Þ]{2}")).alias("n_capitals"),
        _count(text, "!").alias("n_exclamations"),
        _count(text, r"[\p{L}\p{N}][.?!]+(?=[\x20\x09-\x0D]|$)").alias("n_sentence_ends"))


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id, the text counts, base_failed and ``votes`` (1 good, 0 bad, -1 abstains) of each document."""
    m = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_measures(F.col("text")).alias("m"))
    flat = m.select("doc_id", "m.w.*", "m.l.*", *[f"m.{c}" for c in (
        "word_chars", "n_symbols", "n_capitals", "n_exclamations", "n_sentence_ends")])
    return flat.withColumns({"base_failed": base_failed(), "votes": votes()})


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def votes() -> Column:
    def vote(measure: str, bad: float, good: float) -> Column:
        top, bottom = measure.split(" / ")
        value = F.try_divide(F.col(top), F.col(bottom))
        is_bad, is_good = (value >= bad, value <= good) if bad > good else (value <= bad, value >= good)
        return F.when(is_bad, 0).when(is_good, 1).otherwise(-1)

    return F.array(*[vote(*rule) for rule in RULES.values()])


def _log_odds(model: dict, column: str = "votes") -> Column:
    """Log odds that a document with these votes is good."""
    total = F.lit(math.log(model["good"] / (1 - model["good"])))
    for j, (on_good, on_bad) in enumerate(model["rules"]):
        v = F.col(column)[j]
        total = total + F.when(v == 1, math.log(on_good / on_bad)).when(
            v == 0, math.log((1 - on_good) / (1 - on_bad))).otherwise(0.0)
    return total


def posterior(model: dict) -> Column:
    """Probability that a document is good, given its ``votes``."""
    return 1 / (1 + F.exp(-_log_odds(model)))


def estimate_rules(measured: DataFrame) -> dict:
    """Share of good documents, and each rule's chance to vote good on good and on bad ones.

    Only documents within the hard limits count.  Every round is one aggregate
    over the vote patterns; its handful of sums sets up the next round.
    """
    patterns = materialize(measured.filter(~F.col("base_failed")).groupBy("votes").agg(F.count("*").alias("n")))
    k = len(RULES)
    model = {"good": START_GOOD, "rules": [(START_RIGHT, 1 - START_RIGHT)] * k}
    for _ in range(EM_ROUNDS):
        p, n = posterior(model), F.col("n")
        sums = [F.sum(n), F.sum(n * p)]
        for j in range(k):
            v = F.col("votes")[j]
            for weight in (n * p, n * (1 - p)):
                sums += [F.sum(F.when(v == 1, weight).otherwise(0.0)), F.sum(F.when(v >= 0, weight).otherwise(0.0))]
        total, good, *rest = patterns.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
        if not total:
            break
        # One imaginary right and wrong vote each keep every chance inside (0, 1).
        rules = [((rest[4 * j] + 1) / (rest[4 * j + 1] + 2), (rest[4 * j + 2] + 1) / (rest[4 * j + 3] + 2))
                 for j in range(k)]
        new = {"good": (good + 1) / (total + 2), "rules": rules}
        moved = max(abs(a - b) for x, y in zip(new["rules"], model["rules"]) for a, b in zip(x, y))
        model = new
        if moved < EM_TOLERANCE:
            break
    return model


def score_quality(docs: DataFrame, keep_above: float = KEEP_ABOVE) -> DataFrame:
    """One row per document: its text counts, votes, quality probability and verdict."""
    measured = materialize(measure_documents(docs))
    model = estimate_rules(measured)
    return (measured.withColumn("quality", posterior(model))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_above)))


def keep_good(docs: DataFrame, keep_above: float = KEEP_ABOVE) -> DataFrame:
    """The documents that pass, with all their columns.

    Texts are measured twice, once for the corpus-wide estimate and once to
    filter, so that neither texts nor verdicts need to be shuffled or stored.
    """
    model = estimate_rules(measure_documents(docs))
    verdict = F.struct(text_measures(F.col("text")).alias("m"))
    held = docs.select(F.struct("*").alias("row"), verdict.alias("v"))
    flat = held.select("row", "v.m.w.*", "v.m.l.*", *[f"v.m.{c}" for c in (
        "word_chars", "n_symbols", "n_capitals", "n_exclamations", "n_sentence_ends")])
    kept = flat.withColumns({"base_failed": base_failed(), "votes": votes()}).filter(
        ~F.col("base_failed") & (posterior(model) >= keep_above))
    return kept.select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document of ``folder``."""
    scored = score_quality(read_table(spark, folder, "documents"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality", "votes")
