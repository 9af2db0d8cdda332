"""Text quality from rules that vote or abstain, weighed by how reliable they prove to be.

No single rule decides.  Every rule looks at one measure of a text and says good,
bad or nothing.  Expectation-maximisation over the whole corpus estimates, without
labels, how many bad texts each rule catches and how many good ones it spares; rules
that agree with the others gain weight.
A text is kept when the votes make it more likely good than not.

Everything is built from SQL functions on whole texts.  The estimation runs on
counts of vote patterns, at most three to the power of the number of rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """Votes bad (-1) where ``bad`` holds, else good (1) where ``good`` holds, else abstains (0)."""

    name: str
    bad: str
    good: str


RULES = (
    Rule("repeated_phrases", "n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.1 * n_words"),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0 AND n_lines >= 2"),
    Rule("word_length", "word_chars < 2.5 * n_words OR word_chars > 15 * n_words", "word_chars BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("capitals", "n_capitals > 0.3 * word_chars", "n_capitals <= 0.1 * word_chars"),
    Rule("sentences", "n_ends = 0 OR 2 * n_ends > n_words", "n_ends BETWEEN 0.02 * n_words AND 0.34 * n_words"),
)


def count_of(text: Column, characters: str) -> Column:
    """How many characters of the text are among ``characters``."""
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def repeated_words(triples: Column) -> Column:
    """Words that lie in three-word windows found at least twice; ``triples`` are (hash, place), sorted."""
    same = lambda i: F.get(triples, i)["h"]
    places = F.filter(triples, lambda t, i: (same(i - 1) == t["h"]) | (same(i + 1) == t["h"]))
    return F.array_sort(F.transform(places, lambda t: t["at"]))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts per document; a null text has no words, lines or symbols.

    Words are the stretches between ASCII white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line, ``n_repeat_words`` the words in three-word
    windows that the text holds twice or more.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    split = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "").alias("words"),
        (F.char_length(text) - count_of(text, WHITE_SPACE)).alias("word_chars"),
        count_of(text, SYMBOLS).alias("n_symbols"),
        count_of(text, SENTENCE_ENDS).alias("n_ends"),
        count_of(text, CAPITALS).alias("n_capitals"),
        F.size(lines).alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
    )
    word = lambda i: F.get("words", i)
    triple = lambda i: F.struct(F.xxhash64(word(i), word(i + 1), word(i + 2)).alias("h"), i.alias("at"))
    starts = F.when(F.size("words") > 2, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    windows = split.select("*", F.size("words").alias("n_words"), F.sort_array(F.transform(starts, triple)).alias("triples"))
    found = windows.select("*", repeated_words(F.col("triples")).alias("places"))
    # A window adds the words that the next one does not cover.
    own = F.transform("places", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - at, F.lit(3))))
    return found.select(
        "doc_id",
        *(F.col(c).cast("bigint").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")),
        F.aggregate(own, F.lit(0), lambda total, n: total + n).cast("bigint").alias("n_repeat_words"),
        "n_lines",
        "n_ends",
        "n_capitals",
    )


def vote(rule: Rule) -> Column:
    return F.expr(f"CASE WHEN {rule.bad} THEN -1 WHEN {rule.good} THEN 1 ELSE 0 END").cast("int").alias(rule.name)


@dataclass(frozen=True)
class Reliability:
    """How a rule votes, where it votes: its share of bad votes on bad texts, of good votes on good ones."""

    catches: float = 0.6
    spares: float = 0.95


def good_probability(rules: dict[str, Reliability], prior: float) -> Column:
    """Posterior probability that a text is good, given its votes."""
    odds = F.lit(log(prior / (1 - prior)))
    for name, r in rules.items():
        good, bad = log(r.spares / (1 - r.catches)), log((1 - r.spares) / r.catches)
        odds = odds + F.when(F.col(name) > 0, good).when(F.col(name) < 0, bad).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def estimate_reliability(patterns: DataFrame, names: list[str], rounds: int = 30) -> tuple[dict[str, Reliability], float]:
    """How reliable each rule is, and the share of good texts, by EM.

    ``patterns`` has a row per combination of votes and its number of texts, ``n``.
    Rules are steadied by ten imagined votes of each kind and kept within bounds in
    which a bad vote always speaks against a text, even in a corpus without bad texts.
    """
    rules, prior = {c: Reliability() for c in names}, 0.8
    for _ in range(rounds):
        good, bad = F.col("p") * F.col("n"), (1 - F.col("p")) * F.col("n")
        sums = [
            F.array(
                F.sum(F.when(F.col(c) < 0, bad).otherwise(0.0)),
                F.sum(F.when(F.col(c) != 0, bad).otherwise(0.0)),
                F.sum(F.when(F.col(c) > 0, good).otherwise(0.0)),
                F.sum(F.when(F.col(c) != 0, good).otherwise(0.0)),
            ).alias(c)
            for c in names
        ]
        row = patterns.withColumn("p", good_probability(rules, prior)).agg(F.sum(good).alias("_good"), F.sum("n").alias("_all"), *sums).first()
        if not row["_all"]:
            break
        new = {}
        for c in names:
            caught, on_bad, spared, on_good = row[c]
            catches, spares = (caught + 6) / (on_bad + 10), (spared + 9.5) / (on_good + 10)
            new[c] = Reliability(min(0.99, max(0.3, catches)), min(0.995, max(0.8, spares)))
        moved = max(abs(new[c].catches - rules[c].catches) + abs(new[c].spares - rules[c].spares) for c in names)
        rules, prior = new, min(0.95, max(0.1, row["_good"] / row["_all"]))
        if moved < 1e-3:
            break
    return rules, prior


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document with its measures, ``base_failed``, ``kept``, ``good`` and the votes.

    ``base_failed`` marks texts of fewer than 50 words and texts of which more than half
    the words repeat in phrases; they are never kept.  ``good`` is the probability that
    the votes give.  Null and empty texts fail the base rules.  Repeated rows give
    repeated results; a null doc_id stays null; other columns are ignored.
    """
    names = [r.name for r in rules]
    measured = materialize(text_measures(docs)).select("*", *map(vote, rules))
    patterns = materialize(measured.groupBy(*names).agg(F.count("*").alias("n")))
    reliability, prior = estimate_reliability(patterns, names)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "good": good_probability(reliability, prior)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("good") >= 0.5)
    )
