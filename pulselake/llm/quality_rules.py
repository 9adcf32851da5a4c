"""Judge text quality by rules that vote, weighed by how far each can be trusted.

A rule calls a text good or bad, or abstains. No rule is right on every text,
so none decides alone: expectation-maximisation over all documents estimates
how often each rule errs on good and on bad texts, and a document is kept if
it is probably good given all its votes. Nobody has to label anything.

Texts are read once, for their measures; what the estimation sees is one count
per combination of votes, of which there are at most three to the power of the
number of rules. All steps are built-in column functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pulselake.session import workspace
from pulselake.sources.tables import read_table

#: White space between words, and what counts as a symbol, within a character class.
SPACES = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"

#: Words in a window whose repetition is counted.
WINDOW = 3

#: Texts of fewer words, or with a larger share of repeated words, are refused before any vote.
LEAST_WORDS = 50
MOST_REPEATED = 0.5

#: Least probability of a text that is kept.
KEEP = 0.5

#: Where estimation starts: most texts are good, and a bad one breaks few of the rules.
START_SHARE, START_ON_GOOD, START_ON_BAD = 0.8, 0.98, 0.3

#: Rounds of estimation at most, and the largest change at which it ends before.
ROUNDS = 40
SETTLED = 1e-4


class Rule(NamedTuple):
    """SQL conditions over a text's measures; where neither holds, the rule abstains."""

    name: str
    good: str
    bad: str


RULES = (
    Rule("few_symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.2 * n_words"),
    Rule("calm_case", "n_capitals <= 0.1 * word_chars", "n_capitals > 0.3 * word_chars"),
    Rule("calm_marks", "n_exclaims <= 0.02 * n_words", "n_exclaims > 0.2 * n_words"),
    Rule("mostly_letters", "n_marks <= 0.15 * word_chars", "n_marks > 0.3 * word_chars"),
    Rule("words_have_letters", "n_bare_marks <= 0.05 * n_words", "n_bare_marks > 0.2 * n_words"),
    Rule("own_words", "n_repeat_words <= 0.05 * n_words", "n_repeat_words > 0.3 * n_words"),
    Rule("own_lines", "n_dup_lines = 0 AND n_lines > 1", "n_dup_lines > 0.3 * n_lines"),
    Rule("usual_words", "word_chars BETWEEN 3 * n_words AND 10 * n_words",
         "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACES}]+"), "")


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window found twice or more in the text.

    Each window becomes one 64-bit number, its hash with its place in the lowest
    bits. Sorting puts equal windows side by side, and shorter texts, which need
    fewer bits for places, leave more of them to the hash.
    """
    size = F.size(words)
    high = F.call_function("shiftleft", F.lit(-1).cast("long"), F.length(F.bin(size)))

    def places(mask: Column) -> Column:
        windows = F.transform(
            F.slice(words, 1, F.greatest(size - (WINDOW - 1), F.lit(0))),
            lambda word, at: F.xxhash64(word, *[F.get(words, at + k) for k in range(1, WINDOW)])
            .bitwiseAND(mask).bitwiseOR(at.cast("long")))
        return bound(F.sort_array(windows), lambda ordered: F.flatten(F.array_compact(F.transform(
            ordered, lambda one, at: F.when(
                one.bitwiseXOR(F.get(ordered, at + 1)).bitwiseAND(mask) == 0,
                F.array(one, F.get(ordered, at + 1)))))))

    covered = F.transform(bound(high, places), lambda one: bound(
        one.bitwiseAND(F.bitwise_not(high)), lambda at: F.sequence(at, at + (WINDOW - 1))))
    return F.size(F.array_distinct(F.flatten(covered)))


def measure_text(text: Column | str) -> Column:
    """Struct of counts of a whole text; a null text counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    return bound(split_words(text), lambda words: F.struct(*[
        value.cast("long").alias(name) for name, value in {
            "n_words": F.size(words), "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count(f"[{SYMBOLS}]"),
            "n_dup_lines": bound(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))),
            "n_repeat_words": repeated_words(words), "n_lines": F.size(lines),
            "n_marks": count(rf"[^\p{{L}}\p{{M}}{SPACES}]"), "n_capitals": count(r"\p{Lu}"),
            "n_exclaims": count("!"),
            "n_bare_marks": count(rf"(?<![^{SPACES}])[^\p{{L}}\p{{M}}{SPACES}]++(?![^{SPACES}])"),
        }.items()]))


def votes(rules: Sequence[Rule]) -> list[Column]:
    """Per rule, 1 for good, -1 for bad, 0 where it abstains."""
    return [F.when(F.expr(rule.good), 1).when(F.expr(rule.bad), -1).otherwise(0).alias(rule.name)
            for rule in rules]


class Trust(NamedTuple):
    """Share of good texts, and how often each rule's votes are right on good and on bad ones."""

    share: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    def probability(self) -> Column:
        """Probability that a text with the given votes is good."""
        odds = F.lit(math.log(self.share / (1 - self.share)))
        for name, good in self.on_good.items():
            bad = self.on_bad[name]
            odds += (F.when(F.col(name) == 1, math.log(good / (1 - bad)))
                     .when(F.col(name) == -1, math.log((1 - good) / bad)).otherwise(0.0))
        return 1 / (1 + F.exp(-odds))


def estimate_trust(voted: DataFrame, rules: Sequence[Rule] = RULES) -> Trust:
    """Fit the trust in each rule to the votes on all documents.

    Each round weighs every combination of votes by the trust so far and
    counts anew. One more right and one more wrong vote per rule and class
    keep rates off 0 and 1, also if a rule never voted or there is no document.
    A vote never speaks for its opposite: bad votes are at least as frequent on
    bad texts as on good ones.
    """
    names = [rule.name for rule in rules]
    combined = voted.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    trust = Trust(START_SHARE, dict.fromkeys(names, START_ON_GOOD), dict.fromkeys(names, START_ON_BAD))
    good, bad = F.col("n") * F.col("good"), F.col("n") * (1 - F.col("good"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    wanted = [total(good).alias("good"), total(bad).alias("bad")]
    for name in names:
        vote = F.col(name)
        wanted += [total(F.when(vote == 1, good)).alias(f"{name}_right_good"),
                   total(F.when(vote != 0, good)).alias(f"{name}_good"),
                   total(F.when(vote == -1, bad)).alias(f"{name}_right_bad"),
                   total(F.when(vote != 0, bad)).alias(f"{name}_bad")]
    for _ in range(ROUNDS):
        sums: Row = combined.withColumn("good", trust.probability()).agg(*wanted).first()
        rate = lambda right, of: (sums[right] + 1) / (sums[of] + 2)
        on_good = {name: rate(f"{name}_right_good", f"{name}_good") for name in names}
        found = Trust((sums["good"] + 1) / (sums["good"] + sums["bad"] + 2), on_good,
                      {name: max(rate(f"{name}_right_bad", f"{name}_bad"), 1 - on_good[name])
                       for name in names})
        moved = max(abs(found.share - trust.share),
                    *[abs(new[name] - old[name]) for name in names
                      for new, old in zip(found[1:], trust[1:])])
        trust = found
        if moved < SETTLED:
            break
    return trust


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    rules: Sequence[Rule] = RULES, keep: float = KEEP) -> DataFrame:
    """(id column, measures, votes, base_failed, probability, kept) for every document.

    A null or empty text has no words and fails. Rows may share an id, which
    may be null; each is judged by its own text, and equal texts alike.
    """
    spark = docs.sparkSession
    path = workspace(spark, "quality")
    (docs.select(F.col(id_col), measure_text(text_col).alias("measures"))
     .select(id_col, "measures.*").write.parquet(path))
    voted = spark.read.parquet(path).select("*", *votes(rules))
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    trust = estimate_trust(voted.where(~failed), rules)
    return (voted.withColumn("base_failed", failed)
            .withColumn("probability", trust.probability())
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= keep)))


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every document, with the measures behind it."""
    return judge_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "probability")
