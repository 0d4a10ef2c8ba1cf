"""Quality rules by weak supervision.

Each rule votes that a text is good or bad, or abstains.  How often each rule
is right, on good and on bad texts, is estimated from the votes alone by
expectation-maximisation.  A text is kept when good is the likelier verdict
given all its votes, so no single rule decides.

Everything up to the votes is a column expression.  Votes are counted for each
combination, of which there are at most 3 to the power of the number of rules,
and the estimation runs on these counts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm.staging import documents, staged

WORD_GAP = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPEAT_WORDS = 5
# A language's function words are short words that three in ten of its texts have.  They are learned from the
# texts, and count only for languages with enough texts and enough such words.
FUNCTION_WORD_CHARS = 5
FUNCTION_WORD_SHARE = 0.3
LEAST_TEXTS = 200
LEAST_FUNCTION_WORDS = 10
ROUNDS = 100
# Before any votes are seen: how often a vote is right on a good and on a bad text.  Bad votes are
# mostly deserved, but a bad text breaks few rules.  This weighs as much as a thousandth of the texts.
PRIOR_RIGHT = (0.98, 0.3)
PRIOR_WEIGHT = 0.001


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that the text holds twice or more."""
    last = F.size(words) - F.lit(REPEAT_WORDS)
    windows = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(REPEAT_WORDS)]).alias("h"), i.alias("i")),
    )

    def starts(ordered: Column) -> Column:
        # A window is repeated if a neighbour in hash order is equal.
        same = F.transform(
            ordered,
            lambda w, k: F.when(
                (w["h"] == F.when(k > 0, F.get(ordered, k - 1)["h"])) | (w["h"] == F.get(ordered, k + 1)["h"]), w["i"]
            ),
        )
        return F.sort_array(F.filter(same, lambda i: i.isNotNull()))

    def covered(found: Column) -> Column:
        reach = F.transform(
            found, lambda i, k: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get(found, k + 1) - i, F.lit(REPEAT_WORDS)))
        )
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    return F.when(last < 0, 0).otherwise(_let(_let(F.sort_array(windows), starts), covered))


def function_words(docs: DataFrame, language: str) -> dict[str, list[str]]:
    """The function words of each value of the column ``language``, learned from all texts.

    Languages with fewer than ``LEAST_TEXTS`` texts, or whose texts share too
    few short words, are left out.  As a text has only so many short words, few
    can be in so many texts, and no more than those are collected.
    """
    of = F.col(language).cast("string").alias("language")
    texts = dict(docs.groupBy(of).count().where(f"count >= {LEAST_TEXTS} AND language IS NOT NULL").collect())
    if not texts:
        return {}
    words = F.filter(F.split(F.lower("text"), WORD_GAP), lambda word: F.length(word).between(1, FUNCTION_WORD_CHARS))
    least = F.create_map(*[F.lit(x) for name, n in texts.items() for x in (name, FUNCTION_WORD_SHARE * n)])
    seen = docs.where(of.isin(list(texts))).select(of, F.explode(F.array_distinct(words)).alias("word")).groupBy("language", "word").count()
    found: dict[str, list[str]] = {}
    for row in seen.where(F.col("count") >= least[F.col("language")]).collect():
        found.setdefault(row["language"], []).append(row["word"])
    return {name: sorted(group) for name, group in found.items() if len(group) >= LEAST_FUNCTION_WORDS}


def measures(docs: DataFrame, *carried: str, language: str | None = None) -> DataFrame:
    """What the rules look at, counted over the whole text; null counts as empty.

    Returns doc_id, the ``carried`` columns and the counts.  The number of
    function words is null where the column ``language`` names no language
    whose function words are known.
    """
    known = function_words(docs, language) if language else {}
    own_words = F.lit(None).cast("array<string>")
    for name, group in known.items():
        own_words = F.when(F.col(language).cast("string") == name, F.array(*map(F.lit, group))).otherwise(own_words)
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, " \t\x0b\f\r")) > 0)

    def counted(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            _let(F.array_distinct(words), lambda distinct: F.struct(
                F.size(distinct).cast("long").alias("n_distinct_words"),
                F.array_size(F.array_intersect(F.transform(distinct, F.lower), own_words)).alias("n_function_words"),
            )).alias("by_distinct"),
        )

    def line_counts(found: Column) -> Column:
        return F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        )

    return docs.select(
        "doc_id",
        *carried,
        _let(F.filter(F.split(text, WORD_GAP), lambda word: word != ""), counted).alias("by_word"),
        _let(lines, line_counts).alias("by_line"),
        # The marks to count are few: taken out once, they are cheap to tell apart.
        F.regexp_replace(text, f"[^{SYMBOLS}{CAPITALS}!]+", "").alias("marks"),
    ).select("*", "by_word.*", "by_line.*").select(
        "*", "by_distinct.*",
        *[(F.length("marks") - F.length(_without(F.col("marks"), kind))).cast("long").alias(name)
          for name, kind in (("n_symbols", SYMBOLS), ("n_capitals", CAPITALS), ("n_exclamations", "!"))],
    ).drop("by_word", "by_line", "by_distinct", "marks")


def _vote(bad: str, good: str) -> Column:
    return F.expr(f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END")


def rule_votes() -> dict[str, Column]:
    """Each rule's vote over ``measures``: 1 good, -1 bad, 0 abstains."""
    return {
        "few_symbols": _vote("10 * n_symbols > n_words", "50 * n_symbols <= n_words"),
        "word_length": _vote(
            "word_chars < 2 * n_words OR word_chars > 14 * n_words", "word_chars BETWEEN 3 * n_words AND 10 * n_words"
        ),
        "few_capitals": _vote("10 * n_capitals > 3 * word_chars", "10 * n_capitals <= word_chars"),
        "few_exclamations": _vote("10 * n_exclamations > n_words", "50 * n_exclamations <= n_words"),
        "few_repeats": _vote("10 * n_repeat_words > n_words", "50 * n_repeat_words <= n_words"),
        "own_lines": _vote("10 * n_dup_lines > 3 * n_lines", "n_lines > 1 AND n_dup_lines = 0"),
        "varied_words": _vote(
            "n_words >= 30 AND 5 * n_distinct_words < n_words", "n_words < 1000 AND 2 * n_distinct_words >= n_words"
        ),
        "function_words": _vote("n_words >= 50 AND n_function_words < 2", "n_function_words >= 3"),
    }


def estimate(votes: dict[tuple[int, ...], int]) -> tuple[float, list[tuple[float, float]]]:
    """Expectation-maximisation over counted vote combinations.

    Returns the share of good texts, and for each rule how often its votes are
    right on good and on bad texts.  It starts from doubt about every text
    with bad votes.  Without any votes the prior stays.
    """
    total = sum(votes.values())
    weight = max(1.0, PRIOR_WEIGHT * total)
    share, right = 0.5, [PRIOR_RIGHT] * max(map(len, votes), default=0)
    good = {v: 1 / (1 + 3 * v.count(-1)) for v in votes}
    for _ in range(ROUNDS if votes else 0):
        share = (sum(n * good[v] for v, n in votes.items()) + 1) / (total + 2)
        for rule in range(len(right)):
            on_good, on_bad = (weight * p for p in PRIOR_RIGHT)
            all_good = all_bad = weight
            for v, n in votes.items():
                if v[rule]:
                    all_good += n * good[v]
                    all_bad += n * (1 - good[v])
                    on_good += n * good[v] * (v[rule] > 0)
                    on_bad += n * (1 - good[v]) * (v[rule] < 0)
            right[rule] = (on_good / all_good, on_bad / all_bad)
        good = {v: 1 / (1 + math.exp(-_log_odds(share, right, v))) for v in votes}
    return share, right


def _weights(on_good: float, on_bad: float) -> tuple[float, float]:
    """What a good and a bad vote of a rule add to the log odds of good."""
    return math.log(on_good / (1 - on_bad)), math.log((1 - on_good) / on_bad)


def _log_odds(share: float, right: list[tuple[float, float]], votes: tuple[int, ...]) -> float:
    added = (_weights(*r)[v < 0] for r, v in zip(right, votes) if v)
    return max(-500.0, min(500.0, math.log(share / (1 - share)) + sum(added)))


def judged(docs: DataFrame, *carried: str, language: str | None = None) -> DataFrame:
    """Every document's counts, the posterior probability ``quality`` and the verdict ``kept``.

    Base rules go first: a text of fewer than 10 words, or with over a fifth of
    its words in repeated windows, is not kept (``base_failed``).  An empty or
    null text fails them.  The rules are weighed on the texts that pass.  Every
    row of ``docs`` gives one row.

    ``language`` names a column that tells texts of different languages apart.
    Without it, or for a language with few texts, no text is blamed for
    lacking common words.
    """
    rules = rule_votes()
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    counted = staged(
        measures(docs, *carried, language=language).withColumns(rules | {"base_failed": base_failed}), "quality-votes"
    )
    patterns = counted.where("NOT base_failed").groupBy(*rules).count().collect()
    share, right = estimate({tuple(r)[:-1]: r["count"] for r in patterns})
    right = right or [PRIOR_RIGHT] * len(rules)
    added = [
        F.when(F.col(name) > 0, for_good).when(F.col(name) < 0, for_bad).otherwise(0.0)
        for name, (for_good, for_bad) in zip(rules, (_weights(*r) for r in right))
    ]
    odds = reduce(Column.__add__, added, F.lit(math.log(share / (1 - share))))
    return (
        counted.withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
    )


def language_column(docs: DataFrame) -> str | None:
    return "lang" if "lang" in docs.columns else None


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that the rules reject; languages are told apart by the column ``lang``, if any."""
    language = language_column(docs)
    row = docs.select("doc_id", "text", *[F.col(c).alias("language") for c in [language] if c], F.struct(*docs.columns).alias("row"))
    return judged(row, "row", language=language and "language").where("kept").select("row.*")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    docs = documents(spark, data_dir)
    return judged(docs, language=language_column(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
