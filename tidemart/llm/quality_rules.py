"""Document quality by weak supervision: rules vote or abstain, and their accuracies are estimated.

A document fails at once when it has fewer than ``MIN_WORDS`` words or when more than
``MAX_REPEAT_PERCENT`` of its words lie in repeated eight-word windows. The others are
judged by rules that each vote "good", "bad" or abstain. Expectation-maximisation over
the counts of vote patterns estimates, without labels, how often each rule votes what on
good and on bad documents; a document is kept when its posterior probability of being
good is at least one half.

Everything that touches documents is a Spark column expression. The only rows that reach
Spark's driver are vote patterns with their counts: at most ``3 ** len(RULES)`` rows,
however many documents there are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.scratch import Scratch

WHITE_SPACE = " \t\n\x0b\f\r"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
KEEP_FROM = 0.5
GOOD, BAD, ABSTAIN = 1, -1, 0

#: name: (condition of a "bad" vote, condition of a "good" vote) over the measured columns.
#: Noise shows in several rules at once, which is how their accuracies can be told without labels.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols <= 0.01 * n_words"),
    "unusual_runs": ("n_unusual_runs > 0.1 * n_words", "n_unusual_runs <= 0.02 * n_words"),
    "symbol_lines": ("n_symbol_lines > 0.5 * n_lines", "n_symbol_lines <= 0.1 * n_lines"),
    "shouting": ("n_shouted > 0.3 * word_chars", "n_shouted <= 0.1 * word_chars"),
    "repetition": ("n_repeat_words > 0.15 * n_words OR n_dup_lines > 0.3 * n_lines",
                   "n_repeat_words < 0.05 * n_words AND n_dup_lines <= 0.1 * n_lines"),
    "word_length": ("word_chars > 10 * n_words OR word_chars < 3 * n_words",
                    "word_chars BETWEEN 4 * n_words AND 8 * n_words"),
}


def measure(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by the measures the rules read; NULL text counts as empty.

    Each stage refers to the arrays of the one before as columns, so they are built once a row.
    Most texts repeat no four-word window, and so no longer one: only the rest are searched
    for repeated eight-word windows.
    """
    white, symbol = "[ \\t\\n\\x0B\\f\\r]+", "[#*$%&|<>]"
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    seen = (docs
            .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""))
            .withColumn("text", F.btrim(text, F.lit(WHITE_SPACE)))
            .withColumn("_words", F.when(F.col("text") == "", F.array().cast("array<bigint>")).otherwise(
                F.transform(F.split("text", white), lambda w: F.xxhash64(w)))))
    counted = (seen
               .withColumn("n_words", F.size("_words").cast("long"))
               .withColumn("word_chars", F.length(F.regexp_replace("text", white, "")).cast("long"))
               .withColumn("n_symbols", F.regexp_count("text", F.lit(symbol)).cast("long"))
               .withColumn("n_unusual_runs", F.regexp_count("text", F.lit("[^\\p{L}\\p{N}\\s_.,;:!?'\"()-]+")))
               .withColumn("n_shouted", F.regexp_count("text", F.lit("[A-Z!]")))
               .withColumn("n_lines", F.size("_lines"))
               .withColumn("n_symbol_lines", F.size(F.filter("_lines", lambda line: line.rlike(symbol))))
               .withColumn("n_dup_lines", (F.size("_lines") - F.size(
                   F.array_distinct(F.transform("_lines", lambda line: F.xxhash64(line))))).cast("long"))
               .withColumn("_pairs", F.expr(
                   f"CASE WHEN size(_words) > {WINDOW} THEN "
                   "zip_with(_words, slice(_words, 2, size(_words)), (a, b) -> xxhash64(a, b)) END"))
               .drop("text", "_lines"))
    windows = (counted
               .withColumn("_quads", F.expr("zip_with(_pairs, slice(_pairs, 3, size(_pairs)), (a, b) -> xxhash64(a, b))"))
               .withColumn("_windows", F.expr(
                   "CASE WHEN size(array_distinct(slice(_quads, 1, size(_quads) - 3))) < size(_quads) - 3 THEN "
                   f"transform(slice(_words, 1, size(_words) - {WINDOW - 1}), "
                   f"(w, i) -> struct(xxhash64(slice(_words, i + 1, {WINDOW})) AS h, i AS i)) END"))
               .drop("_words", "_pairs", "_quads"))
    # Equal windows are neighbours once sorted; words that several of them cover count once.
    repeated = (windows
                .withColumn("_sorted", F.sort_array("_windows"))
                .withColumn("_places", F.expr(
                    "sort_array(transform(filter(_sorted, (e, i) -> coalesce(get(_sorted, i - 1).h = e.h, false) "
                    "OR coalesce(get(_sorted, i + 1).h = e.h, false)), e -> e.i))"))
                .withColumn("n_repeat_words", F.expr(
                    f"coalesce(aggregate(transform(_places, (p, i) -> least(coalesce(get(_places, i + 1) - p, {WINDOW}), "
                    f"{WINDOW})), 0L, (total, n) -> total + n), 0L)")))
    return repeated.drop("_windows", "_sorted", "_places")


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Posterior probability of "good" for each vote pattern, from the patterns' counts alone.

    Expectation-maximisation starts from "good" for patterns without a "bad" vote. Each rule
    has, for each class, a rate of "bad" among the votes it gives; abstaining says nothing.
    Counts are smoothed by ten votes for every rule, which keep the classes apart where a
    table has few documents or no bad ones.
    """
    posterior = {pattern: 0.1 if BAD in pattern else 0.9 for pattern in patterns}
    for _ in range(rounds):
        weight = [1.0, 1.0]
        votes = [[{GOOD: 9.5, BAD: 0.5} for _ in RULES], [{GOOD: 5.0, BAD: 5.0} for _ in RULES]]
        for pattern, count in patterns.items():
            for side, share in enumerate((posterior[pattern], 1 - posterior[pattern])):
                weight[side] += count * share
                for seen, vote in zip(votes[side], pattern):
                    if vote != ABSTAIN:
                        seen[vote] += count * share
        moved = 0.0
        for pattern in patterns:
            good, bad = (math.log(weight[side]) + sum(
                math.log(seen[vote] / (seen[GOOD] + seen[BAD]))
                for seen, vote in zip(votes[side], pattern) if vote != ABSTAIN) for side in range(2))
            new = 1 / (1 + math.exp(min(700.0, bad - good)))
            moved = max(moved, abs(new - posterior[pattern]))
            posterior[pattern] = new
        if moved < 1e-6:
            break
    return posterior


def judge(docs: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``posterior`` and ``kept`` to the rows of ``docs``, with the measures.

    ``docs`` needs a column ``text``; all its other columns are returned unchanged, but those
    with the name of a measure or of a result, which are replaced. A NULL, empty or very short text fails. Repeated
    rows are judged alike, and an empty table gives an empty result.
    """
    votes = [F.expr(f"CASE WHEN {bad} THEN {BAD} WHEN {good} THEN {GOOD} ELSE {ABSTAIN} END").alias(f"vote_{name}")
             for name, (bad, good) in RULES.items()]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    names = [f"vote_{name}" for name in RULES]
    docs = docs.drop("base_failed", *names)
    voted = Scratch(docs.sparkSession).keep(measure(docs).select("*", failed.alias("base_failed"), *votes))
    counts = voted.where("NOT base_failed").groupBy(*names).count().collect()
    posterior = estimate({tuple(row[:-1]): row[-1] for row in counts})
    pattern = F.concat_ws(",", *names)
    table = F.create_map(*[F.lit(x) for p, value in posterior.items() for x in (",".join(map(str, p)), value)]) \
        if posterior else F.lit(None).cast("map<string,double>")
    return (voted.withColumn("posterior", F.when(~F.col("base_failed"), table[pattern]))
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("posterior", F.lit(0.0)) >= KEEP_FROM)))
