"""Chat records from logged conversations, without the snapshots that a longer log continues.

A chat service that logs the whole conversation after every answer stores each conversation
many times over. Every turn gets two hashes of its number, role and text; combined in order
they give a digest of each prefix of a conversation. A conversation whose digest is a proper
prefix of another one is dropped by an anti-join, and of equal conversations the one with the
smallest id stays. The rest are rendered as text with a mark before each turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns that one window or one rendered row holds at most; longer conversations take several.
TURNS_PER_PART = 1_000


def _turns(turns: DataFrame) -> DataFrame:
    """Distinct turns of conversations with an id, with their part and two hashes."""
    return (turns.where("conv_id IS NOT NULL")
            .select("conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string")).distinct()
            .withColumn("part", F.expr(f"coalesce(turn div {TURNS_PER_PART}, {2**62})"))
            .withColumn("a", F.xxhash64("turn", "role", "text"))
            .withColumn("b", F.xxhash64(F.lit("b"), "text", "role", "turn")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of every conversation in ``turns`` that no other one contains as a prefix.

    Turns are compared by number, role and text, in the order of their numbers with NULL last.
    Of equal conversations the smallest id stays.
    """
    hashed = _turns(turns).drop("text")
    parts = hashed.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("part_a"), F.bit_xor("b").alias("part_b"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("conv_id", "part", *(
        F.coalesce(F.bit_xor(f"part_{x}").over(earlier), F.lit(0)).alias(f"carried_{x}") for x in "ab"))
    running = (Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_last(), "role", "a")
               .rowsBetween(Window.unboundedPreceding, 0))
    prefixes = (hashed.select("conv_id", "part", *(F.bit_xor(x).over(running).alias(x) for x in "ab"))
                .join(carried, ["conv_id", "part"])
                .select(*(F.col(x).bitwiseXOR(F.col(f"carried_{x}")).alias(x) for x in "ab"))
                .groupBy("a", "b").agg(F.count("*").alias("occurrences")))
    whole = (parts.groupBy("conv_id").agg(F.bit_xor("part_a").alias("a"), F.bit_xor("part_b").alias("b"))
             .groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")))
    # Each copy of a conversation is once its own last prefix; any further occurrence is continued.
    continued = whole.join(prefixes, ["a", "b"]).where("occurrences > copies").select("a", "b")
    return whole.join(continued, ["a", "b"], "left_anti").select("conv_id")


def _escaped(said: Column) -> Column:
    """``said`` with a backslash put after the ``<`` of every ``<|``, so that only real turns have a mark.

    Where backslashes stand there already, one is added: taking one away restores the text.
    """
    return F.regexp_replace(said, r"<(\\*)\|", r"<\\$1|")


def format_chats(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations of ``turns (conv_id, turn, role, text)``.

    Returns ``conv_id``, ``part`` (0 for the first ``TURNS_PER_PART`` turn numbers, and so on),
    ``n_turns`` and ``text``. Rows without conv_id belong to no conversation and are left out; a
    repeated row counts once; a NULL role is written as "unknown" and a NULL text as empty. Turns
    without a number come last, in a part of their own. Other columns are ignored. A mark inside
    a text or role is escaped: ``<|`` is written as ``<\\|``.
    """
    said = F.transform(F.array_sort("turns"), lambda t: F.concat(
        F.lit("<|"), _escaped(F.coalesce(t["role"], F.lit("unknown"))), F.lit("|>\n"),
        _escaped(F.coalesce(t["text"], F.lit(""))), F.lit("\n")))
    return (_turns(turns).join(maximal_conversations(turns), "conv_id", "left_semi")
            .groupBy("conv_id", "part").agg(F.collect_list(F.struct("turn", "role", "a", "text")).alias("turns"))
            .select("conv_id", "part", F.size("turns").cast("long").alias("n_turns"), F.array_join(said, "").alias("text")))
