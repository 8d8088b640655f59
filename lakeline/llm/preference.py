"""Format preference pairs: one shared prompt, and a chosen and a rejected completion with training masks.

The prompt is the longest run of first turns that both conversations of a pair share. What follows in
each is its completion, cut into segments that say whether a model should learn them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn: ``start`` role ``after_role`` text ``end``."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"

    def head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.start), F.coalesce(turn.role, F.lit("")), F.lit(self.after_role))

    def body(self, turn: Column) -> Column:
        """The text and the end mark. Marks inside the text are taken apart, so that it can't open a turn."""
        text = F.coalesce(turn.text, F.lit(""))
        for mark in (self.start.strip(), self.end.strip()):
            text = F.replace(text, F.lit(mark), F.lit(mark[:1] + " " + mark[1:]))
        return F.concat(text, F.lit(self.end))


def format_pairs(turns: DataFrame, template: ChatTemplate = ChatTemplate(), learned_role: str = "assistant") -> DataFrame:
    """Prompt and masked completions of every preference pair.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``; other rows are left out), ``turn``, ``role`` and
    ``text``. Returns ``pair_id``, ``shared_turns``, ``prompt``, and ``chosen`` and ``rejected``: segments of ``text``
    and ``learn``, true for what ``learned_role`` says. Joined, the prompt and a side's segments are the whole
    conversation. Turns are ordered by number, then role and text; a repeated row counts once; a null role or
    text is empty. Equal conversations give empty completions, and a missing side gives an empty
    prompt. Other columns are ignored.
    """
    def side(name: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("side") == name, F.struct("turn", "role", "text")))).alias(name)

    def same(i: Column) -> Column:
        a, b = F.get("chosen", i), F.get("rejected", i)
        return a.role.eqNullSafe(b.role) & a.text.eqNullSafe(b.text)

    def segments(name: str) -> Column:
        rest = F.slice(name, F.col("shared_turns") + 1, F.size(name))
        return F.flatten(F.transform(rest, lambda t: F.array(
            F.struct(template.head(t).alias("text"), F.lit(False).alias("learn")),
            F.struct(template.body(t).alias("text"), t.role.eqNullSafe(learned_role).alias("learn"))))).alias(name)

    shorter = F.least(F.size("chosen"), F.size("rejected"))
    places = F.when(shorter > 0, F.sequence(F.lit(0), shorter - 1)).otherwise(F.array().cast("array<int>"))
    pairs = (turns.filter(F.col("side").isin("chosen", "rejected")).groupBy("pair_id").agg(side("chosen"), side("rejected"))
             .withColumn("shared_turns", F.coalesce(F.array_min(F.filter(places, lambda i: ~same(i))), shorter)))
    prompt = F.array_join(F.transform(F.slice("chosen", 1, F.col("shared_turns")), lambda t: F.concat(template.head(t), template.body(t))), "")
    return pairs.select("pair_id", "shared_turns", prompt.alias("prompt"), segments("chosen"), segments("rejected"))
