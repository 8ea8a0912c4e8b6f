"""Multi-party dialogues rendered from each participant's side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagesift.operators.ranking import ranked, same, stored

CONTEXT_ROLES = ("system",)
PART_TURNS = 256
UNNAMED = "unknown"
# Marks of a turn; inside a text or a name they are written with spaces, so that only real turns have them.
MARKS = r"<\|(im_start|im_end)\|>"


def defused(text: Column) -> Column:
    return F.regexp_replace(text, MARKS, "<| $1 |>")


def perspectives(conversations: DataFrame, context_roles: Sequence[str] = CONTEXT_ROLES,
                 part_turns: int = PART_TURNS) -> DataFrame:
    """Render every dialogue once for each participant, with that speaker as the assistant.

    Each turn becomes ``<|im_start|>HEAD\\nTEXT<|im_end|>\\n``.  HEAD is
    "assistant" for the speaker, "user name=NAME" for the others, and the role
    itself for ``context_roles``, which set the scene and take no part.
    ``spans`` lists the characters to learn from, as ``start`` and ``end`` in
    ``rendered``: the speaker's texts with the end mark after them.

    Result: ``conv_id, speaker, part, n_turns, rendered, spans``.  Turns follow
    ``turn``, then role and text; repeated rows are repeated turns.  A dialogue
    of more than ``part_turns`` turns comes in parts, numbered from 0, that
    follow each other without a gap, so that no task holds a dialogue of any
    length.  A NULL role speaks as "unknown", a NULL text is empty, and NULL is
    a ``conv_id`` of its own.  A dialogue without participants gives no row.
    Turn marks inside texts and names are defused, and white space in names is
    one space, so nobody can speak for another.
    """
    role = F.coalesce(defused(F.regexp_replace("role", r"\s+", " ")), F.lit(UNNAMED))
    turns = stored(conversations.select("conv_id", "turn", role.alias("role"),
                                        F.coalesce(defused(F.col("text")), F.lit("")).alias("text")), "turns")
    parts = (ranked(turns, ["conv_id"], ["turn", "role", "text"])
             .groupBy("conv_id", F.floor(F.col("rank") / part_turns).cast("int").alias("part"))
             .agg(F.array_sort(F.collect_list(F.struct("rank", "role", "text"))).alias("turns")))
    speakers = (turns.where(~F.col("role").isin(*context_roles)).select(F.col("conv_id").alias("spoken_id"),
                                                                       F.col("role").alias("speaker")).distinct())
    told = parts.join(speakers, same([parts["conv_id"]], [speakers["spoken_id"]]))

    def segment(turn):
        head = (F.when(turn["role"] == F.col("speaker"), "assistant").when(turn["role"].isin(*context_roles), turn["role"])
                .otherwise(F.concat(F.lit("user name="), turn["role"])))
        before, after = F.concat(F.lit("<|im_start|>"), head, F.lit("\n")), F.concat(turn["text"], F.lit("<|im_end|>"))
        return F.struct(F.concat(before, after, F.lit("\n")).alias("text"), F.length(before).alias("skip"),
                        F.length(after).alias("take"), (turn["role"] == F.col("speaker")).alias("own"))

    def extend(state, piece):
        start = state["at"] + piece["skip"]
        span = F.array(F.struct(start.alias("start"), (start + piece["take"]).alias("end")))
        return F.struct((start + piece["take"] + 1).alias("at"),
                        F.when(piece["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))
    return (told.withColumn("pieces", F.transform("turns", segment))
            .select("conv_id", "speaker", "part", F.size("turns").alias("n_turns"),
                    F.array_join("pieces.text", "").alias("rendered"),
                    F.aggregate("pieces", empty, extend, lambda state: state["spans"]).alias("spans")))
