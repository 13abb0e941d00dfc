"""Chat formatting from every participant's side.

A dialogue gives one training text per participant: that speaker's turns become
the assistant's, everybody else's are users' turns under their names, and the
loss mask covers exactly the assistant's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.sources.tables import read_table

# Instructions are nobody's turn: they stay as they are from every side.
SYSTEM = "system"
NAMELESS = "unknown"
START, OWN, OTHER, END = "<|im_start|>", "assistant", "user name=", "<|im_end|>\n"


def turn_head(name: Column, speaker: Column | None = None) -> Column:
    """How a turn begins from the speaker's side, or from that of someone who says nothing."""
    who = F.when(name == SYSTEM, F.lit(SYSTEM)).otherwise(F.concat(F.lit(OTHER), name))
    if speaker is not None:
        who = F.when(name == speaker, F.lit(OWN)).otherwise(who)
    return F.concat(F.lit(START), who, F.lit("\n"))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """``conv_id, speaker, n_turns, text, spans``: a whole dialogue once for each who speaks in it.

    ``turns`` has ``conv_id, turn, role, text``; ``role`` names the speaker.
    ``spans`` is the loss mask: ``start, length`` in characters of ``text`` for
    each of the speaker's own turns. A turn without a speaker is said by
    "unknown", one without text is empty, and marks like ``<|im_end|>`` inside a
    text are spaced out so that they end nothing. Turns without a number come
    first. Equal turn numbers are ordered by speaker and text; exactly repeated
    rows count once. Rows without ``conv_id`` form one dialogue. Dialogues of
    instructions only give no text.
    """
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")
    name = F.regexp_replace(F.coalesce("role", F.lit(NAMELESS)), r"[\n<>]", " ")
    # Dealt by dialogue once, which serves all steps.
    said = (turns.select("conv_id", "turn", name.alias("name"), words.alias("words"))
            .repartition("conv_id").distinct())
    # Where each turn begins for someone who says nothing. A running sum keeps long dialogues linear.
    before = (Window.partitionBy("conv_id").orderBy("turn", "name", "words")
              .rowsBetween(Window.unboundedPreceding, -1))
    length = F.length(turn_head(F.col("name"))) + F.length("words") + len(END)
    dialogues = (said.withColumn("at", F.coalesce(F.sum(length).over(before), F.lit(0)))
                 .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "name", "words"))).alias("said")))
    speakers = F.array_remove(F.array_distinct(F.col("said.name")), SYSTEM)
    speaker = F.col("speaker")
    text = F.array_join(F.transform("said", lambda turn: F.concat(
        turn_head(turn["name"], speaker), turn["words"], F.lit(END))), "")
    # Each earlier turn of the speaker's own has another head than in the sum.
    shift = len(OWN) - len(OTHER) - F.length(speaker)
    spans = F.transform(F.filter("said", lambda turn: turn["name"] == speaker), lambda turn, earlier: F.struct(
        (turn["at"] + earlier * shift + len(f"{START}{OWN}\n")).cast("int").alias("start"),
        F.length(turn["words"]).alias("length")))
    return (dialogues.withColumn("speaker", F.explode(speakers))
            .select("conv_id", "speaker", F.size("said").alias("n_turns"), text.alias("text"), spans.alias("spans")))


def dialogues_from_every_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations, once from each participant's side."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))
