"""Chat transcripts rendered once per participant, for training a model to speak as any of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwise.functions.ranking import global_row_number
from keepwise.llm.columns import store

HEAD, BODY_END = "<|im_start|>", "<|im_end|>\n"
PART_MESSAGES = 256
"""Messages that one rendered row holds at most; longer conversations go on in further rows."""


def rotate_perspectives(turns: DataFrame, system: str = "system", unnamed: str = "unknown") -> DataFrame:
    """Render each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) from every speaker's view.

    A speaker is a distinct ``role`` other than ``system``; a missing one is
    called ``unnamed``.  Returns a row per (``conv_id``, ``speaker``, ``part``),
    where ``part`` counts stretches of ``PART_MESSAGES`` messages, so that no
    conversation, however long, has to fit one row:

    * ``text``: the messages in order, the speaker's own as ``assistant``, the
      others' as ``user`` with their name, system messages as they are;
    * ``train_spans``: character ranges of ``text`` (``start``, ``end``) that
      carry the loss, which are the speaker's own words and their end marks;
    * ``n_messages`` and ``n_own``.

    Repeated rows count once; messages of one turn follow each other by role
    and text; a missing turn counts as 0 and a missing text as empty.  A
    conversation without speakers gives no row.  Other columns are ignored.
    """
    name = F.coalesce("role", F.lit(unnamed))
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(0))
    said = turns.select("conv_id", turn.alias("turn"), name.alias("name"), F.coalesce("text", F.lit("")).alias("text"))
    # Only conversations that may need several parts have their messages numbered, which takes more passes.
    long = store(turns.groupBy(F.col("conv_id").alias("conv")).agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") > PART_MESSAGES).select("conv"))
    is_long = F.col("conv_id").eqNullSafe(F.col("conv"))
    numbered = global_row_number(said.join(long, is_long, "left_semi").distinct(), ["conv_id", "turn", "name", "text"],
                                 "number")
    firsts = store(numbered.groupBy(F.col("conv_id").alias("conv")).agg(F.min("number").alias("first")))
    part = F.floor((F.col("number") - F.col("first")) / PART_MESSAGES)
    message = F.struct("turn", "name", "text").alias("message")
    parts = said.join(long, is_long, "left_anti").select("conv_id", F.lit(0).cast("long").alias("part"), message) \
        .union(numbered.join(firsts, is_long).select("conv_id", part.alias("part"), message)) \
        .groupBy("conv_id", "part").agg(F.sort_array(F.collect_set("message")).alias("messages"))
    speakers = turns.select(F.col("conv_id").alias("conv"), name.alias("speaker")).where(F.col("speaker") != system) \
        .distinct()
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("conv")))

    def rendered(message: Column) -> Column:
        own = message["name"] == F.col("speaker")
        role = F.when(own, "assistant").when(message["name"] == system, "system") \
            .otherwise(F.concat(F.lit("user name="), message["name"]))
        return F.struct(F.concat(F.lit(HEAD), role, F.lit("\n")).alias("head"),
                        F.concat(message["text"], F.lit(BODY_END)).alias("body"), own.alias("own"))

    def placed(so_far: Column, message: Column) -> Column:
        start = so_far["at"] + F.length(message["head"])
        end = start + F.length(message["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(message["own"], F.array_append(so_far["spans"], span))
                        .otherwise(so_far["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans"))
    return views.withColumn("messages", F.transform("messages", rendered)).select(
        "conv_id", "speaker", "part",
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
        F.aggregate("messages", nothing, placed)["spans"].alias("train_spans"),
        F.size("messages").alias("n_messages"),
        F.size(F.filter("messages", lambda m: m["own"])).alias("n_own"))
