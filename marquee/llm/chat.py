"""Chat conversations as training texts with a loss mask.

Running sums of the turns' token counts cut a conversation into windows of
whole turns.  Each window repeats the system turn and a limited history, and
only assistant turns that no earlier window has trained on are under its loss
mask.  All steps are Spark expressions, and a long conversation is spread over
many tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.token_counts import vocabulary, with_token_counts

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

#: Control strings of common chat templates that a text must not contain bare.
CONTROL = [OPEN, CLOSE.strip(), "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
           "<<SYS>>", "<</SYS>>"]

_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)


def escape(text: Column) -> Column:
    """Put a backslash after the first character of each control string, and
    one more where there are some already."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_TAILS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_TAILS})", r"$1$2$3")


def _role(role: Column) -> Column:
    """A role ends at the line's end, so line feeds in it are written out."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")),
                            F.lit("\n"), F.lit("\\n")))


def written_turn(role: Column, text: Column) -> Column:
    """A turn in the template; null roles and texts are empty."""
    return F.concat(F.lit(OPEN), _role(F.coalesce(role, F.lit(""))), F.lit("\n"),
                    escape(F.coalesce(text, F.lit(""))), F.lit(CLOSE))


def _placed(turns: DataFrame, block: int) -> DataFrame:
    """``turns`` with the running token sums ``start`` and ``end``.  Blocks of
    turn numbers are summed first, so no task needs a whole conversation."""
    cut = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / block),
                                               F.lit(-1)))
    sums = cut.groupBy("conv_id", "block").agg(F.sum("tokens").alias("total"))
    before = sums.select(
        F.col("conv_id").alias("conv"), F.col("block").alias("part"),
        (F.sum("total").over(Window.partitionBy("conv_id").orderBy("block"))
         - F.col("total")).alias("before"))
    order = (Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = cut.withColumn("inner", F.sum("tokens").over(order))
    return inner.join(before, F.col("conv_id").eqNullSafe(F.col("conv"))
                      & (F.col("block") == F.col("part"))).withColumn(
        "end", F.col("before") + F.col("inner")).withColumn(
        "start", F.col("end") - F.col("tokens"))


def chat_windows(conversations: DataFrame, budget: int = 2048,
                 history: int = 512, block: int = 1000,
                 tokens: Column | None = None) -> DataFrame:
    """(conv_id, start, text, loss, repeated) with one row per window.

    ``text`` holds the turns in the template, ``loss`` the spans (start and
    length in characters) to train on, ``repeated`` the number of leading
    turns that earlier windows hold already, and ``start`` the conversation's
    tokens before the window.  Repeated are the turns that lie whole within
    the last ``history`` tokens, whichever windows they were new in.  New turns
    take up to ``budget - history`` tokens; a single longer turn stands alone,
    with as much history as the budget leaves.  The system turn comes on top.
    ``tokens`` is the number of tokens of a turn in the template.  By default
    these are its bytes, and no byte-level vocabulary makes more tokens of it.

    Turns are ordered by number, null first; rows of equal number by role and
    text, and repeated rows are repeated turns.  Null texts and roles are
    empty, and rows with a null ``conv_id`` form one conversation.
    """
    room = budget - history
    if tokens is None:
        tokens = F.octet_length(written_turn(F.col("role"), F.col("text")))
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), tokens.cast("long").alias("tokens"))
    placed = _placed(turns, block)
    first, last = F.floor(F.col("start") / room), F.floor((F.col("end") - 1) / room)
    # turns within one stretch of the running sum share a window; one that
    # crosses into the next has its own
    span = F.when(first == last, 2 * last).otherwise(2 * last - 1)
    windows = placed.withColumn("span", span).groupBy("conv_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.sort_array(F.collect_list(F.struct("start", "role", "text"))).alias("turns"))
    is_system = (F.col("start") == 0) & (F.col("role") == "system")
    systems = placed.where(is_system).select(
        F.col("conv_id").alias("system_of"),
        F.array(F.struct("start", "role", "text")).alias("system"))
    # stretches of ``history`` tokens (one at least) lead each turn to the few
    # windows that begin soon after it
    stretch = max(history, 1)
    left = F.greatest(F.lit(0), budget - (F.col("end") - F.col("start")))
    begins = windows.where("start > 0").select(
        F.col("conv_id").alias("begins_in"), F.col("start").alias("next"),
        F.least(F.lit(history), left).alias("reach"),
        F.floor(F.col("start") / stretch).alias("at"))
    earlier = (placed.where(~is_system & (F.col("tokens") <= history))
               .withColumn("near", F.explode(F.sequence(
                   F.floor(F.col("end") / stretch),
                   F.floor((F.col("start") + history) / stretch))))
               .join(begins, F.col("conv_id").eqNullSafe(F.col("begins_in"))
                     & (F.col("near") == F.col("at")) & (F.col("end") <= F.col("next"))
                     & (F.col("start") >= F.col("next") - F.col("reach")))
               .groupBy(F.col("conv_id").alias("earlier_of"), "next")
               .agg(F.sort_array(F.collect_list(F.struct("start", "role", "text")))
                     .alias("tail")))
    known = (windows
             .join(earlier, F.col("conv_id").eqNullSafe(F.col("earlier_of"))
                   & (F.col("start") == F.col("next")), "left")
             .join(systems, F.col("conv_id").eqNullSafe(F.col("system_of"))
                   & (F.col("start") > 0), "left"))
    none = F.array().cast("array<struct<start: bigint, role: string, text: string>>")
    repeated = F.concat(F.coalesce("system", none), F.coalesce("tail", none))

    def marked_turn(turn: Column, new: bool) -> Column:
        head = F.concat(F.lit(OPEN), _role(turn["role"]), F.lit("\n"))
        return F.struct(head.alias("head"), escape(turn["text"]).alias("body"),
                        (F.lit(new) & (turn["role"] == "assistant")).alias("learn"))

    parts = known.select(
        "conv_id", "start", F.size(repeated).alias("repeated"),
        F.concat(F.transform(repeated, lambda t: marked_turn(t, False)),
                 F.transform("turns", lambda t: marked_turn(t, True))).alias("parts"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["head"])
        length = F.length(part["body"])
        span = F.struct(begin.alias("start"), length.alias("length"))
        return F.struct(
            (begin + length + len(CLOSE)).alias("at"),
            F.when(part["learn"], F.concat(state["loss"], F.array(span)))
             .otherwise(state["loss"]).alias("loss"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start: int, length: int>>").alias("loss"))
    text = F.array_join(F.transform("parts", lambda p: F.concat(
        p["head"], p["body"], F.lit(CLOSE))), "")
    return parts.select("conv_id", "start", text.alias("text"),
                        F.aggregate("parts", nothing, add)["loss"].alias("loss"),
                        "repeated")


def budgeted_windows(conversations: DataFrame, rank_file: str,
                     budget: int = 2048, history: int = 512) -> DataFrame:
    """:func:`chat_windows` with turns measured in tokens of a vocabulary."""
    turns = conversations.select("conv_id", "turn", "role", "text")
    counted = with_token_counts(turns, written_turn(F.col("role"), F.col("text")),
                                vocabulary(turns.sparkSession, rank_file))
    return chat_windows(counted, budget, history, tokens=F.col("tokens"))


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows say: the number of turns, digests of
    all turns and of all text under the loss mask, each once and in order, and
    the characters under the mask and in all windows."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2,
                           F.length(part) - F.length(role) - 1 - len(CLOSE))
        plain = F.replace(F.replace(F.replace(
            unescape(role), F.lit("\\\\"), F.lit("\x00")), F.lit("\\n"), F.lit("\n")),
            F.lit("\x00"), F.lit("\\"))
        return F.concat(plain, F.lit("\n"), unescape(text), F.lit("\n"))

    marked = F.split("text", re.escape(OPEN))
    new = F.slice(marked, F.col("repeated") + 2,
                  F.size(marked) - F.col("repeated") - 1)
    loss = F.transform("loss", lambda s: unescape(
        F.substring(F.col("text"), s["start"] + 1, s["length"])))
    one = windows.select(
        "conv_id", "start", F.size(new).alias("n"), F.length("text").alias("chars"),
        F.array_join(F.transform(new, turn), "").alias("turns"),
        F.array_join(loss, "").alias("loss"))
    whole = one.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("start", "turns", "loss"))).alias("all"))
    text = F.array_join("all.turns", "")
    learned = F.array_join("all.loss", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(text, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
