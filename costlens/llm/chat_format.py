"""Conversations as one training text each, with the spans that a language model is trained on.

Everything is built-in Spark expressions: turns are collected and sorted, adjacent turns of one role share
one block, and the pieces are concatenated. Control strings inside texts are escaped with a backslash, so
the turns can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Strings that open a block (before its role), part its turns and close it; other control strings.

    `loss_role` names the role whose texts are trained on.
    """

    open: str = "<|im_start|>"
    part: str = "<|im_part|>"
    close: str = "<|im_end|>"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    loss_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        """Double every backslash and put one after the first character of each control string."""
        strings = (self.open, self.part, self.close, *self.controls)
        pattern = "|".join(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in strings)
        return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conv_id: conv_id, formatted, and loss_spans (start from 1 and length, in characters).

    `turns` has conv_id, turn, role and text; rows of a conversation are sorted by turn, then role, then
    text, and repeated rows stay. A NULL role or text is empty; a NULL conv_id is a conversation of its own.
    A conversation is one value of the result, so its turns meet in one task.
    """
    text_of = lambda name: F.coalesce(F.col(name), F.lit(""))
    role = F.replace(template.escape(text_of("role")), F.lit("\n"), F.lit("\\\n"))
    rows = turns.select("conv_id", F.struct(
        "turn", text_of("role").alias("role"), template.escape(text_of("text")).alias("text"),
        role.alias("heading")).alias("row"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))

    def piece(row: Column, i: Column) -> Column:
        """What stands before a turn's text, its text, and whether it is trained on."""
        before = F.get("turns", i - 1)["role"]
        heading = F.concat(F.lit(template.open), row["heading"], F.lit("\n"))
        lead = (F.when(before.isNull(), heading).when(before == row["role"], F.lit(template.part))
                .otherwise(F.concat(F.lit(f"{template.close}\n"), heading)))
        return F.struct(lead.alias("lead"), row["text"].alias("text"), (row["role"] == template.loss_role).alias("loss"))

    def add_span(done: Column, row: Column) -> Column:
        start, size = done["end"] + F.length(row["lead"]), F.length(row["text"])
        span = F.array(F.struct((start + 1).alias("start"), size.alias("length")))
        return F.struct((start + size).alias("end"), F.when(row["loss"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    pieces = sorted_turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    return pieces.select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["lead"], p["text"])), ""),
                 F.lit(f"{template.close}\n")).alias("formatted"),
        F.aggregate("pieces", nothing, add_span, lambda done: done["spans"]).alias("loss_spans"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation: an array of (role, text) as they were before formatting."""
    def turns(block: Column) -> Column:
        # The heading ends at the first line feed that no backslash precedes.
        heading = F.regexp_extract(block, r"(?s)^((?:[^\\\n]|\\.)*)\n", 1)
        body = F.substring(block, F.length(heading) + 2, F.length(block))
        body = F.substring(body, F.lit(1), F.length(body) - len(template.close) - 1)
        return F.transform(F.split(body, re.escape(template.part)), lambda text: F.struct(
            template.unescape(heading).alias("role"), template.unescape(text).alias("text")))

    blocks = F.split(formatted, re.escape(template.open))
    return F.flatten(F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))), turns))


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format the conversations and sum up what is read back from the result.

    Per conversation: n_turns, turns_sha256 (of role, line feed, text, line feed for each turn), loss_chars and
    loss_sha256 (of all text in the loss spans, unescaped), formatted_chars.
    """
    formatted = format_conversations(turns, template).select(
        "conv_id", "formatted", read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: template.unescape(
            F.substring("formatted", s["start"], s["length"]))), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
