"""Conversations as training text, with the parts to learn marked.

The layout, with one block for neighbouring turns of the same role:

    user          [INST] text [/INST]
    assistant      text</s>
    another role  [ROLE]name[/ROLE]text[END]

A conversation opens with ``<s>``, and ``[TURN]`` stands between the texts of one block. If a
text holds such a control string itself, an invisible word joiner goes in after its first
character, so a tokenizer never takes it for markup; ``turns_of`` takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JOINER = "⁠"
# Every control string begins with < or [ and has neither further on, so none can arise where two parts meet.
CONTROL = rf"({JOINER}|<(?=/?s>)|\[(?=(?:/?INST|/?ROLE|TURN|END)\]))"
BLOCK_END = r"(?<=</s>|\[/INST\]|\[END\])"
BLOCK_MARKS = r"(?s)\A(?:\[INST\] | |\[ROLE\].*?\[/ROLE\])|(?: \[/INST\]|</s>|\[END\])\z"


def escaped(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, CONTROL, f"$1{JOINER}")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, f"{JOINER}({JOINER}?)", "$1")


def _part(text: Column | str, learn: bool | Column = False) -> Column:
    text = F.lit(text) if isinstance(text, str) else text
    return F.struct(text.alias("text"), (F.lit(learn) if isinstance(learn, bool) else learn).alias("learn"))


def _parts(block: Column) -> Column:
    """The parts of one block: markup and texts in turn."""
    role = block["role"]
    opening = (F.when(role == "user", "[INST] ").when(role == "assistant", " ")
               .otherwise(F.concat(F.lit("[ROLE]"), escaped(role), F.lit("[/ROLE]"))))
    closing = F.when(role == "user", " [/INST]").when(role == "assistant", "</s>").otherwise("[END]")
    texts = F.transform(block["texts"], lambda text, i: F.array(
        _part(F.when(i == 0, opening).otherwise("[TURN]")), _part(escaped(text), role == "assistant")))
    return F.concat(F.flatten(texts), F.array(_part(closing)))


def format_conversations(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: the key, ``formatted`` and its ``parts``.

    ``parts`` is an array of (text, learn) whose texts joined give ``formatted``; ``learn`` is
    the loss mask and holds for the texts of the assistant alone. Turns follow ``order``, nulls
    first; turns that tie are ordered by role and text, and repeated rows all stay. A null role
    or text counts as empty. Rows with a null key form a conversation of their own. Other
    columns are ignored. A conversation is one string, so it must fit into a task's memory.
    """
    row = F.struct(F.col(order).alias("at"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = turns.groupBy(F.col(key).alias(key)).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    # Positions (from 0) at which the role changes begin a block.
    starts = F.filter(F.sequence(F.lit(0), F.size("rows") - 1),
                      lambda i: (i == 0) | (F.get("rows", i - 1)["role"] != F.get("rows", i)["role"]))
    rows = rows.withColumn("starts", starts)

    def block(start: Column, i: Column) -> Column:
        end = F.coalesce(F.get("starts", i + 1), F.size("rows"))
        same = F.slice("rows", start + 1, end - start)
        return F.struct(F.get("rows", start)["role"].alias("role"), same["text"].alias("texts"))

    parts = F.concat(F.array(_part("<s>")), F.flatten(F.transform("blocks", _parts)))
    return (rows.withColumn("blocks", F.transform("starts", block)).withColumn("parts", parts)
            .select(key, F.array_join(F.col("parts")["text"], "").alias("formatted"), "parts"))


def turns_of(formatted: Column) -> Column:
    """Read a formatted conversation back: an array of (role, text), one entry per turn."""
    blocks = F.filter(F.split(F.substring(formatted, 4, 2**31 - 1), BLOCK_END), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = (F.when(block.startswith("[INST]"), "user").when(block.startswith(" "), "assistant")
                .otherwise(unescaped(F.regexp_extract(block, r"(?s)\A\[ROLE\](.*?)\[/ROLE\]", 1))))
        texts = F.split(F.regexp_replace(block, BLOCK_MARKS, ""), r"\[TURN\]")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(parts: Column) -> Column:
    """All text under the loss mask, as the assistant wrote it."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["learn"]), lambda p: unescaped(p["text"])), "")
