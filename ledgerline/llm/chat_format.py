"""Chat formatting with Spark expressions only.

The turns of a conversation are collected, sorted and written as one text.
Neighbouring turns of one role share a message:

    <|im_start|>user
    first turn<|im_next|>second turn<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Marks can't be forged: inside roles and texts ``\\`` becomes ``\\\\`` and ``<|``
becomes ``<\\|``, which ``read_turns`` undoes. ``loss_spans`` names the characters
to train on, which are the assistant's texts without any mark.

A conversation becomes one string, so its turns meet in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"

_MESSAGES = "array<struct<role:string,texts:array<string>>>"
_SPANS = "struct<at:int,spans:array<struct<start:int,length:int>>>"


def _join(*parts: Column) -> Column:
    return F.concat(*parts)


def escape(text: Column) -> Column:
    """``text`` without any string that could be read as a mark."""
    steps = (("\\", "\\\\"), ("<|", "<\\|"))
    return reduce(lambda x, step: F.replace(x, F.lit(step[0]), F.lit(step[1])), steps, text)


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    parts = F.split(text, r"\\\\")
    return F.array_join(F.transform(parts, lambda x: F.replace(x, F.lit("\\"), F.lit(""))), "\\")


def _add_turn(messages: Column, turn: Column) -> Column:
    """Put a turn into the last message if the role is the same, else into a new one."""
    last = F.element_at(messages, -1)
    longer = F.struct(
        last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts")
    )
    new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
    return F.when(
        (F.size(messages) > 0) & (F.try_element_at(messages, F.lit(-1))["role"] == turn["role"]),
        F.concat(F.slice(messages, 1, F.size(messages) - 1), F.array(longer)),
    ).otherwise(F.concat(messages, F.array(new)))


def _parts(message: Column) -> Column:
    """A message as pieces of text, each with whether it is trained on."""

    def part(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def turn(text: Column, place: Column) -> Column:
        mark = F.when(place == 0, "").otherwise(NEXT)
        return F.array(
            part(mark, F.lit(False)), part(escape(text), message["role"] == TRAINED_ROLE)
        )

    head = _join(F.lit(START), escape(message["role"]), F.lit("\n"))
    return F.concat(
        F.array(part(head, F.lit(False))),
        F.flatten(F.transform(message["texts"], turn)),
        F.array(part(F.lit(END), F.lit(False))),
    )


def _add_span(done: Column, part: Column) -> Column:
    length = F.length(part["text"])
    span = F.struct(done["at"].alias("start"), length.alias("length"))
    return F.struct(
        (done["at"] + length).alias("at"),
        F.when(part["trained"], F.concat(done["spans"], F.array(span)))
        .otherwise(done["spans"])
        .alias("spans"),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, text and loss_spans (start from 0, length).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Rows are
    put in order of turn, then role and text; repeated rows stay. A null role or text
    counts as empty, a null conv_id as one conversation, and a line break in a role
    as a space.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    turn = F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    messages = ordered.select(
        "conv_id",
        F.aggregate("turns", F.array().cast(_MESSAGES), _add_turn).alias("messages"),
    )
    parts = messages.select("conv_id", F.flatten(F.transform("messages", _parts)).alias("parts"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(_SPANS)
    return parts.select(
        "conv_id",
        F.array_join("parts.text", "").alias("text"),
        F.aggregate("parts", nothing, _add_span)["spans"].alias("loss_spans"),
    )


def read_turns(text: Column) -> Column:
    """The turns (role and text) that a formatted conversation holds, in order."""

    def read_message(message: Column) -> Column:
        head = F.substring_index(message, "\n", 1)
        role = unescape(F.replace(head, F.lit(START), F.lit("")))
        body = F.substr(message, F.length(head) + 2)
        return F.transform(
            F.split(body, r"<\|im_next\|>"),
            lambda x: F.struct(role.alias("role"), unescape(x).alias("text")),
        )

    messages = F.split(text, r"<\|im_end\|>\n")
    return F.flatten(F.transform(F.slice(messages, 1, F.size(messages) - 1), read_message))


def read_trained_text(text: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, in order, without escapes."""
    return F.array_join(
        F.transform(
            loss_spans, lambda x: unescape(F.substr(text, x["start"] + 1, x["length"]))
        ),
        "",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe what can be read back from the result."""
    formatted = format_conversations(turns).select(
        "conv_id",
        read_turns(F.col("text")).alias("turns"),
        read_trained_text(F.col("text"), F.col("loss_spans")).alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    as_text = F.transform(
        "turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))
    )
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(as_text, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
