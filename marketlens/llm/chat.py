"""Format conversations for training, with typed content and a loss mask.

A turn's content is a list of parts: text, or an image, audio clip or document that the text
refers to. Text is copied, every other part leaves a placeholder in its place, and the
attachments are listed in the same order with the number of tokens each will expand to.

The result is a list of segments whose texts joined together are the formatted conversation.
Each segment says whether a model should learn to produce it: what assistants say, and
nothing else.

Texts can hold anything, control strings of this or another template among them. Inside texts,
such a string gets a backslash after its first character (``<|end|>`` becomes ``<\\|end|>``),
one more than it had, and reading takes one away. So a control string in the output always
comes from the template, and every text comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"

# First character and rest of the control strings of common chat templates.
_CONTROL = r"(\|[a-z_:]+\|>|/?s>|/?INST\]|/?SYS>)"

# Tokens that one unit of an attachment expands to: an image tile, a second, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}

PART = "struct<type:string,text:string,reference:string,units:int>"


def escape(text: Column) -> Column:
    """The text with its control strings made harmless."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def text_parts(text: Column) -> Column:
    """The parts of a turn that is plain text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("reference"), F.lit(None).cast("int").alias("units")))


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _flat(parts: Column) -> Column:
    """The content of a turn: its texts, and for each attachment ``<|attached:type|>``, which no
    control string equals. Neighbouring texts are joined before they are escaped, as a control
    string may begin in one and end in the next."""

    def step(state: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<|attached:"), F.regexp_replace(F.lower(part["type"]), "[^a-z_]", "_"), F.lit("|>"))
        done = F.when(_is_text(part), state["done"]).otherwise(F.concat(state["done"], escape(state["text"]), placeholder))
        text = F.when(_is_text(part), F.concat(state["text"], F.coalesce(part["text"], F.lit("")))).otherwise("")
        return F.struct(done.alias("done"), text.alias("text"))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, start, step, lambda state: F.concat(state["done"], escape(state["text"])))


def format_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts", tokens_per_unit: dict[str, int] | None = None) -> DataFrame:
    """One row per conversation: ``key``, ``segments`` (text, learn) and ``attachments`` (turn,
    type, reference, n_tokens; the turn counts from 0).

    ``parts`` is an array of PART. Turns come in the order of ``turn``, nulls last; where it
    is equal, by role and content, and repeated rows stay. Null roles, texts and parts are
    empty, an attachment without ``units`` has one, and one of an unknown type expands to no
    tokens. Turns are flattened before they are gathered; a conversation itself has to fit
    one row, and so does its text.
    """
    per_unit = F.create_map(*(F.lit(x) for pair in (tokens_per_unit or TOKENS_PER_UNIT).items() for x in pair))
    present = F.filter(F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())
    attached = F.transform(
        F.filter(present, lambda p: ~_is_text(p)),
        lambda p: F.struct(p["type"].alias("type"), p["reference"].alias("reference"), (F.coalesce(p["units"], F.lit(1)) * F.coalesce(F.try_element_at(per_unit, p["type"]), F.lit(0))).alias("n_tokens")),
    )
    flat = turns.select(
        F.col(key).alias(key),
        F.struct(
            F.col(turn).isNull().alias("unplaced"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
            _flat(present).alias("content"), attached.alias("attached"),
        ).alias("said"),
    )
    said = flat.groupBy(key).agg(F.array_sort(F.collect_list("said")).alias("said"))
    segment = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    segments = F.flatten(F.transform("said", lambda s: F.array(
        segment(F.concat(F.lit(TURN), escape(s["role"]), F.lit(SAYS)), F.lit(False)),
        segment(s["content"], s["role"] == "assistant"),
        segment(F.lit(END), F.lit(False)),
    )))
    attachments = F.flatten(F.transform("said", lambda s, i: F.transform(s["attached"], lambda a: F.struct(i.alias("turn"), a["type"], a["reference"], a["n_tokens"]))))
    return said.select(key, segments.alias("segments"), attachments.alias("attachments"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn of a formatted conversation; placeholders stay in the text."""
    turns = F.slice(F.split(formatted, r"<\|turn\|>", -1), 2, F.length(formatted) + 1)
    halves = F.transform(turns, lambda t: F.split(t, r"<\|says\|>|<\|end\|>", -1))
    return F.transform(halves, lambda h: F.struct(unescape(F.get(h, F.lit(0))).alias("role"), unescape(F.get(h, F.lit(1))).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text that the loss covers, unescaped, with nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")
