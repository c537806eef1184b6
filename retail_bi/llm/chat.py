r"""Conversations as training text with marked turns and a loss mask.

A conversation becomes one string such as::

    <turn user>How are you?</turn>
    <turn assistant>Fine.<next/>And you?</turn>

Neighbouring turns of one role share a block. A mark that a turn's own text
spells out gets a backslash after its ``<`` (``</turn>`` becomes ``<\/turn>``,
and ``<\/turn>`` becomes ``<\\/turn>``), so every text can be read back exactly
while ordinary text stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT, CLOSE = "<next/>", "</turn>\n"
_MARKS = r"(turn |next/>|/turn>)"


def escape_marks(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)" + _MARKS, r"<\\$1$2")


def unescape_marks(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)" + _MARKS, "<$1$2")


def _merged(turns: Column) -> Column:
    """Blocks of neighbouring turns with the same role: their role and texts."""

    def add(blocks: Column, turn: Column) -> Column:
        last = F.element_at(blocks, -1)
        alone = F.array(F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts")))
        longer = F.array(F.struct(last.role.alias("role"), F.concat(last.texts, F.array(turn.text)).alias("texts")))
        continues = (F.size(blocks) > 0) & (F.get(blocks, F.size(blocks) - 1).role == turn.role)
        return F.when(continues, F.concat(F.slice(blocks, 1, F.size(blocks) - 1), longer)).otherwise(
            F.concat(blocks, alone)
        )

    return F.aggregate(turns, F.array().cast("array<struct<role:string,texts:array<string>>>"), add)


def _pieces(block: Column, trained_role: str) -> Column:
    """A block's marks and escaped texts in order, each with whether it counts in the loss."""
    fixed = lambda text: F.struct(text.alias("text"), F.lit(False).alias("trained"))
    texts = F.transform(
        block.texts,
        lambda text, i: F.array(
            fixed(F.when(i == 0, F.concat(F.lit("<turn "), F.url_encode(block.role), F.lit(">"))).otherwise(NEXT)),
            F.struct(escape_marks(text).alias("text"), (block.role == trained_role).alias("trained")),
        ),
    )
    return F.concat(F.flatten(texts), F.array(fixed(F.lit(CLOSE))))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``formatted``, and ``loss_spans``: start and end (code
    points, end exclusive) of each text by ``trained_role``. Turns are ordered
    by ``turn``; ties and null turn numbers by role and text, nulls first. Null
    roles and texts count as empty. Rows without a conv_id form a conversation
    of their own. Other columns are ignored. A conversation becomes a single
    string, so it must fit in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = conversations.select("conv_id", _merged(F.col("turns")).alias("blocks")).select(
        "conv_id", F.flatten(F.transform("blocks", lambda block: _pieces(block, trained_role))).alias("pieces")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def move(done: Column, piece: Column) -> Column:
        end = done.at + F.length(piece.text)
        span = F.array(F.struct(done.at.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece.trained, F.concat(done.spans, span)).otherwise(done.spans).alias("spans"))

    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda piece: piece.text), "").alias("formatted"),
        F.aggregate("pieces", start, move, lambda done: done.spans).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order: an array of role and text."""
    blocks = F.filter(F.split(formatted, CLOSE), lambda block: block != "")
    return F.flatten(
        F.transform(
            blocks,
            lambda block: F.transform(
                F.split(F.substring(block, F.locate(">", block) + 1, F.length(block)), NEXT),
                lambda text: F.struct(
                    F.url_decode(F.substring(block, F.lit(7), F.locate(">", block) - 7)).alias("role"),
                    unescape_marks(text).alias("text"),
                ),
            ),
        )
    )


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask as they were written, one after the other."""
    texts = F.transform(
        loss_spans, lambda span: unescape_marks(F.substring(formatted, span.start + 1, span.end - span.start))
    )
    return F.array_join(texts, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation of ``turns`` says, read back from the output.

    Digests of its turns and of the text under its loss mask let two runs, or
    the source and a stored corpus, be compared without moving the texts.
    """
    read = format_conversations(turns).select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    lines = F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
