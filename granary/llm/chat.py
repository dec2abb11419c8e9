"""Chat conversations as training examples, one per assistant turn.

Template: ``<turn:role>text</turn>`` and a line end for each turn. Inside texts a
backslash becomes ``\\\\b`` and the ``<`` of a control string ``\\\\l``, so a text can
never open or close a turn, and the original can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn:", "</turn>"


def _swap(text: Column, *pairs: tuple[str, str]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape(text: Column) -> Column:
    return _swap(text, ("\\", "\\b"), (OPEN, "\\l" + OPEN[1:]), (CLOSE, "\\l" + CLOSE[1:]))


def unescape(text: Column) -> Column:
    return _swap(text, ("\\l", "<"), ("\\g", ">"), ("\\b", "\\"))


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Expand conversations (``conv_id``, ``turn``, ``role``, ``text``; a row per
    turn) into examples: every assistant turn with all turns before it as context.

    Returns ``conv_id``, ``example`` (from 1), ``text``, and ``loss_start`` (from 1)
    and ``loss_chars``: the reply, the only part to train on. Turns after the last
    assistant turn come in one more example with nothing to train on, so the last
    example of a conversation always holds all of it.

    Turns are sorted by ``turn``, nulls first; ties by role, then text. Repeated rows
    are turns of their own. Null texts and roles are empty, and rows without a
    ``conv_id`` form one conversation. Other columns are not read. A conversation is
    formatted in one row, so it must fit into a string.
    """
    turns = conversations.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t")
    )
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    head = lambda t: F.concat(F.lit(OPEN), _swap(escape(t["role"]), (">", "\\g")), F.lit(">"))
    parts = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), head(t).alias("head"), escape(t["text"]).alias("body")))
    joined = lambda xs: F.array_join(F.transform(xs, lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE + "\n"))), "")
    ends = F.filter(
        F.transform("parts", lambda p, i: F.when((p["role"] == "assistant") | (i + 1 == F.size("parts")), i + 1)), lambda i: i.isNotNull()
    )
    rows = turns.select("conv_id", parts.alias("parts")).select("conv_id", "parts", F.posexplode(ends).alias("example", "end"))
    last = F.element_at("parts", F.col("end"))
    context = joined(F.slice("parts", F.lit(1), F.col("end") - 1))
    return rows.select(
        "conv_id",
        (F.col("example") + 1).alias("example"),
        joined(F.slice("parts", F.lit(1), F.col("end"))).alias("text"),
        (F.length(context) + F.length(last["head"]) + 1).alias("loss_start"),
        F.when(last["role"] == "assistant", F.length(last["body"])).otherwise(0).alias("loss_chars"),
    )


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted text."""
    pieces = F.split(text, CLOSE + "\n")
    head = lambda p: F.substring_index(p, ">", 1)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(
            unescape(F.substr(head(p), F.lit(len(OPEN) + 1))).alias("role"),
            unescape(F.substr(p, F.length(head(p)) + 2)).alias("text"),
        ),
    )


def summarise_examples(examples: DataFrame) -> DataFrame:
    """What can be read back from examples, per conversation: the number and digest
    of all turns, the size and digest of all text to train on, and the characters
    written. Digests are SHA-256; a turn enters as role, line end, text, line end."""
    trained = unescape(F.expr("substr(text, loss_start, loss_chars)"))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", trained.alias("text")))), lambda x: x["text"]), "").alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    turns = read_turns(F.col("whole"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        digest(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        digest(F.col("loss")).alias("loss_sha256"),
        "formatted_chars",
    )
