"""Chat formatting with loss masks, in Spark expressions only.

A formatted conversation is a row of blocks, one for each run of turns with the
same role::

    [INST]user[/INST]first text<s>second text</s>[INST]assistant[/INST]answer</s>

``<s>`` stands where two turns of one role were merged, so the turns can be read
back. Control strings inside roles and texts get a backslash after their first
character, and one more if they have some already, which ``unescape`` undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, HEAD, JOIN, CLOSE = "[INST]", "[/INST]", "<s>", "</s>"

#: Turns formatted by one task before the pieces of a conversation are put together.
CHUNK = 512

_SEGMENT = "struct<text:string,loss:boolean>"


def escape(text: Column) -> Column:
    """``text`` without control strings; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"(<(?=\\*/?s>)|\[(?=\\*/?INST\]))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(<(?=\\+/?s>)|\[(?=\\+/?INST\]))\\", "$1")


def _piece(text: Column | str, loss: bool | Column = False) -> Column:
    text = F.lit(text) if isinstance(text, str) else text
    loss = F.lit(loss) if isinstance(loss, bool) else loss
    return F.struct(text.alias("text"), loss.alias("loss"))


def _merge(parts: Column) -> Column:
    """Put parts (first role, last role, segments) in a row, merging where the role goes on."""

    def with_seam(part: Column, at: Column) -> Column:
        before = F.get(parts, at - 1)["last_role"]
        opening = F.concat(F.lit(CLOSE + OPEN), part["first_role"], F.lit(HEAD))
        seam = F.when(before == part["first_role"], F.lit(JOIN)).otherwise(opening)
        return F.when(at == 0, part["segments"]).otherwise(F.concat(F.array(_piece(seam)), part["segments"]))

    return F.struct(
        F.get(parts, F.lit(0))["first_role"].alias("first_role"),
        F.element_at(parts, -1)["last_role"].alias("last_role"),
        F.flatten(F.transform(parts, with_seam)).alias("segments"),
    )


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and its ``segments`` (text, loss) in order.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. The
    text of ``trained_role`` is under the loss mask, markers never are. A null
    role or text counts as empty; turns with equal numbers are ordered by role
    and text, null numbers first; repeated rows stay. A long conversation is
    formatted in chunks of turns by many tasks, whose pieces are then joined.
    """
    role = escape(F.col("role"))
    part = F.struct(
        role.alias("first_role"),
        role.alias("last_role"),
        F.array(_piece(escape(F.col("text")), F.coalesce(F.col("role") == trained_role, F.lit(False)))).alias("segments"),
    )
    chunk = F.floor(F.col("turn") / CHUNK)
    chunks = turns.select("conv_id", chunk.alias("chunk"), F.struct("turn", "role", "text", part.alias("part")).alias("item"))
    merged = chunks.groupBy("conv_id", "chunk").agg(F.sort_array(F.collect_list("item")).alias("items"))
    merged = merged.select("conv_id", "chunk", F.col("items.part").alias("parts")).select("conv_id", "chunk", _merge(F.col("parts")).alias("part"))
    whole = merged.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("chunk", "part"))).alias("items"))
    whole = whole.select("conv_id", F.col("items.part").alias("parts")).select("conv_id", _merge(F.col("parts")).alias("whole"))
    first = F.concat(F.lit(OPEN), F.col("whole.first_role"), F.lit(HEAD))
    segments = F.concat(F.array(_piece(first)), F.col("whole.segments"), F.array(_piece(CLOSE)))
    return whole.select("conv_id", segments.cast(f"array<{_SEGMENT}>").alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    blocks = F.split(F.substring(formatted, 1, F.length(formatted) - len(CLOSE)), CLOSE)

    def turns(block: Column) -> Column:
        head = F.split(F.substr(block, F.lit(len(OPEN) + 1)), r"\[/INST\]", 2)
        texts = F.split(F.get(head, F.lit(1)), JOIN)
        return F.transform(texts, lambda text: F.struct(unescape(F.get(head, F.lit(0))).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
