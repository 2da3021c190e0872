"""Chat formatting: turns to one training text with a loss mask, in DataFrame expressions only.

A template names the marks around each turn, which roles carry loss, and which role may
follow which.  Marks inside texts are escaped, so a formatted conversation reads back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written and which order of roles is valid.

    ``follows`` maps a role to those that may come right after it; the key ``""`` stands for
    the start.  ``ends`` are the roles a conversation may end on.  Every mark begins with
    ``<|``; in texts and roles a backslash goes between these two, one more if there are any.
    """

    turn: str = "<|im_start|>"
    text: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)


CHATML = Template()


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chats(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``; ``segments``, an array of ``text`` and ``loss`` that make up the
    formatted conversation in order; and ``valid``, whether the roles follow the template.
    Only an assistant's own words carry loss, not the marks around them.  Rows go by turn; ties,
    and turns without a number (first), by role and text.  A null role or text counts as empty,
    so a null role makes its conversation invalid.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    moves = [F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after]
    allowed = F.concat(F.lag("role", 1, "").over(order), F.lit("\n"), F.col("role")).isin(moves)
    first = F.row_number().over(order) == 1
    # An empty role never stands for the start after the first row.
    rows = rows.select("*", F.row_number().over(order).alias("place"),
                       (allowed & (first | (F.lag("role").over(order) != ""))).alias("allowed"))
    learned = F.col("role").isin(*template.learned)
    segments = F.array(
        F.struct(F.concat(F.lit(template.turn), _escape(F.col("role")), F.lit(template.text)).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(_escape(F.col("text")).alias("text"), learned.alias("loss")),
        F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")))
    chats = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", segments.alias("segments")))).alias("turns"),
        F.every("allowed").alias("allowed"), F.max_by("role", "place").alias("last"))
    return chats.select("conv_id", F.flatten("turns.segments").alias("segments"),
                        (F.col("allowed") & F.col("last").isin(*template.ends)).alias("valid"))


def formatted(segments: str = "segments") -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_chat(text: Column, template: Template = CHATML) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    turns = F.filter(F.split(text, _literal(template.turn), -1), lambda t: t != "")
    parts = F.transform(turns, lambda t: F.split(t, _literal(template.text), -1))
    return F.transform(parts, lambda p: F.struct(
        _unescape(p[0]).alias("role"),
        _unescape(F.substring_index(p[1], template.end, 1)).alias("text")))


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescape(s["text"])), "")


def _literal(mark: str) -> str:
    return r"\Q" + mark + r"\E"
