"""Formatting conversations for training from a declarative template, with built-in expressions only."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Turn:
    """Marks around a turn's text, and whether a model learns to write that text."""

    begin: str
    end: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Marks by role, and the machine that checks the order of roles.

    ``follows`` lists, for ``START`` and each role, the roles that may come next; a conversation may stop
    after the roles in ``last``. Turns of other roles are written between the marks of ``other``, with the
    role on a line of its own. No mark may occur inside another or begin with a backslash.
    """

    turns: dict[str, Turn]
    other: Turn
    follows: dict[str, tuple[str, ...]]
    last: tuple[str, ...]

    @property
    def marks(self) -> list[str]:
        return [mark for turn in [*self.turns.values(), self.other] for mark in (turn.begin, turn.end)]


INSTRUCTION_TEMPLATE = ChatTemplate(
    turns={
        "system": Turn("[SYS]", "[/SYS]"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    },
    other=Turn("[ROLE]", "[/ROLE]"),
    follows={START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    last=("user", "assistant"),
)


def escape(text: Column, template: ChatTemplate) -> Column:
    """Put a backslash after the first character of every mark in a text, and of every mark escaped before."""
    starts = "|".join(rf"{re.escape(m[0])}(?=\\*{re.escape(m[1:])})" for m in template.marks)
    return F.regexp_replace(text, starts, r"$0\\")


def unescape(text: Column, template: ChatTemplate) -> Column:
    """The text that ``escape`` was given."""
    starts = "|".join(rf"{re.escape(m[0])}(?=\\+{re.escape(m[1:])})" for m in template.marks)
    return F.regexp_replace(text, rf"({starts})\\", "$1")


def format_conversations(rows: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Format every conversation, given as a row per turn.

    Returns ``id_col``, ``segments`` (array of ``text`` and ``loss``), ``formatted`` (all segments joined) and
    ``valid``, whether the roles come in an order that the template allows. Conversations in another order
    are formatted all the same.

    Turns are sorted by number, then role, then text; those without a number come first. A null text is
    empty, and a null role is the role named by an empty string. Rows with a null id are one conversation. A conversation becomes one row, so it must fit in one.
    """
    role = F.coalesce(F.col(f"`{role_col}`"), F.lit(""))
    turn = F.struct(F.col(f"`{turn_col}`").alias("turn"), role.alias("role"),
                    F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    grouped = rows.groupBy(F.col(f"`{id_col}`").alias(id_col)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: _segments(t, template)))
    return (grouped.select(id_col, segments.alias("segments"), _in_order(F.col("turns"), template).alias("valid"))
            .select(id_col, "segments", F.array_join("segments.text", "").alias("formatted"), "valid"))


def _segments(turn: Column, template: ChatTemplate) -> Column:
    def written(marks: Turn, text: Column) -> Column:
        parts = [(F.lit(marks.begin), False), (text, marks.loss), (F.lit(marks.end), False)]
        return F.array(*(F.struct(t.alias("text"), F.lit(loss).alias("loss")) for t, loss in parts))

    text = escape(turn.text, template)
    result = written(template.other, F.concat(escape(_on_one_line(turn.role), template), F.lit("\n"), text))
    for role, marks in template.turns.items():
        result = F.when(turn.role == role, written(marks, text)).otherwise(result)
    return result


def _on_one_line(role: Column) -> Column:
    """A role without line breaks, from which ``_as_written`` gets it back."""
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _as_written(line: Column) -> Column:
    return F.replace(F.replace(line, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _in_order(turns: Column, template: ChatTemplate) -> Column:
    """Run the machine over the roles; its state is the last role, or null after a forbidden move."""
    def move(state: Column, turn: Column) -> Column:
        allowed = F.lit(False)
        for before, roles in template.follows.items():
            allowed = allowed | ((state == before) & turn.role.isin(*roles))
        return F.when(allowed, turn.role)

    return F.coalesce(F.aggregate(turns, F.lit(START), move).isin(*template.last), F.lit(False))


def read_turns(formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Turns (array of ``role`` and ``text``) read back from a formatted conversation."""
    every = [*template.turns.values(), template.other]
    pattern = "|".join(f"{re.escape(t.begin)}.*?{re.escape(t.end)}" for t in every)

    def inner(found: Column, marks: Turn) -> Column:
        size = F.length(found) - len(marks.begin) - len(marks.end)
        return F.substring(found, F.lit(len(marks.begin) + 1), size)

    def turn(found: Column) -> Column:
        both = inner(found, template.other)
        result = F.struct(_as_written(unescape(F.substring_index(both, "\n", 1), template)).alias("role"),
                          unescape(F.regexp_replace(both, r"\A.*\n", ""), template).alias("text"))
        for role, marks in template.turns.items():
            result = F.when(F.startswith(found, F.lit(marks.begin)), F.struct(
                F.lit(role).alias("role"), unescape(inner(found, marks), template).alias("text"))).otherwise(result)
        return result

    return F.transform(F.regexp_extract_all(formatted, F.lit(f"(?s){pattern}"), F.lit(0)), turn)


def conversation_digests(rows: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Sizes and SHA-256 digests of every formatted conversation, taken from what is read back from it."""
    read = format_conversations(rows, template).select(
        "conv_id", "formatted", "valid", read_turns(F.col("formatted"), template).alias("turns"),
        F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text, template)).alias("learned"))
    digested = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(digested, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
