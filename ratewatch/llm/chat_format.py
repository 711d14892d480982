"""Chat formatting with DataFrame functions only.

A template says which role may follow which (a finite-state machine), how the turns of a role
are marked, and whether a model learns from them. Each conversation becomes a list of text
segments, each with a loss flag; joined, they are the training text. Marks that occur inside a
turn's own text are escaped, so the turns can be read back exactly from the training text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.columns import column


@dataclass(frozen=True)
class Turn:
    """How the turns of one role look. A mark is a control string such as ``[INST]``."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """``order``: for each state, the role that may come next and the state it leads to."""

    turns: dict[str, Turn]
    order: dict[str, dict[str, str]]
    start: str = "start"
    complete: frozenset[str] = frozenset()
    #: Any other role: its name stands between ``opening`` and ``named``.
    other: Turn = field(default=Turn("[ROLE]", "[/ROLE]"))
    named: str = "[TEXT]"

    def marks(self) -> list[str]:
        turns = [*self.turns.values(), self.other]
        return sorted({m for t in turns for m in (t.opening, t.closing)} | {self.named})


INSTRUCTION_TEMPLATE = ChatTemplate(
    turns={
        "system": Turn("[SYS]", "[/SYS]"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    },
    order={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    complete=frozenset({"answered"}),
)


def escape(text: Column, template: ChatTemplate) -> Column:
    r"""Doubles each backslash and puts one after the first character of each mark."""
    inside = "|".join(f"(?<={re.escape(m[0])})(?={re.escape(m[1:])})" for m in template.marks())
    return F.regexp_replace(text, rf"\\|{inside}", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _segments(turn: Column, template: ChatTemplate) -> Column:
    """The opening, the escaped text and the closing of a turn."""
    def piece(text: Column, loss: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    body = escape(turn.text, template)
    name = F.concat(F.lit(template.other.opening), escape(turn.role, template), F.lit(template.named))
    out = F.array(piece(name, False), piece(body, template.other.loss), piece(F.lit(template.other.closing), False))
    for role, look in template.turns.items():
        known = F.array(piece(F.lit(look.opening), False), piece(body, look.loss), piece(F.lit(look.closing), False))
        out = F.when(turn.role == role, known).otherwise(out)
    return out


def _first_misplaced(turns: Column, template: ChatTemplate) -> Column:
    """Runs the state machine over the roles: place (from 0) of the first turn that may not
    stand there, the number of turns if the conversation stops too early, else null."""
    moves = F.create_map(*[F.lit(x) for state, roles in template.order.items()
                           for role, to in roles.items() for x in (f"{state}\n{role}", to)])
    first = F.struct(F.lit(template.start).alias("state"), F.lit(0).alias("seen"))

    def step(at: Column, turn: Column) -> Column:
        to = F.try_element_at(moves, F.concat_ws("\n", at.state, turn.role))
        return F.struct(F.when(at.state.isNotNull(), to).alias("state"),
                        F.when(at.state.isNotNull() & to.isNotNull(), at.seen + 1).otherwise(at.seen).alias("seen"))

    end = F.aggregate(turns, first, step)
    return F.aggregate(turns, first, step, lambda at: F.when(
        ~F.coalesce(at.state.isin(*template.complete), F.lit(False)), at.seen)) if template.complete else F.when(
        end.state.isNull(), end.seen)


def format_chats(turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE, conversation: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its key, ``segments`` (text and loss flag), ``formatted`` (the
    segments' texts joined) and ``misplaced`` (null if the turns are in an order the template
    allows, else the place of the first that isn't, or their number if a last one is missing).

    Turns go by number, those without one last; equal numbers by role and text. A null role or
    text is an empty one. Repeated rows are turns of their own. Rows with a null key form one
    conversation; other columns are dropped. Conversations in a wrong order are formatted too:
    whoever trains on them decides by ``misplaced``. A table without rows gives none."""
    number = column(turn)
    row = F.struct(
        number.isNull().alias("unnumbered"), number.alias("number"),
        F.coalesce(column(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(column(text).cast("string"), F.lit("")).alias("text"),
    )
    chats = turns.groupBy(column(conversation).alias(conversation)).agg(F.array_sort(F.collect_list(row)).alias("turns"))
    return chats.select(
        column(conversation),
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
        _first_misplaced(F.col("turns"), template).alias("misplaced"),
    ).select(
        column(conversation), "segments", F.concat_ws("", F.col("segments").text).alias("formatted"), "misplaced")


def read_turns(formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """The turns (role and text) that a formatted conversation was made of."""
    looks = [*template.turns.items(), (None, template.other)]
    ends = "|".join(f"(?<={re.escape(c)})" for c in sorted({t.closing for _, t in looks}))
    pieces = F.filter(F.split(formatted, ends), lambda p: p != "")

    def turn(role: Column, piece: Column, start: Column | int, closing: str) -> Column:
        body = F.substring(piece, F.lit(start) + 1, F.length(piece) - start - len(closing))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    def parse(piece: Column) -> Column:
        other = template.other
        named = F.locate(template.named, piece)
        name = F.substring(piece, F.lit(len(other.opening) + 1), named - 1 - len(other.opening))
        out = turn(name, piece, named - 1 + len(template.named), other.closing)
        for role, look in template.turns.items():
            known = turn(F.lit(role), piece, F.lit(len(look.opening)), look.closing)
            out = F.when(piece.startswith(look.opening), known).otherwise(out)
        return out

    return F.transform(pieces, parse)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.concat_ws("", F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)))
