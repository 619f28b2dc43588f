"""Conversations as training text: segments with loss flags, written and read back.

A ``Template`` declares the control strings, the roles to learn from and a
finite-state machine over roles.  The machine walks through a conversation turn
by turn.  A turn that its state doesn't allow, or a conversation that ends in a
state that isn't final, is marked as a fault; its text is formatted all the
same, so that the caller decides what to drop.

Control strings start with ``<|``.  Where a text has such a start, with any
number of backslashes inside, it gets one backslash more, so no text can open
or close a turn and reading takes exactly one backslash away.

Turns are in the order of their numbers (NULL first; equal ones by role, then
by text, so repeated rows stay).  A NULL role or text counts as an empty one, and
the rows with a NULL conversation id are one conversation.  Tasks pass through
their conversations turn by turn and never hold a whole one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS = "conv string, place long, role string, segments array<struct<text:string,loss:boolean>>, fault string"
TURNS = ("conv string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
         "n_faults long")
START = "start"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "<" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text) if "<" in text else text


@dataclass(frozen=True)
class Template:
    """``moves`` maps a state and a role to the next state; ``final`` has the states in which a conversation may end."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    moves: Mapping[str, Mapping[str, str]] = field(default_factory=lambda: {
        START: {"system": "told", "user": "asked"},
        "told": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    final: frozenset[str] = frozenset({"answered"})

    def __post_init__(self) -> None:
        if not (self.before_role.startswith("<|") and self.after_text.startswith("<|")):
            raise ValueError("control strings before a role and after a text must start with <|")
        if not self.before_text.startswith(("\n", "<|")):
            raise ValueError("the control string before a text must start with <| or a line break")

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The texts of a turn with their loss flags."""
        name = escape(role).replace("\\", "\\\\").replace("\n", "\\n")
        return [(self.before_role + name + self.before_text, False), (escape(text), role in self.learned),
                (self.after_text, False)]

    def turn(self, formatted: str) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        if not (formatted.startswith(self.before_role) and formatted.endswith(self.after_text)):
            raise ValueError("not a turn of this template")
        name, text = formatted[len(self.before_role) : -len(self.after_text)].split(self.before_text, 1)
        name = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name)
        return unescape(name), unescape(text)

    def step(self, state: str, role: str, last: bool) -> tuple[str, str | None]:
        """The state after a turn, and its fault if it has one; a turn out of order leaves the state as it is."""
        after = self.moves.get(state, {}).get(role)
        if after is None:
            return state, f"{role or 'no role'} after {state}"
        return after, f"ends when {after}" if last and after not in self.final else None


CHAT = Template()


def format_turns(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per turn of ``conversations`` (conv_id, turn, role, text).

    Columns: conv (the id as text), place (from 1), role, segments with their
    loss flags, and fault.  The segments of a conversation's rows in their order
    are its formatted text.  A conversation's rows stand together in one partition.
    """
    known = conversations.select(F.col("conv_id").cast("string").alias("conv"), "turn",
                                 *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    rows = known.select("conv", F.row_number().over(order).cast("long").alias("place"), "role", "text",
                        F.lead("role").over(order).isNull().alias("last"))

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = START
        for rows in batches:
            segments, faults = [], []
            for place, role, text, last in zip(rows["place"], rows["role"], rows["text"], rows["last"]):
                state, fault = template.step(START if place == 1 else state, role, last)
                segments.append([{"text": t, "loss": loss} for t, loss in template.segments(role, text)])
                faults.append(fault)
            yield rows[["conv", "place", "role"]].assign(segments=segments, fault=faults)

    return rows.sortWithinPartitions("conv", "place").mapInPandas(formatted, ROWS)


def read_back(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation, read from the result of ``format_turns`` as it was returned.

    Columns: conv, n_turns, a digest of all turns (role, line break, text, line
    break), length and digest of the text under the loss flags, length of the
    formatted text, and n_faults.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_: dict = {}

        def closed() -> list:
            return [open_["conv"], open_["turns"], open_["all"].hexdigest(), open_["loss_chars"],
                    open_["loss"].hexdigest(), open_["chars"], open_["faults"]]

        for rows in batches:
            done = []
            for conv, place, segments, fault in zip(rows["conv"], rows["place"], rows["segments"], rows["fault"]):
                if place == 1:
                    if open_:
                        done.append(closed())
                    open_ = {"conv": conv, "turns": 0, "all": hashlib.sha256(), "loss_chars": 0,
                             "loss": hashlib.sha256(), "chars": 0, "faults": 0}
                whole = "".join(s["text"] for s in segments)
                role, text = template.turn(whole)
                learned = "".join(unescape(s["text"]) for s in segments if s["loss"])
                open_["turns"] += 1
                open_["all"].update(f"{role}\n{text}\n".encode())
                open_["loss_chars"] += len(learned)
                open_["loss"].update(learned.encode())
                open_["chars"] += len(whole)
                open_["faults"] += pd.notna(fault)
            yield pd.DataFrame(done, columns=[c.split()[0] for c in TURNS.split(", ")])
        if open_:
            yield pd.DataFrame([closed()], columns=[c.split()[0] for c in TURNS.split(", ")])

    return formatted.mapInPandas(read, TURNS)
