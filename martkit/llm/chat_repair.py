"""Conversations brought into the order that chat training expects, at the least cost.

A conversation should open with at most one system message, followed by user and
assistant messages in turn, ending with an assistant. Messages may be kept (0), given
the role user or assistant (2) or deleted (3), and empty messages of those roles inserted
(2). Blank and repeated messages must go; each truncated one that stays costs 1.

The cheapest edits are found by a Viterbi search over the role last written. Its
survivors share a tree of edits whose nodes count their references: nodes that no survivor
needs go at once, and as soon as all survivors share an ancestor, the edits up to it
are final and are passed on. So a conversation streams through, however long it is, and
only messages whose edits are still open are held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
# Roles that may follow the one last written, by their initials; "" before the first.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
# What follows one role can follow any other for at most this much more: a deleted system message and two inserted ones.
DETOUR = 7


class Message(NamedTuple):
    turn: int | None
    role: str | None
    text: str | None
    fault: str = ""


class Edit:
    """One edit in the tree: its letter (K, R, D or I), the message, and the role and text it leaves."""

    __slots__ = ("letter", "message", "role", "before", "after", "held")

    def __init__(self, letter: str = "", message: Message | None = None, role: str | None = None, before: Edit | None = None):
        self.letter, self.message, self.role, self.before = letter, message, role, before
        self.after: set[Edit] = set()
        self.held = 0  # survivors that end here
        if before:
            before.after.add(self)

    @property
    def text(self) -> str:
        return self.message.text or "" if self.message else ""

    def release(self) -> None:
        """End a survivor here, and take edits out of the tree that nothing refers to any more."""
        edit = self
        edit.held -= 1
        while edit.before and not edit.held and not edit.after:
            edit.before.after.discard(edit)
            edit = edit.before


class Survivor(NamedTuple):
    """The best way to one role. Compared by cost, then by the letters of all its edits.

    ``rank`` orders the survivors' letters up to the last message and stands for comparing them whole: two
    of them that differ there keep their order whatever follows. ``tail`` has the letters since.
    """

    cost: int
    rank: int
    tail: str
    edit: Edit


def cheapest_edits(messages: Iterable[Message]) -> Iterator[Edit | int]:
    """The edits of one conversation in order, as soon as they are certain, and last their cost.

    Of edits that cost the same, those whose letters come first in the alphabet are taken.
    """
    root = Edit()
    best = _with_inserts({"": Survivor(0, 0, "", root)})
    for message in messages:
        initial = (message.role or " ")[:1]
        cost = int(message.fault == "truncated")
        options: dict[str, tuple] = {}

        def offer(state: str, price: int, letter: str, old: Survivor, role: str | None) -> None:
            option = (old.cost + price, old.rank, old.tail + letter, old.edit, letter, role)
            if state not in options or option[:3] < options[state][:3]:
                options[state] = option

        for state, old in best.items():
            offer(state, 3, "D", old, None)
            if message.fault in ("blank", "duplicate"):
                continue
            for role in FOLLOWERS[state]:
                if role == initial:
                    offer(role, cost, "K", old, message.role)
                elif role in ROLES:
                    offer(role, cost + 2, "R", old, ROLES[role])
        ranks = {key: rank for rank, key in enumerate(sorted({o[1:3] for o in options.values()}))}
        worst = min(o[0] for o in options.values()) + DETOUR  # beyond it, a survivor can't win any more
        new = _with_inserts({state: Survivor(o[0], ranks[o[1:3]], "", Edit(o[4], message, o[5], o[3]))
                             for state, o in options.items() if o[0] <= worst})
        for old in best.values():
            old.edit.release()
        best = new
        while not root.held and len(root.after) == 1:
            root = next(iter(root.after))
            root.before = None
            yield root
    last = min((best[state] for state in ENDS if state in best), key=lambda s: s[:3])
    rest, edit = [], last.edit
    while edit is not root:
        rest.append(edit)
        edit = edit.before
    yield from reversed(rest)
    yield last.cost


def _with_inserts(best: dict[str, Survivor]) -> dict[str, Survivor]:
    """Let new survivors go on by inserted messages wherever that is the best way to a role."""
    best = dict(best)
    for survivor in best.values():
        survivor.edit.held += 1
    for _ in range(2):
        for state, old in list(best.items()):
            for role in FOLLOWERS[state]:
                option = (old.cost + 2, old.rank, old.tail + "I")
                if role in ROLES and (role not in best or option < best[role][:3]):
                    beaten = best.get(role)
                    best[role] = Survivor(*option, Edit("I", None, ROLES[role], old.edit))
                    best[role].edit.held += 1
                    if beaten:
                        beaten.edit.release()
    return best


def with_faults(messages: Iterable[tuple]) -> Iterator[Message]:
    """Name the first fault of each message: blank, duplicate or truncated."""
    for turn, role, text, repeat in messages:
        end = (text or "").rstrip(BLANKS)[-1:]
        yield Message(turn, role, text, "blank" if not end else "duplicate" if repeat else "" if end in ".!?" else "truncated")


def _in_order(conversations: DataFrame) -> DataFrame:
    """Messages of each conversation side by side, by turn, with a mark on those seen before in it."""
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    return conversations.select("conv_id", "turn", "role", "text").repartition("conv_id") \
        .withColumn("repeat", seen).sortWithinPartitions("conv_id", "turn", "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[Message]]]:
    """Conversations of a sorted partition, one message at a time."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "repeat"))))
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        yield conv_id, with_faults(row[1:] for row in own)


def _batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``size`` bytes."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += 64 + sum(len(v) for v in row if isinstance(v, str))
        if total > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def repaired_messages(conversations: DataFrame) -> DataFrame:
    """The messages of every conversation after its cheapest repair.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows are taken by turn, those without one
    first, and those of one turn by role and text. Returns ``conv_id``, ``place`` (from 1), ``edit`` (K, R or I),
    ``turn`` of the message before, null for inserted ones, ``role`` and ``text``. Null texts are blank, null roles no
    role. Rows without ``conv_id`` form one conversation. Conversations of which nothing is left have no rows.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for conv_id, messages in _conversations(batches):
                place = 0
                for edit in cheapest_edits(messages):
                    if isinstance(edit, Edit) and edit.letter != "D":
                        place += 1
                        yield conv_id, place, edit.letter, edit.message and edit.message.turn, edit.role, edit.text
        return _batches(rows(), ["conv_id", "place", "edit", "turn", "role", "text"],
                        [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()])

    return _in_order(conversations).mapInArrow(repair, "conv_id bigint, place bigint, edit string, turn bigint, role string, text string")


def repair_audit(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation, its cheapest edits, and a digest of what they leave.

    Returns ``conv_id``; ``gaps``, turns missing between the first and the last; the messages whose first fault is
    ``blank``, ``duplicate`` or ``truncated``; ``illegal`` neighbours, other than system and user, user and assistant,
    or assistant and user; ``cost``; ``audit``, the letters of all edits in order (Keep, Rerole, Delete, Insert);
    and ``repaired_sha256``, of the lines ``role:text``. Rows are read as in ``repaired_messages``.
    """
    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_audited(*conversation) for conversation in _conversations(batches)), AUDIT, [
            pa.int64()] * 7 + [pa.string()] * 2)

    return _in_order(conversations).mapInArrow(
        audit, ", ".join(f"{name} {'bigint' if i < 7 else 'string'}" for i, name in enumerate(AUDIT)))


AUDIT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def _audited(conv_id: int | None, messages: Iterator[Message]) -> tuple:
    faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    first = last = before = None
    turns = illegal = 0

    def counted() -> Iterator[Message]:
        nonlocal first, last, before, turns, illegal
        for message in messages:
            faults[message.fault] += 1
            if message.turn is not None and message.turn != last:
                first, last, turns = message.turn if first is None else first, message.turn, turns + 1
            initial = (message.role or " ")[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            yield message

    letters, digest, cost = [], hashlib.sha256(), 0
    begun = False
    for edit in cheapest_edits(counted()):
        if isinstance(edit, int):
            cost = edit
            break
        letters.append(edit.letter)
        if edit.letter != "D":
            digest.update(("\n" * begun + f"{edit.role}:{edit.text}").encode())
            begun = True
    gaps = last - first + 1 - turns if turns else 0
    return conv_id, gaps, *list(faults.values())[:3], illegal, cost, "".join(letters), digest.hexdigest()
