"""Conversation structure repair by a generalised LR parser that may edit.

A conversation is well formed if its roles follow a grammar: an optional system turn, then
pairs of user and assistant turns. The parser reads the turns one by one. On each it may keep
the turn, give it another role, delete it, or insert turns before it, each at a price. All
choices are followed at once on a graph of stacks; where two of them reach the same stack, the
cheaper one stays, and of equally cheap ones the one whose list of edits sorts first. What the
last turn leaves is the cheapest repair.

Turns stream through the parser, sorted by conversation. Stacks that can no longer win are
dropped, and as soon as those left agree on the edits of the first turns, these leave the task.
So a conversation of any length takes little memory, and texts may be of any length.

A turn has one fault at most: ``blank`` (no word), ``duplicate`` (role and text came before in
the conversation) or ``truncated`` (the last sign is no full stop, exclamation or question
mark). Blank and repeated turns must go; a truncated one that stays has a price.

Rules for odd input: null roles and texts count as one space, null turn numbers come first;
turns with equal numbers follow role, then text; a role counts by its first letter; an empty
table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.storage import WHITE_SPACE

#: Productions of a chat, a row of pairs and a pair. Small letters are first letters of roles.
GRAMMAR = {"C": ("", "P", "sP"), "P": ("T", "PT"), "T": ("ua",)}
#: Roles that turns can be given, by first letter.
GIVEN = {"u": "user", "a": "assistant"}

TURNS = "conv_id long, place long, edit string, role string, text string, cost long, fault string, gap long, illegal boolean"
#: Rows handed on at a time, and the characters of text at which fewer are.
ROWS, CHARS = 10_000, 4 << 20


@dataclass(frozen=True)
class Prices:
    """What edits cost, and what a truncated turn costs that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


@dataclass(frozen=True)
class Move:
    """From one stack to another over a turn, or over the end: ``edits`` as letters, the roles
    they give (None: its own) and their price."""

    to: int
    cost: int
    edits: str
    roles: tuple[str | None, ...]


class RoleParser:
    """The LR automaton of ``GRAMMAR``. A state is a set of productions with a place in each; a
    stack is a row of states. The few stacks that occur are numbered."""

    def __init__(self, prices: Prices = Prices()):
        self.prices = prices
        self.stacks: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.moves: dict[tuple[int, str, str | None], list[Move]] = {}
        self.start = self._number((self._state({("C", right, 0) for right in GRAMMAR["C"]}),))

    def _number(self, stack: tuple) -> int:
        if stack not in self.numbers:
            self.numbers[stack] = len(self.stacks)
            self.stacks.append(stack)
        return self.numbers[stack]

    def _state(self, items: set[tuple[str, str, int]]) -> frozenset:
        """All productions that can be under way where ``items`` are."""
        while True:
            opened = {right[at] for _, right, at in items if at < len(right)} & set(GRAMMAR)
            more = items | {(left, right, 0) for left in opened for right in GRAMMAR[left]}
            if more == items:
                return frozenset(items)
            items = more

    def _push(self, stack: tuple, symbol: str) -> tuple | None:
        """The stack after a symbol and all reductions it completes."""
        state = self._state({(left, right, at + 1) for left, right, at in stack[-1] if right[at : at + 1] == symbol})
        if not state:
            return None
        for left, right, at in state:
            if at == len(right) and left != "C":
                return self._push((*stack, state)[: -len(right)], left)
        return (*stack, state)

    def shift(self, stack: int, letter: str) -> int | None:
        pushed = self._push(self.stacks[stack], letter)
        return None if pushed is None else self._number(pushed)

    def accepts(self, stack: int) -> bool:
        """Whether a conversation may end here."""
        depth = len(self.stacks[stack]) - 1
        return any(left == "C" and at == len(right) == depth for left, right, at in self.stacks[stack][-1])

    def _inserted(self, stack: int) -> list[Move]:
        """The stack itself and those that inserted turns lead to."""
        found = {stack: Move(stack, 0, "", ())}
        waiting = [stack]
        for known in waiting:
            before = found[known]
            for letter, role in GIVEN.items():
                to = self.shift(known, letter)
                if to is not None and to not in found:
                    found[to] = Move(to, before.cost + self.prices.insert, before.edits + "I", (*before.roles, role))
                    waiting.append(to)
        return list(found.values())

    def over(self, stack: int, letter: str, fault: str | None) -> list[Move]:
        """The moves over a turn whose role has this first letter; with ``letter`` empty, over
        the end of the conversation."""
        key = stack, letter, fault
        if key not in self.moves:
            found = []
            for first in self._inserted(stack):
                if not letter:
                    found += [first] if self.accepts(first.to) else []
                    continue
                choices = [(first.to, self.prices.delete, "D", None)]
                if fault in (None, "truncated"):
                    extra = self.prices.truncated if fault else 0
                    choices.append((self.shift(first.to, letter), extra, "K", None))
                    choices += [(self.shift(first.to, g), extra + self.prices.rerole, "R", role) for g, role in GIVEN.items() if g != letter]
                found += [
                    Move(to, first.cost + cost, first.edits + edit, (*first.roles, role))
                    for to, cost, edit, role in choices if to is not None
                ]
            self.moves[key] = found
        return self.moves[key]

    @cached_property
    def behind(self) -> list[list[int]]:
        """``behind[a][b]``: the most by which the rest of a conversation costs more from stack
        ``a`` than from ``b``. At the end of a conversation that is the difference of two
        prices. Before one more turn, ``a`` has an answer to whatever ``b`` does; the worst
        turn counts, until longer conversations change nothing."""
        turns = [(letter, fault) for letter in "sua?" for fault in (None, "blank", "truncated")]
        for known, turn in ((known, turn) for known in self.stacks for turn in turns):  # grows while it runs
            self.over(self.numbers[known], *turn)
        all_stacks = range(len(self.stacks))
        ends = [min(move.cost for move in self.over(a, "", None)) for a in all_stacks]
        bounds = [[ends[a] - ends[b] for b in all_stacks] for a in all_stacks]
        while True:
            longer = [row.copy() for row in bounds]
            for a, b in product(all_stacks, all_stacks):
                for turn in turns:
                    for his in self.over(b, *turn):
                        answer = min(mine.cost + bounds[mine.to][his.to] for mine in self.over(a, *turn)) - his.cost
                        longer[a][b] = max(longer[a][b], answer)
            if longer == bounds:
                return bounds
            bounds = longer


class Repair:
    """The parse of one conversation. ``tops`` are the live stacks in the order of their edits:
    number, cost and the last edited turn, which links to the one before."""

    def __init__(self, parser: RoleParser):
        self.parser = parser
        self.tops: list[tuple[int, int, tuple | None]] = [(parser.start, 0, None)]
        self.waiting, self.patience = 0, 32

    def read(self, letter: str, fault: str | None, turn: tuple) -> Iterator[tuple]:
        """Takes the next turn. Yields the edits that are settled by now, each as its move and
        its turn."""
        self._step(letter if letter in "sua" else "?", fault, turn)
        self.waiting += 1
        if self.waiting >= self.patience:
            yield from self._settled()
            self.patience = max(32, 2 * self.waiting)

    def end(self) -> Iterator[tuple]:
        """All edits that are left."""
        self._step("", None, ())
        _, _, last = min(self.tops, key=lambda top: top[1])  # the first of the cheapest
        yield from self._back(last)

    def _step(self, letter: str, fault: str | None, turn: tuple) -> None:
        best: dict[int, tuple] = {}
        for rank, (stack, cost, last) in enumerate(self.tops):
            for move in self.parser.over(stack, letter, fault):
                found = cost + move.cost, rank, move.edits
                if move.to not in best or found < best[move.to][0]:
                    best[move.to] = found, (last, move, turn)
        behind = self.parser.behind
        self.tops = [
            (stack, found[0], edited)
            for stack, (found, edited) in sorted(best.items(), key=lambda item: item[1][0][1:])
            if not letter or all(other[0] + behind[to][stack] >= found[0] for to, (other, _) in best.items())
        ]

    def _back(self, last: tuple | None) -> list[tuple]:
        edits = []
        while last is not None:
            edits.append(last[1:])
            last = last[0]
        return edits[::-1]

    def _settled(self) -> list[tuple]:
        """Cuts off the edits that all live stacks share."""
        chains = []
        for _, _, last in self.tops:
            chain = []
            while last is not None:
                chain.append(last)
                last = last[0]
            chains.append(chain[::-1])
        shared = 0
        while shared < len(chains[0]) and all(chain[shared] is chains[0][shared] for chain in chains):
            shared += 1
        tops = []
        known: dict[int, tuple] = {}
        for (stack, cost, _), chain in zip(self.tops, chains):
            last = None
            for old in chain[shared:]:
                last = known.setdefault(id(old), (last, *old[1:]))
            tops.append((stack, cost, last))
        self.tops, self.waiting = tops, len(chains[0]) - shared
        return [old[1:] for old in chains[0][:shared]]


def _repairs(prices: Prices):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser, rows = RoleParser(prices), []
        current, repair, place = None, None, 0
        names = [column.split()[0] for column in TURNS.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        chars = 0

        def edited(settled) -> None:
            nonlocal place, chars
            for move, turn in settled:
                for edit, role in zip(move.edits, move.roles):
                    place += 1
                    if edit == "I":
                        rows.append((current, place, edit, role, "", prices.insert, None, 0, False))
                        continue
                    own, text, fault, gap, illegal = turn
                    cost = {"K": 0, "R": prices.rerole, "D": prices.delete}[edit]
                    cost += prices.truncated if edit != "D" and fault == "truncated" else 0
                    rows.append((current, place, edit, role or own, text, cost, fault, gap, illegal))
                    chars += len(text)

        def filled() -> pa.RecordBatch:
            nonlocal chars
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows.clear()
            chars = 0
            return batch

        for batch in batches:
            for conversation, *turn in zip(*[column.to_pylist() for column in batch.columns]):
                if repair is None or conversation != current:
                    if repair is not None:
                        edited(repair.end())
                    current, repair, place = conversation, Repair(parser), 0
                edited(repair.read(turn[0][:1], turn[2], tuple(turn)))
                if len(rows) >= ROWS or chars >= CHARS:
                    yield filled()
        if repair is not None:
            edited(repair.end())
        if rows:
            yield filled()

    return run


def repaired_turns(turns: DataFrame, prices: Prices = Prices()) -> DataFrame:
    """The edits that make all conversations of ``turns(conv_id, turn, role, text)`` well
    formed: one row per turn and inserted turn, in their order by ``place``. ``edit`` is
    ``K`` (kept), ``R`` (given another role), ``D`` (deleted) or ``I`` (inserted, without text),
    and ``role`` is the one it has now. ``fault`` is the turn's fault, ``gap`` the turn numbers
    missing before it, ``illegal`` whether its role cannot follow the one before it."""
    said = turns.select(
        "conv_id", "turn", *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last == "", "blank")
        .when(F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    follows = F.concat(F.left(F.lag("role").over(order), F.lit(1)), F.left("role", F.lit(1)))
    judged = said.select(
        "conv_id", "turn", "role", "text",
        F.greatest(F.coalesce(F.col("turn") - F.lag("turn").over(order) - 1, F.lit(0)), F.lit(0)).cast("long").alias("gap"),
        F.coalesce(~follows.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
    ).withColumn("fault", fault)
    streamed = judged.sortWithinPartitions("conv_id", "turn", "role", "text").select(
        "conv_id", "role", "text", "fault", "gap", "illegal"
    )
    return streamed.mapInArrow(_repairs(prices), TURNS)
