"""Repair of conversations whose turns are damaged or out of turn.

A sound conversation has at most one system turn, then user and assistant in
alternation, each as often as the other.  ``find_repairs`` finds the cheapest
edits that make a conversation sound, ``apply_repairs`` carries them out.

The edits of a conversation are a path through a lattice: a node is a turn and
whose turn it is, an arc keeps, re-roles or deletes the turn or inserts one.
The shortest path is found by an auction: every node has a price, at first 0; a
path grows from the first node along arcs that are worth the node's price, and
where none is, the node's price rises to the best offer and the path draws back
by one node.  When it gets to the end, the prices along it are exact distances.

Both steps read a conversation as a stream, in order.  Its texts are never held
together; what is kept is one letter for each turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftframe.llm.text import WORD

#: Costs of the edits.  A turn that is cut short and stays costs CUT_SHORT more.
REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
#: Who spoke last: nobody yet, the system, the user or the assistant.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
#: Who speaks next when the turn is given to a user or assistant, and which turns may stay as they are.
ANSWER = (USER, USER, ASSISTANT, USER)
STAYS = {("s", NOBODY): SYSTEM, ("u", NOBODY): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
#: Turns whose lattice is searched at once; longer conversations are searched from their end, part by part.
TURNS_AT_ONCE = 32
END = (-1, -1)


def _digest(rows: DataFrame) -> Column:
    return F.md5(F.coalesce(rows["text"], F.lit("")).cast("binary"))


def _in_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("digest")]


def with_faults(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``initial`` of the role, and the first ``fault`` of each turn, if any.

    ``blank``: no characters but white space; ``duplicate``: role and text came up
    earlier in the conversation; ``truncated``: doesn't end in ``.``, ``!`` or ``?``.
    """
    text = F.coalesce("text", F.lit(""))
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    marked = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), _digest(rows).alias("digest"),
                         (~text.rlike(WORD)).alias("blank"), (~last.isin(".", "!", "?")).alias("truncated"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("blank"), "blank").when(F.col("seen"), "duplicate").when(F.col("truncated"), "truncated")
    return marked.withColumn("seen", seen).select("conv_id", "turn", "role", "digest", F.left("role", F.lit(1)).alias("initial"),
                                                  fault.alias("fault"))


def find_repairs(rows: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``rows`` (conv_id, turn, role, text).

    Turns are taken by number, those without one first, at equal numbers by role
    and text.  Returns ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated`` (turns by fault), ``illegal`` (neighbours that don't follow each
    other), ``cost`` and ``audit``: the edits in order, D for delete, I for insert,
    K for keep and R for re-role; of equally cheap ones the first in the alphabet.

    Blank turns and duplicates are always deleted.  A null role counts as an empty
    one, which can't be kept, and a null text as empty.  Rows with a null conv_id
    are one conversation.  Repeated rows are duplicates.  No rows give no rows;
    columns of other names are ignored.
    """
    schema = T.StructType([rows.schema["conv_id"]] + [T.StructField(c, T.LongType()) for c in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [T.StructField("audit", T.StringType())])
    turns = (with_faults(rows).repartition("conv_id").sortWithinPartitions("conv_id", *_in_order())
             .select("conv_id", "turn", "initial", "fault"))
    return turns.mapInArrow(_plan, schema)


class _Conversation:
    """What is kept of a conversation while its turns pass by."""

    def __init__(self):
        self.marks, self.faults, self.illegal, self.numbers = bytearray(), {}, 0, 0
        self.first = self.last = self.before = None

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = initial
        if fault:
            self.faults[fault] = self.faults.get(fault, 0) + 1
        mark = "x" if fault in ("blank", "duplicate") else initial if initial and initial in "sua" else "o"
        self.marks += (mark.upper() if fault == "truncated" else mark).encode()

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return gaps, *(self.faults.get(f, 0) for f in ("blank", "duplicate", "truncated")), self.illegal, *cheapest_edits(self.marks.decode())


def _plan(batches) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    types, current, key, done = None, None, None, []

    def finished():
        keys, rows = [k for k, _ in done], list(zip(*(r for _, r in done)))
        return pa.record_batch([pa.array(keys, types), *(pa.array(c, pa.int64()) for c in rows[:-1]), pa.array(rows[-1], pa.string())], names)

    for batch in batches:
        types = batch.column(0).type
        for conv_id, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or conv_id != key:
                if current:
                    done.append((key, current.row()))
                current, key = _Conversation(), conv_id
            current.add(turn, initial, fault)
        if done:
            yield finished()
            done = []
    if current:
        done.append((key, current.row()))
        yield finished()


# --- the auction ----------------------------------------------------------------------

def _arcs(marks: str, ends: tuple, node: tuple[int, int]) -> list[tuple[str, int, tuple[int, int]]]:
    """Letter, cost and target of each edit possible at a node, by letter.

    ``ends`` has the cost still to come after these turns, by who spoke last, or
    None where more turns have to be inserted first.
    """
    at, spoke = node
    last_part = None in ends
    if at == len(marks):
        more = [("I", INSERT, (at, ANSWER[spoke]))] if last_part else []
        return more if ends[spoke] is None else [("", ends[spoke], END), *more]
    mark, found = marks[at], [("D", DELETE, (at + 1, spoke)), ("I", INSERT, (at, ANSWER[spoke]))]
    if mark != "x":
        extra = CUT_SHORT if mark.isupper() else 0
        if (mark.lower(), spoke) in STAYS:
            found.append(("K", extra, (at + 1, STAYS[mark.lower(), spoke])))
        found.append(("R", REROLE + extra, (at + 1, ANSWER[spoke])))
    return found


class _Auction:
    """Prices of a lattice's nodes; they only rise, and never beyond the distance to the end."""

    def __init__(self, marks: str, ends: tuple):
        self.marks, self.ends, self.prices, self.exact, self.known = marks, ends, {END: 0}, {END}, {}

    def arcs(self, node):
        if node not in self.known:
            self.known[node] = _arcs(self.marks, self.ends, node)
        return self.known[node]

    def distance(self, start: tuple[int, int]) -> int:
        """Grow a path from ``start`` until it meets a node whose price is exact."""
        path, price = [start], self.prices
        while path[-1] not in self.exact:
            node = path[-1]
            offer, target = min((cost + price.get(to, 0), to) for _, cost, to in self.arcs(node))
            if price.get(node, 0) < offer:
                price[node] = offer
                if len(path) > 1:
                    path.pop()
            else:
                path.append(target)
        self.exact.update(path)
        return price[start] if start in price else 0

    def first_path(self, node: tuple[int, int]) -> tuple[str, int]:
        """Letters of the first shortest path in the alphabet, and who spoke last on it.

        It follows arcs whose cost is the difference of the prices at their ends.  An
        arc can only seem so while its target's price is too low: that one is found first.
        """
        letters = []
        while True:
            left = self.distance(node)
            for letter, cost, to in self.arcs(node):
                if cost + self.prices.get(to, 0) == left and cost + self.distance(to) == left:
                    break
            if to == END:
                return "".join(letters), node[1]
            letters.append(letter)
            node = to


@lru_cache(maxsize=50_000)
def _first_path(marks: str, ends: tuple, spoke: int) -> tuple[int, str, int]:
    auction = _Auction(marks, ends)
    return auction.distance((0, spoke)), *auction.first_path((0, spoke))


@lru_cache(maxsize=50_000)
def _distances(marks: str, ends: tuple) -> tuple[int, ...]:
    auction = _Auction(marks, ends)
    return tuple(auction.distance((0, spoke)) for spoke in range(4))


def cheapest_edits(marks: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for turns given as one letter each.

    ``s``, ``u``, ``a`` and ``o`` (any other role), in upper case if cut short; ``x`` must go.
    """
    parts = [marks[i:i + TURNS_AT_ONCE] for i in range(0, len(marks), TURNS_AT_ONCE)] or [""]
    ends = [(0, None, None, 0)]
    total = 0
    for part in reversed(parts[1:]):
        costs = _distances(part, ends[-1])
        # Only differences matter to the parts before; small numbers keep the auctions short.
        total += min(costs)
        ends.append(tuple(c - min(costs) for c in costs))
    letters, spoke = [], NOBODY
    for i, part in enumerate(parts):
        cost, found, spoke = _first_path(part, ends[-1 - i], spoke)
        total += cost if i == 0 else 0
        letters.append(found)
    return total, "".join(letters)


# --- carrying the edits out -----------------------------------------------------------

def apply_repairs(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits in ``repairs`` (conv_id, audit).

    Returns ``conv_id``, ``position`` (from 0), ``role`` and ``text``; inserted turns
    have an empty text.  A conversation's turns lie one after the other in one
    partition, in order.  A conversation of which nothing is left has no rows.
    """
    turns = rows.select("conv_id", F.lit(1).alias("kind"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        _digest(rows).alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
    plans = repairs.select("conv_id", F.lit(0).alias("kind"), F.col("audit").alias("text"))
    ordered = (turns.unionByName(plans, allowMissingColumns=True).repartition("conv_id")
               .sortWithinPartitions("conv_id", "kind", *_in_order()).select("conv_id", "kind", "role", "text"))
    schema = T.StructType([rows.schema["conv_id"], T.StructField("position", T.LongType()),
                           T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    return ordered.mapInArrow(_edit, schema)


class _Editor:
    """Writes the turns of one conversation after another."""

    def __init__(self):
        self.rows, self.key, self.letters, self.at, self.position, self.before = [], None, "", 0, 0, ""

    def start(self, key, letters: str) -> None:
        self.insert()
        self.key, self.letters, self.at, self.position, self.before = key, letters, 0, 0, ""

    def say(self, role: str | None, text: str) -> None:
        role = role or ("assistant" if self.before == "u" else "user")
        self.rows.append((self.key, self.position, role, text))
        self.position, self.before = self.position + 1, role[:1]

    def insert(self) -> None:
        """Carry out the insertions that come next."""
        while self.letters[self.at:self.at + 1] == "I":
            self.say(None, "")
            self.at += 1

    def take(self, role: str, text: str) -> None:
        self.insert()
        letter, self.at = self.letters[self.at], self.at + 1
        if letter != "D":
            self.say(role if letter == "K" else None, text)

    def written(self, key_type: pa.DataType) -> pa.RecordBatch:
        keys, positions, roles, texts = zip(*self.rows)
        self.rows = []
        return pa.record_batch([pa.array(keys, key_type), pa.array(positions, pa.int64()), pa.array(roles, pa.string()),
                                pa.array(texts, pa.string())], ["conv_id", "position", "role", "text"])


def _edit(batches) -> Iterator[pa.RecordBatch]:
    editor, key_type = _Editor(), None
    for batch in batches:
        key_type = batch.column(0).type
        for conv_id, kind, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if kind == 0:
                editor.start(conv_id, text)
            else:
                editor.take(role, text)
        if editor.rows:
            yield editor.written(key_type)
    editor.insert()
    if editor.rows:
        yield editor.written(key_type)


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns as lines ``role:text``, for the rows of ``apply_repairs``."""
    return turns.mapInArrow(_hash, T.StructType([turns.schema["conv_id"], T.StructField("sha256", T.StringType())]))


def _hash(batches) -> Iterator[pa.RecordBatch]:
    key, running, kind = None, None, None
    done = []
    for batch in batches:
        kind = batch.column(0).type
        for conv_id, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if position == 0:
                if running:
                    done.append((key, running.hexdigest()))
                key, running = conv_id, sha256()
            else:
                running.update(b"\n")
            running.update(f"{role}:{text}".encode())
        if done:
            yield pa.record_batch([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done])], ["conv_id", "sha256"])
            done = []
    if running:
        yield pa.record_batch([pa.array([key], kind), pa.array([running.hexdigest()])], ["conv_id", "sha256"])
