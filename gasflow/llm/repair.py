"""Repair of damaged conversations: blank, repeated and cut-off turns are found
and the cheapest edits chosen that give a well-formed exchange.

A conversation's turns are summed up in one letter each, for role and fault.
What the rest of a conversation costs depends only on few kinds of endings, so
all endings of all conversations share one small automaton: each of its nodes
knows, for every state of the exchange, the cost to go and the best next edit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")

# A turn's letter is "A" plus four times its role plus its fault.
ROLES = ("system", "user", "assistant", "other")
FAULTS = ("sound", "truncated", "duplicate", "blank")
LEGAL = {(0, 1), (1, 2), (2, 1)}  # roles that may follow each other

# Edits as their initials, which also rank equally cheap ones.
DELETE, INSERT, KEEP, REROLE = "DIKR"
END = "."  # nothing left to edit
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

# States of an exchange: nothing said, then by who spoke last. It may open with
# a system turn, goes on in pairs of user and assistant, and ends after a pair.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_SPEAKER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NEVER = 10**9

Choice = tuple[int, str]  # cost to go and next edit
Node = tuple[int, tuple[int, ...], str]  # cost taken off all states, what each costs beyond it, its next edit


def with_inserts(choices: list[Choice]) -> Node:
    """A node of the best choice in each state, which may be an added turn."""
    user, assistant = choices[USER], choices[ASSISTANT]
    choices[USER] = min(user, (assistant[0] + INSERT_COST, INSERT))
    choices[ASSISTANT] = min(assistant, (user[0] + INSERT_COST, INSERT))
    for state in (START, SYSTEM):
        choices[state] = min(choices[state], (choices[USER][0] + INSERT_COST, INSERT))
    least = min(cost for cost, _ in choices)
    return least, tuple(cost - least for cost, _ in choices), "".join(edit for _, edit in choices)


class Endings:
    """The shared automaton of conversation endings, grown as they occur. Two
    endings are one node if they differ by the same cost in every state."""

    def __init__(self) -> None:
        self.end = with_inserts([(0, END), (NEVER, END), (NEVER, END), (0, END)])
        self.nodes: dict[tuple[str, tuple[int, ...]], Node] = {}

    def before(self, letter: str, costs: tuple[int, ...]) -> Node:
        """The node of an ending that starts with ``letter``."""
        node = self.nodes.get((letter, costs))
        if node is None:
            node = self.nodes[letter, costs] = self.grow(letter, costs)
        return node

    def grow(self, letter: str, costs: tuple[int, ...]) -> Node:
        role, fault = divmod(ord(letter) - 65, 4)
        extra = TRUNCATED_COST if FAULTS[fault] == "truncated" else 0
        choices = []
        for state in range(4):
            options = [(costs[state] + DELETE_COST, DELETE)]
            if FAULTS[fault] in ("sound", "truncated"):
                speaker = NEXT_SPEAKER[state]
                options.append((costs[speaker] + REROLE_COST + extra, REROLE))
                if role + 1 == speaker or (state, ROLES[role]) == (START, "system"):
                    options.append((costs[role + 1] + extra, KEEP))
            choices.append(min(options))
        return with_inserts(choices)

    def cheapest(self, letters: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair, the first in order of its
        letters among equally cheap ones."""
        total, costs, edits = self.end
        path = [edits]
        for letter in reversed(letters):
            less, costs, edits = self.before(letter, costs)
            total += less
            path.append(edits)
        state, audit = START, []
        for letter in [*letters, ""]:
            edits = path.pop()
            while edits[state] == INSERT:
                audit.append(INSERT)
                state = NEXT_SPEAKER[state]
            if letter:
                audit.append(edits[state])
                state = after(edits[state], state, letter)
        return total + costs[START], "".join(audit)


def after(edit: str, state: int, letter: str) -> int:
    """The state that an edit of a turn leads to."""
    if edit == DELETE:
        return state
    return (ord(letter) - 65) // 4 + 1 if edit == KEEP else NEXT_SPEAKER[state]


AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
DIGESTS = "conv_id long, repaired_sha256 string"
TURNS = "conv_id long, place long, role string, text string"
ORDER = ("turn", "role", "start", "digest")


def _turns(conversations: DataFrame) -> DataFrame:
    """The columns used, with what orders turns of equal number: role, then text."""
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), filled("role"), filled("text")
    )
    return turns.withColumns({"start": F.substring("text", 1, 32), "digest": F.unhex(F.sha2("text", 256))})


def _letter(again: Column) -> Column:
    role = F.coalesce(*[F.when(F.substring("role", 1, 1) == name[0], k) for k, name in enumerate(ROLES[:3])], F.lit(3))
    fault = F.when(F.col("last") == "", 3).when(again, 2).when(~F.col("last").isin(*SENTENCE_ENDS), 1).otherwise(0)
    return F.char(65 + 4 * role + fault)


def find_repairs(conversations: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation (columns conv_id,
    turn, role, text), its rows taken by turn, nulls first, then role and text.

    A row's first fault counts: ``blank`` (nothing but white space),
    ``duplicate`` (its role and text were there before), ``truncated`` (no
    sentence end). ``gaps`` are turn numbers missing between the least and the
    greatest, ``illegal`` are neighbours whose roles may not follow each other.
    ``audit`` has an initial for each edit: keep; rerole to user or assistant
    (cost 3); delete (4), a must for blank and duplicate turns; insert an empty
    turn of either (3). A truncated turn that stays costs 3 more. Afterwards an
    optional system turn is followed by pairs of user and assistant, or nothing
    is left. Of equally cheap repairs, the first by its initials is taken.

    Null roles and texts count as one space, other roles by their first letter.
    Other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings, conversation = Endings(), None
        for batch in batches:
            done = []
            for conv_id, turn, letters in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if conversation is None or conversation.conv_id != conv_id:
                    done += [conversation.row(endings)] if conversation else []
                    conversation = Conversation(conv_id)
                conversation.add(turn, letters)
            if done:
                yield _table(done, AUDIT)
        if conversation:
            yield _table([conversation.row(endings)], AUDIT)

    turns = _turns(conversations).withColumn("last", F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1))
    # Copies of a row become one row with their number, before they meet in a task.
    copies = turns.groupBy("conv_id", *ORDER, "last").agg(F.count("*").alias("copies"))
    before = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    again = copies.withColumn("again", F.row_number().over(before) > 1)
    letters = F.concat(_letter(F.col("again")), F.repeat(_letter(F.lit(True)), (F.col("copies") - 1).cast("int")))
    ordered = again.withColumn("letters", letters).repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    return ordered.select("conv_id", "turn", "letters").mapInArrow(rows, AUDIT)


class Conversation:
    """The letters of one conversation, gathered turn by turn."""

    def __init__(self, conv_id: int):
        self.conv_id, self.letters = conv_id, []
        self.first = self.last = None
        self.numbers = 0

    def add(self, turn: int | None, letters: str) -> None:
        self.letters.append(letters)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1

    def row(self, endings: Endings) -> tuple:
        letters = "".join(self.letters)
        roles = [(ord(letter) - 65) // 4 for letter in letters]
        faults = [sum(letters.count(chr(65 + 4 * role + fault)) for role in range(4)) for fault in (3, 2, 1)]
        illegal = sum(pair not in LEGAL for pair in zip(roles, roles[1:], strict=False))
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return self.conv_id, gaps, *faults, illegal, *endings.cheapest(letters)


def apply_repairs(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, place from 0, role, text) of conversations,
    by the ``audit`` that ``find_repairs`` gave each. A conversation's turns
    follow each other in order within one partition."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation = None
        for batch in batches:
            done = []
            for conv_id, audit, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if audit is not None:
                    done += conversation.rest() if conversation else []
                    conversation = Editor(conv_id, audit)
                else:
                    done += conversation.turn(role, text)
            if done:
                yield _table(done, TURNS)
        if conversation and (done := conversation.rest()):
            yield _table(done, TURNS)

    turns = _turns(conversations).unionByName(repairs.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(rows, TURNS)


class Editor:
    """Carries out the edits of one conversation while its turns come in."""

    def __init__(self, conv_id: int, audit: str):
        self.conv_id, self.audit = conv_id, audit
        self.at = self.place = 0
        self.speaker = "user"

    def said(self, role: str, text: str) -> tuple:
        self.speaker = "assistant" if role[:1] == "u" else "user"
        self.place += 1
        return self.conv_id, self.place - 1, role, text

    def rest(self) -> list[tuple]:
        """Turns added before the next one, or at the end."""
        added = []
        while self.audit[self.at : self.at + 1] == INSERT:
            self.at += 1
            added.append(self.said(self.speaker, ""))
        return added

    def turn(self, role: str, text: str) -> list[tuple]:
        out = self.rest()
        edit = self.audit[self.at]
        self.at += 1
        if edit != DELETE:
            out.append(self.said(role if edit == KEEP else self.speaker, text))
        return out


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 (``repaired_sha256``, lowercase hex) of each conversation's turns
    as lines ``role:text``, from the turns that ``apply_repairs`` returns."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if conv_id != last:
                    done += [(last, digest.hexdigest())] if digest else []
                    last, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield _table(done, DIGESTS)
        if digest:
            yield _table([(last, digest.hexdigest())], DIGESTS)

    return turns.mapInArrow(rows, DIGESTS)


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string()}
    names, kinds = zip(*map(str.split, schema.split(", ")), strict=True)
    columns = [pa.array(column, types[kind]) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names)
