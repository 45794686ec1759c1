"""Repairs the structure of conversations with the cheapest edits.

A conversation should read ``(s?(ua)+)?`` by the first letters of its roles: perhaps a
system turn, then user and assistant in turn. Turns may be kept (0), given the role user
or assistant (3) or deleted (4), and empty ones of these roles inserted (3). Turns that
are blank or repeat an earlier one must go; one that ends without ``.``, ``!`` or ``?``
costs 3 more if it stays.

What is cheapest depends only on each turn's role and fault: the conversation's
signature. Signatures are sorted by their ends, so that those with a common ending are
neighbours and share the nodes of one automaton, built from the end. Each node holds, for
every state of the grammar, the cost to go and the first edit of the best way on. So the
work for an ending is done once, however many conversations have it.

Turns are always read as a sorted stream. A task holds one character for each turn of the
conversation at hand, and never its texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT, RELABEL, DELETE, TRUNCATED = 3, 3, 4, 3
BLANKS = " \t\n\v\f\r"

# States of the grammar: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The state after a new or relabelled turn, which has the only role of the two that fits.
FOLLOWING = (USER, USER, ASSISTANT, USER)
KEPT = {(START, "s"): SYSTEM, **{(x, "u"): USER for x in (START, SYSTEM, ASSISTANT)}, (USER, "a"): ASSISTANT}
LEGAL_PAIRS = {"su", "ua", "au"}
NEVER = 1 << 60

# A turn in a signature: its role's first letter, or - if it has another. Capitals and +
# stand for truncated turns, x for those that must go.
MUST_GO = "x"
ROWS_AT_ONCE = 4096

_TURNS = ["conv_id", "turn", "role", "text", "fault"]
SIGNED = "conv_id long, ending string, gaps long, blank long, duplicate long, truncated long, illegal long"
JUDGED = SIGNED.replace("ending string, ", "") + ", cost long, audit string"


class Node(NamedTuple):
    """The best way on from a turn, for each state of the grammar.

    Costs are given beyond the least of them, so that only few different nodes exist.
    """

    costs: tuple[int, ...]
    edits: str


END = Node((0, NEVER, NEVER, 0), "    ")


@lru_cache(1 << 16)
def before(turn: str | None, following: Node) -> tuple[int, Node]:
    """The node of a turn (None: the end) in front of ``following``, and its least cost."""
    choices = []
    for state in range(4):
        if turn is None:
            ways = [(following.costs[state], " ")]
        else:
            ways = [(DELETE + following.costs[state], "D")]
            if turn != MUST_GO:
                extra = 0 if turn in "sua-" else TRUNCATED
                kept = KEPT.get((state, turn.lower()))
                if kept is not None:
                    ways.append((extra + following.costs[kept], "K"))
                ways.append((extra + RELABEL + following.costs[FOLLOWING[state]], "R"))
        choices.append(min(ways))
    # One or two turns can be inserted first; more would only repeat a state.
    for _ in range(2):
        inserted = [(INSERT + choices[FOLLOWING[x]][0], "I") for x in range(4)]
        choices = [min(x) for x in zip(choices, inserted, strict=True)]
    least = min(choices)[0]
    return least, Node(tuple(x[0] - least for x in choices), "".join(x[1] for x in choices))


class Automaton:
    """The nodes along one signature, from its end; the next one reuses what it shares."""

    def __init__(self) -> None:
        self.ending = ""
        least, node = before(None, END)
        self.nodes, self.least = [node], [least]

    def solve(self, ending: str) -> tuple[int, str]:
        """Cost and edits for a signature, given from its end to its start."""
        shared = 0
        for a, b in zip(self.ending, ending, strict=False):
            if a != b:
                break
            shared += 1
        del self.nodes[shared + 1 :], self.least[shared + 1 :]
        for turn in ending[shared:]:
            least, node = before(turn, self.nodes[-1])
            self.nodes.append(node)
            self.least.append(self.least[-1] + least)
        self.ending = ending
        state, edits = START, []
        cost = self.least[-1] + self.nodes[-1].costs[START]
        for place in range(len(ending), -1, -1):
            while (edit := self.nodes[place].edits[state]) == "I":
                edits.append(edit)
                state = FOLLOWING[state]
            if place:
                edits.append(edit)
                state = _next_state(state, edit, ending[place - 1].lower())
        return cost, "".join(edits)


def _next_state(state: int, edit: str, turn: str) -> int:
    if edit == "K":
        return KEPT[state, turn]
    return state if edit == "D" else FOLLOWING[state]


def _fault(text: Column, nth: Column) -> Column:
    """The first fault of a turn that is the ``nth`` with its role and text."""
    shown = F.rtrim(text, F.lit(BLANKS))
    return (
        F.when(shown == "", "blank")
        .when(nth > 1, "duplicate")
        .when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated")
    )


def find_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text of each turn, and its first ``fault`` or null.

    A turn is ``blank``, a ``duplicate`` of an earlier one of the same role and text, or
    ``truncated``. A null role or text counts as a space.
    """
    plain = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(x, F.lit(" ")).alias(x) for x in ("role", "text")],
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return plain.withColumn("fault", _fault(F.col("text"), F.row_number().over(same)))


def _symbol(role: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return MUST_GO
    letter = role[:1] if role[:1] in ("s", "u", "a") else "-"
    return letter if fault is None else letter.upper().replace("-", "+")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(x.to_pylist() for x in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches that hold neither many of them nor many characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if len(held) >= ROWS_AT_ONCE or size >= 1 << 24:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(x, field.type) for x, field in zip(columns, schema, strict=True)], schema=schema
    )


def _map_rows(df: DataFrame, run: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Pass each partition's rows, in order, through a function of them."""
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = pa.schema([(n, kinds[t]) for n, t in (x.split() for x in schema.split(", "))])
    return df.mapInArrow(lambda batches: _batches(run(_rows(batches)), fields), schema)


def _sign(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, turns in groupby(rows, key=lambda x: x[0]):
        signature, faults = [], Counter()
        lowest = highest = last = None
        distinct = illegal = 0
        for _, turn, role, _, fault in turns:
            if turn is not None and turn != highest:
                lowest, highest, distinct = turn if lowest is None else lowest, turn, distinct + 1
            illegal += last is not None and last + role[:1] not in LEGAL_PAIRS
            last = role[:1]
            faults[fault] += 1
            signature.append(_symbol(role, fault))
        gaps = 0 if lowest is None else highest - lowest + 1 - distinct
        counts = [faults[x] for x in ("blank", "duplicate", "truncated")]
        yield conv_id, "".join(reversed(signature)), gaps, *counts, illegal


def _solve(rows: Iterator[tuple]) -> Iterator[tuple]:
    automaton = Automaton()
    for conv_id, ending, *counts in rows:
        yield conv_id, *counts, *automaton.solve(ending)


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """All turns of a conversation in one partition, by number, role and text.

    Of equal turns those not marked as duplicates come first.
    """
    repeated = F.coalesce(F.col("fault") == "duplicate", F.lit(False))
    return turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", *map(F.expr, first), "turn", "role", "text", repeated
    )


def judge_conversations(faults: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost and initials of the best edits.

    ``faults`` comes from ``find_faults``. ``gaps`` counts numbers missing between turns,
    ``illegal`` neighbouring turns whose roles can't follow each other. Among equally
    cheap edits those count whose initials come first. Turns go by number (null first),
    then role and text.
    """
    # The order needs the texts, the signatures don't.
    ordered = _in_order(faults.select(*_TURNS)).withColumn("text", F.lit(None).cast("string"))
    signed = _map_rows(ordered, _sign, SIGNED)
    # A signature that many conversations share is spread over tasks by their ids.
    by_ending = signed.repartitionByRange("ending", "conv_id").sortWithinPartitions("ending")
    return _map_rows(by_ending, _solve, JUDGED)


def _with_edits(faults: DataFrame, judged: DataFrame) -> DataFrame:
    """Turns in order, and before those of each conversation a row with its judgement."""
    judgement = F.struct(*[x for x in judged.columns if x != "conv_id"])
    heads = judged.select("conv_id", judgement.alias("judgement"))
    return _in_order(
        heads.unionByName(faults, allowMissingColumns=True).select(*_TURNS, "judgement"),
        "judgement is null",
    )


def _repairs(rows: Iterator[tuple]) -> Iterator[tuple[int, dict, Iterator[tuple]]]:
    """Each conversation's id, judgement and repaired turns: role, text, edit, old turn."""
    for conv_id, found in groupby(rows, key=lambda x: x[0]):
        judgement = next(found)[-1]
        yield conv_id, judgement, _edited(judgement["audit"], found)


def _edited(audit: str, turns: Iterator[tuple]) -> Iterator[tuple]:
    state = START
    for edit in audit:
        if edit == "I":
            state = FOLLOWING[state]
            yield ROLES[state], "", "insert", None
            continue
        _, turn, role, text, fault, _ = next(turns)
        state = _next_state(state, edit, role[:1])
        if edit == "K":
            yield role, text, "keep", turn
        elif edit == "R":
            yield ROLES[state], text, "relabel", turn


def _repaired_turns(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, _, turns in _repairs(rows):
        for place, (role, text, edit, turn) in enumerate(turns):
            yield conv_id, place, role, text, edit, turn


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, judgement, turns in _repairs(rows):
        digest = hashlib.sha256()
        for place, (role, text, _, _) in enumerate(turns):
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield conv_id, *judgement.values(), digest.hexdigest()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after repair.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Returns conv_id,
    ``turn`` (from 0), role, text, ``edit`` (keep, relabel or insert) and ``old_turn``.
    Null ids count as one conversation. A conversation whose turns must all go has no rows.
    """
    faults = find_faults(turns)
    return _map_rows(
        _with_edits(faults, judge_conversations(faults)),
        _repaired_turns,
        "conv_id long, turn long, role string, text string, edit string, old_turn long",
    )


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each id in ``conversations``: faults, cost, edits, and a hash of the result.

    ``repaired_sha256`` is taken over the repaired turns, each as ``role:text``, with line
    breaks between them. Conversations without turns have no faults and cost nothing.
    """
    faults = find_faults(turns)
    report = _map_rows(
        _with_edits(faults, judge_conversations(faults)), _digests, JUDGED + ", repaired_sha256 string"
    )
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    defaults = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return every.alias("every").join(
        report.alias("report"), F.col("every.conv_id").eqNullSafe(F.col("report.conv_id")), "left"
    ).select(
        "every.conv_id",
        *[F.coalesce(x, defaults.get(x, F.lit(0).cast("long"))).alias(x) for x in report.columns[1:]],
    )
