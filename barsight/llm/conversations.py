"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty or has an optional system turn and then pairs of
a user and an assistant turn.  Blank and repeated turns must go; others may be
kept, given another role or deleted, and empty turns may be inserted.  Each
conversation's turns stream through a Viterbi search in order.  Its survivors,
the cheapest edits that end in each state, hang in one tree; once all of them
descend from one branch, that part of the edits is settled and leaves the tree.
Unsettled edits take a byte each and texts stay out of the search, so even a
conversation with a large share of all turns fits one task.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsight.llm.common import saved

WHITE = " \t\n\x0b\x0c\r"
# A state is the initial of the last role kept: system, user, assistant or none yet.
ALLOWED = {"": "su", "s": "u", "u": "a", "a": "u"}
GIVEN = {"": "u", "s": "u", "u": "a", "a": "u"}  # what an inserted or changed turn becomes
ROLES = {"u": "user", "a": "assistant"}
CHANGE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
COSTS = {"K": 0, "R": CHANGE, "D": DELETE, "I": INSERT}
ENDS = {"": "", "s": "II", "u": "I", "a": ""}
# What it costs at most to go on from the first state as if it were the second.
BRIDGES = {("", "s"): 0, ("", "a"): 0, ("", "u"): 3, ("a", "s"): 0, ("a", ""): 4, ("a", "u"): 3, ("u", "a"): 3, ("u", "s"): 3, ("u", ""): 7}
BATCH_ROWS = 10_000


class Branch:
    """Edits that some survivors share; the number of branches that grow from it counts its references."""

    __slots__ = ("branches", "edits", "parent")

    def __init__(self, parent: Branch | None, edits: str) -> None:
        self.parent, self.edits, self.branches = parent, bytearray(edits.encode()), set()

    def drop(self) -> None:
        """Forget a branch that no survivor needs, and what led only to it."""
        if self.parent:
            self.parent.branches.discard(self)
            if not self.parent.branches:
                self.parent.drop()


@cache
def _steps(initial: str, fault: str | None) -> list[tuple[str, str, int, str]]:
    """The best way over one turn between every two states, as source, target, cost and edits."""
    best: dict[tuple[str, str], tuple[int, str]] = {}
    for source in ALLOWED:
        ways = [(source, DELETE, "D")]
        if fault not in ("blank", "duplicate"):
            state, cost, edits = source, TRUNCATED if fault else 0, ""
            for _ in range(3):
                if initial and initial in ALLOWED[state]:
                    ways.append((initial, cost, edits + "K"))
                ways.append((GIVEN[state], cost + CHANGE, edits + "R"))
                state, cost, edits = GIVEN[state], cost + INSERT, edits + "I"
        for target, cost, edits in ways:
            best[source, target] = min(best.get((source, target), (cost, edits)), (cost, edits))
    return [(source, target, *way) for (source, target), way in best.items()]


def cheapest_edits(turns: Iterable[tuple[str, str | None]]) -> Iterator[str]:
    """Yield the edits of a conversation, each as soon as it is settled.

    ``turns`` are role initials with their fault.  Edits are ``K``\\ eep, ``R``\\ ole,
    ``D``\\ elete and ``I``\\ nsert; of equally cheap ones the first in the alphabet wins.
    Survivors stay sorted by all their edits so far.  None begins another, as
    each ends with an edit of the same turn, so their order decides ties exactly
    as comparing the whole unsettled edits would.
    """
    root = Branch(None, "")
    survivors = {"": (0, 0, root)}  # state: cost, place in the order of edits, branch
    for initial, fault in turns:
        best: dict[str, tuple[int, int, str, str]] = {}
        for source, target, cost, edits in _steps(initial, fault):
            if source in survivors:
                before, place, _ = survivors[source]
                way = (before + cost, place, edits, source)
                if target not in best or way < best[target]:
                    best[target] = way
        for (near, far), bridge in BRIDGES.items():
            if near in best and far in best and best[near][0] + bridge < best[far][0]:
                del best[far]
        grown = {}
        users = [way[3] for way in best.values()]
        ordered = sorted(best, key=lambda state: best[state][1:3])
        for place, state in enumerate(ordered):
            cost, _, edits, source = best[state]
            branch = survivors[source][2]
            if users.count(source) == 1:
                branch.edits += edits.encode()
            else:
                branch = Branch(branch, edits)
                branch.parent.branches.add(branch)
            grown[state] = (cost, place, branch)
        for source in survivors.keys() - set(users):
            survivors[source][2].drop()
        survivors = grown
        while len(root.branches) == 1:
            yield from root.edits.decode()
            (root,) = root.branches
            root.parent = None
        if len(survivors) == 1:
            yield from root.edits.decode()
            root.edits.clear()
    ends = [(cost + INSERT * len(ENDS[state]), place, ENDS[state], branch) for state, (cost, place, branch) in survivors.items()]
    _, _, last, branch = min(ends, key=lambda end: end[:2])
    parts = [last]
    while branch:
        parts.append(branch.edits.decode())
        branch = branch.parent
    yield from "".join(reversed(parts))


def _streamed(rows_of: Callable[[Iterator[tuple]], Iterator[tuple]], schema: pa.Schema) -> Callable:
    """A function for ``mapInArrow`` from one that turns a stream of rows into another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = rows_of(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        while held := list(islice(made, BATCH_ROWS)):
            columns = zip(zip(*held, strict=True), schema.types, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], schema=schema)

    return run


def _edits(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Edits of one conversation after the other, each with its position, its turn's row and fault, and the new role."""
    for conversation, rows in groupby(turns, key=itemgetter(0)):
        waiting: deque[tuple] = deque()

        def symbols(rows: Iterator[tuple] = rows, waiting: deque = waiting) -> Iterator[tuple[str, str | None]]:
            for _, row, role, fault in rows:
                waiting.append((row, role, fault))
                yield role[:1], fault

        state = ""
        for position, edit in enumerate(cheapest_edits(symbols())):
            row, role, fault = (None, None, None) if edit == "I" else waiting.popleft()
            if edit in "RI":
                state = GIVEN[state]
                role = ROLES[state]
            elif edit == "K":
                state = role[:1]
            yield conversation, position, edit, row, fault, None if edit == "D" else role


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per edit that repairs the conversations: every turn, and inserted ones.

    Returns the conversation's id, ``position``, ``edit`` (``K``\\ eep, ``R``\\ ole, ``D``\\ elete or
    ``I``\\ nsert), ``fault`` (``blank``, ``duplicate``, ``truncated`` or null), the turn's number,
    role and text as they were (null for inserted turns) and ``new_role``, null for
    deleted ones.  Turns go by number, null first, then by role and text.  Null
    roles and texts count as empty, null ids as one conversation.  A repeated
    turn stays once.  An empty table gives no rows; other columns are ignored.
    """
    given = turns.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    end = F.rtrim("text", F.lit(WHITE))
    whole = F.right(end, F.lit(1)).isin(".", "!", "?")
    given = given.withColumns(
        {
            "row": F.monotonically_increasing_id(),
            # Turns of one number go by the beginning of their text, then by its digest.
            "head": F.substring("text", 1, 40),
            "digest": F.sha2("text", 256),
            "fault": F.when(end == "", "blank").when(~whole, "truncated"),
        }
    )
    given = saved(given, "turns")
    repeated = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy("turn", "row")) > 1
    fault = F.when((F.col("fault") == "blank").eqNullSafe(True) | ~repeated, F.col("fault")).otherwise("duplicate")
    codes = given.drop("text").withColumn("fault", fault).repartition("id")
    in_order = codes.sortWithinPartitions("id", "turn", "role", "head", "digest", "row").select("id", "row", "role", "fault")

    schema = StructType([given.schema["id"], *StructType.fromDDL("position long, edit string, row long, fault string, new_role string")])
    edits = saved(in_order.mapInArrow(_streamed(_edits, to_arrow_schema(schema)), schema), "edits")
    texts = given.select("row", "turn", "role", "text")
    # Inserted turns have no row, so they stay out of the join.
    everything = edits.where("row is not null").join(texts, "row").unionByName(edits.where("row is null"), allowMissingColumns=True)
    return everything.select(
        F.col("id").alias(id_col),
        "position",
        "edit",
        "fault",
        F.col("turn").alias(turn_col),
        F.col("role").alias(role_col),
        F.col("text").alias(text_col),
        "new_role",
    )


def _summaries(edits: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, rows in groupby(edits, key=itemgetter(0)):
        faults, audit, cost, illegal = Counter(), [], 0, 0
        first = last = before = None
        distinct = 0
        repaired, joint = hashlib.sha256(), b""
        for _, _, edit, fault, turn, role, text, new_role in rows:
            audit.append(edit)
            faults[fault] += 1
            cost += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if edit != "I":
                illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
            if edit != "D":
                repaired.update(joint + f"{new_role}:{text or ''}".encode())
                joint = b"\n"
        gaps = last - first + 1 - distinct if distinct else 0
        counts = (faults[kind] for kind in ("blank", "duplicate", "truncated"))
        yield conversation, gaps, *counts, illegal, cost, "".join(audit), repaired.hexdigest()


def summary(edits: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """What :func:`repair` found and did, one row per conversation.

    Returns ``gaps`` (numbers missing between the first and last turn), how many turns
    were ``blank``, ``duplicate`` or ``truncated``, ``illegal`` (neighbours whose roles may not
    follow each other), the ``cost`` of all edits, the edits' initials as ``audit`` and
    ``repaired_sha256``, the digest of the repaired turns as lines of ``role:text``.
    The digest takes each conversation's texts in order, one at a time.
    """
    columns = ["position", "edit", "fault", turn_col, role_col, text_col, "new_role"]
    in_order = edits.select(id_col, *columns).repartition(id_col).sortWithinPartitions(id_col, "position")
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    schema = StructType([edits.schema[id_col], *StructType.fromDDL(f"{counts}, audit string, repaired_sha256 string")])
    return in_order.mapInArrow(_streamed(_summaries, to_arrow_schema(schema)), schema)
