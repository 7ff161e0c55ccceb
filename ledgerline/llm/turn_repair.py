"""Repairs conversations so that roles alternate, with the cheapest edits, in linear space.

A good conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn. While it is read, it is in one of four states:
nothing yet, after a system turn, after a user's, after an assistant's. Each row
moves it from state to state at the price of its edits.

The edits are found by divide and conquer: the costs of the first half, forward
from the first state, meet those of the second half, backward from the last
state. The cheapest state between the halves is fixed, and each half is solved
alone. Only four costs are kept at a time. Conversations are sorted into
partitions of bounded size, so a long one spreads over several tasks; the
driver solves such a conversation over its parts before the tasks solve each
part. Texts stay out of this work and are joined to the edits at the end.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerline.llm.shared import broadcast_object
from ledgerline.session import ensure_checkpoint_dir

NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # what a conversation ends with so far
ROLES = {USER: "user", ASSISTANT: "assistant"}
AFTER = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
FAULTS = ("", "blank", "duplicate", "truncated")
LEGAL = ((0, 1), (1, 2), (2, 1))  # initials that may follow each other: su, ua, au
PART_ROWS = 200_000  # distinct rows in a task, about

Moves = dict[int, dict[int, tuple]]  # from state: to state: (cost, what orders moves from one state; least first)


def _row_moves(initial: str, fault: str) -> Moves:
    """Cheapest edits of one row, with the turns inserted before it, from each state to each; of equal ones the ASCII-least."""
    moves: Moves = {}
    for start in range(4):
        ways = [(start, 0, "")]
        for _ in range(2):  # two inserts reach every state that inserts can reach
            ways += [(after, cost + COSTS["I"], edits + "I") for state, cost, edits in ways
                     for role, after in AFTER[state].items() if role != "s" and edits.count("I") < 2]
        best: dict[int, tuple[int, str]] = {}
        for state, cost, edits in ways:
            options = [(state, cost + COSTS["D"], edits + "D")]
            if fault not in ("blank", "duplicate"):
                more = TRUNCATED_COST if fault == "truncated" else 0
                options += [(after, cost + more + COSTS["K" if role == initial else "R"], edits + ("K" if role == initial else "R"))
                            for role, after in AFTER[state].items() if role == initial or role != "s"]
            for after, price, letters in options:
                best[after] = min(best.get(after, (price, letters)), (price, letters))
        moves[start] = best
    return moves


END = 255
#: By initial (s, u, a, other) and fault: the code of a row is ``4 * initial + fault``.
ROW_MOVES = [_row_moves(initial, fault) for initial in ("s", "u", "a", "") for fault in FAULTS]
#: The end: turns inserted last, so that the conversation is complete (state ``NOTHING`` stands for that).
END_MOVES: Moves = {NOTHING: {NOTHING: (0, "")}, SYSTEM: {NOTHING: (10, "II")}, USER: {NOTHING: (5, "I")}, ASSISTANT: {NOTHING: (0, "")}}


def forward(steps: Sequence[Moves], start: int) -> dict[int, tuple[int, int]]:
    """Least cost from ``start`` to each state, and the rank of that state's edits among those of all states."""
    reached = {start: (0, 0)}
    for moves in steps:
        found: dict[int, tuple] = {}
        for state, (cost, rank) in reached.items():
            for after, (more, edits) in moves[state].items():
                option = (cost + more, rank, edits)
                if after not in found or option < found[after]:
                    found[after] = option
        ranks = {after: rank for rank, after in enumerate(sorted(found, key=lambda s: found[s][1:]))}
        reached = {after: (option[0], ranks[after]) for after, option in found.items()}
    return reached


def backward(steps: Sequence[Moves], end: int) -> dict[int, int]:
    """Least cost from each state to ``end``."""
    needed = {end: 0}
    for moves in reversed(steps):
        needed = {state: min(costs) for state in range(4)
                  if (costs := [more + needed[after] for after, (more, _) in moves.get(state, {}).items() if after in needed])}
    return needed


def crossings(steps: Sequence[Moves], start: int, end: int) -> list[int]:
    """The state after each step on the cheapest way; of equal ones, that with the ASCII-least edits."""
    if len(steps) < 2:
        return [end] * len(steps)
    half = len(steps) // 2
    left, right = forward(steps[:half], start), backward(steps[half:], end)
    _, _, state = min((left[s][0] + right[s], left[s][1], s) for s in left if s in right)
    return crossings(steps[:half], start, state) + crossings(steps[half:], state, end)


@lru_cache(100_000)
def row_edits(codes: bytes, start: int, end: int) -> list[tuple[int, str]]:
    """For each row of (a part of) a conversation: the state before it and its edits. Code ``END`` closes it."""
    steps = [END_MOVES if code == END else ROW_MOVES[code] for code in codes]
    states = [start, *crossings(steps, start, end)]
    return [(a, moves[a][b][1]) for moves, a, b in zip(steps, states, states[1:])]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[dict], bytes]]:
    """Each conversation of a part (its rows sorted, their number bounded): key, rows and codes."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    for key, found in groupby(rows, key=lambda row: row["key"]):
        held = list(found)
        yield key, held, bytes(row["code"] for row in held)


def _summarise(schema: pa.Schema) -> Callable:
    """First and last conversation of each part, which may go on in others: costs from each state to each."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(rows[0]["part"], key, codes) for key, rows, codes in _conversations(batches)]
        ends = [(part, key, codes[-1], pickle.dumps({state: forward([ROW_MOVES[c] for c in codes], state) for state in range(4)}))
                for part, key, codes in (found if len(found) < 2 else (found[0], found[-1]))]
        yield _batch(ends, schema)
    return summarise


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def join_parts(ends: list) -> dict[tuple, tuple[int, int, bool, int | None]]:
    """For each conversation in several parts, by part and key: state before and after the part, whether it is the last, and the code before it."""
    plan = {}
    for key, found in groupby(sorted(ends, key=lambda row: row["part"]), key=lambda row: row["key"]):
        parts = list(found)
        states = [NOTHING, *crossings([*(pickle.loads(row["costs"]) for row in parts), END_MOVES], NOTHING, NOTHING)]
        for i, row in enumerate(parts):
            last = i == len(parts) - 1
            plan[row["part"], key] = (states[i], NOTHING if last else states[i + 1], last, parts[i - 1]["code"] if i else None)
    return plan


def _edit_rows(rows: list[dict], codes: bytes, start: int, end: int, closed: bool, before: int | None) -> Iterator[tuple]:
    """Edits in order: (edit, times, fault, illegal, turn, role, digest)."""
    for row, (state, letters) in zip([*rows, None], row_edits(codes + bytes([END] * closed), start, end)):
        for _ in range(letters.count("I")):
            state = ASSISTANT if state == USER else USER
            yield "I", 1, "", 0, None, ROLES[state], None
        if row is None:
            return
        code, copies, edit = row["code"], row["copies"], letters[-1]
        fault = FAULTS[code % 4]
        illegal = (before is not None and (before // 4, code // 4) not in LEGAL) + copies - 1
        times = copies if fault in ("blank", "duplicate") else 1  # further copies of a good row are duplicates
        role = {"K": row["role"], "R": ROLES[ASSISTANT if state == USER else USER]}.get(edit)
        yield edit, times, fault, illegal, row["turn"], role, row["digest"]
        if copies > times:
            yield "D", copies - times, "duplicate", 0, row["turn"], None, row["digest"]
        before = code


def _editor(shared: Callable, schema: pa.Schema) -> Callable:
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, out = shared(), []
        for key, rows, codes in _conversations(batches):
            part = rows[0]["part"]
            how = plan.get((part, key), (NOTHING, NOTHING, True, None))
            out += [(key, part, len(out) + i, *edit) for i, edit in enumerate(_edit_rows(rows, codes, *how))]
        yield _batch(out, schema)
    return edit


def _coded_rows(rows: DataFrame) -> DataFrame:
    """Distinct rows with their ``copies`` and ``code``, sorted into numbered parts; their texts stand as ``digest``."""
    spark = rows.sparkSession
    last = F.substring(F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r")), -1, 1)
    fault = F.when(last == "", 1).when(~last.isin(".", "!", "?"), 3).otherwise(0)
    slim = (rows.select("key", "turn", "role", F.substring("text", 1, 64).alias("head"), F.md5("text").alias("digest"), fault.alias("fault"))
            .groupBy("key", "turn", "role", "head", "digest", "fault").agg(F.count("*").alias("copies")))
    first = slim.groupBy("key", "role", "digest").agg(F.min(F.struct("turn")).alias("first")).toDF("k", "r", "d", "first")
    same = F.col("key").eqNullSafe(F.col("k")) & F.col("role").eqNullSafe(F.col("r")) & F.col("digest").eqNullSafe(F.col("d"))
    fault = F.when((F.col("fault") != 1) & ~F.col("turn").eqNullSafe(F.col("first.turn")), 2).otherwise(F.col("fault"))
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1)), F.lit(0))
    coded = slim.join(first, same).withColumn("code", (F.pmod(initial - 1, F.lit(4)) * 4 + fault).cast("int"))
    parts = max(rows.count() // PART_ROWS + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col(c).asc_nulls_first() for c in ("key", "turn", "role", "head", "digest")]
    placed = coded.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return placed.select("key", "turn", "role", "digest", "copies", "code", F.spark_partition_id().alias("part")).checkpoint()


def repair_conversations(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that make each conversation an optional system turn and then pairs of user and assistant.

    Rows go by turn (null first), role and text. Edits are K (keep), R (give the role user or assistant), D (delete)
    and I (insert an empty turn of user or assistant); they cost 0, 1, 2 and 5. Blank rows and rows whose role and text
    stood earlier must go; a row whose last character is not one of ``.!?`` costs 5 more if it stays. Of equally cheap
    edits, those whose letters come first in ASCII are taken.

    Returns one row per edit: ``key``, ``part`` and ``place`` (their order), ``edit`` and ``times`` (copies deleted
    together), ``fault``, ``illegal`` (pairs of roles up to here that may not follow each other), the old ``turn``, and
    the new ``role`` and ``text`` (null where deleted). A null key is a conversation, a null text is blank, a null role
    can't stay. Other columns are left out. Very long texts only move; they are not edited.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    rows = rows.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    kind, turns = rows.schema["key"].dataType.simpleString(), rows.schema["turn"].dataType.simpleString()
    coded = _coded_rows(rows)
    ends = _schema(spark, f"part int, key {kind}, code int, costs binary")
    # two rows at most for each part: the driver sees no conversation that lies within a part
    plan = join_parts(coded.mapInArrow(_summarise(to_arrow_schema(ends)), ends).collect())
    out = _schema(spark, f"key {kind}, part int, place long, edit string, times long, fault string, illegal long, turn {turns}, role string, digest string")
    edits = coded.mapInArrow(_editor(broadcast_object(spark, plan), to_arrow_schema(out)), out)
    texts = rows.select(F.col("key").alias("k"), F.md5("text").alias("d"), "text").dropDuplicates(["k", "d"])
    kept = F.col("edit").isin("K", "R") & F.col("key").eqNullSafe(F.col("k")) & (F.col("digest") == F.col("d"))
    text_now = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
    return edits.join(texts, kept, "left").select(F.col("key").alias(key), "part", "place", "edit", "times", "fault", "illegal",
                                                  F.col("turn").alias(turn), F.col("role").alias(role), text_now.alias(text))


def _schema(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


def summarise_repairs(edits: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation of ``repair_conversations``: what was wrong, the edits, their cost, and a hash of the result.

    ``gaps`` counts the turn numbers missing between the first and the last; ``repaired_sha256`` is taken over the lines
    ``role:text``. Texts pass one by one, so a long conversation takes no more memory than a short one.
    """
    spark = edits.sparkSession
    schema = _schema(spark, f"`{key}` {edits.schema[key].dataType.simpleString()}, gaps long, blank long, duplicate long, truncated long, "
                            "illegal long, cost long, audit string, repaired_sha256 string")
    arrow = to_arrow_schema(schema)
    columns = ["edit", "times", "fault", "illegal", "turn", "role", "text"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for name, rows in groupby(each, key=lambda row: row[0]):
            counts, hashed, audit, kept = Counter(), hashlib.sha256(), [], False
            first = last = None
            for _, edit, times, fault, illegal, at, speaker, words in rows:
                if at is not None and at != last:
                    counts["turns"] += 1
                    first, last = at if first is None else first, at
                counts[fault] += times
                counts["illegal"] += illegal
                counts["cost"] += COSTS[edit] * times + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
                audit.append(edit * times)
                if edit != "D":
                    hashed.update(f"{chr(10) if kept else ''}{speaker}:{words}".encode())
                    kept = True
            gaps = 0 if first is None else int(last) - int(first) + 1 - counts["turns"]
            yield _batch([(name, gaps, *(counts[c] for c in (*FAULTS[1:], "illegal", "cost")), "".join(audit), hashed.hexdigest())], arrow)

    sorted_ = edits.select(key, "part", "place", *columns[:4], F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    return (sorted_.repartition(key).sortWithinPartitions(key, "part", "place").drop("part", "place").mapInArrow(summarise, schema))
