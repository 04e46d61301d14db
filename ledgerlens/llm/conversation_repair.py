"""Repair the turn structure of conversations with the cheapest edits, found by branch and bound."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = b"KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: What the repaired conversation ends with: nothing yet, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The speaker that edits put next, and the role names that they write.
NEXT_SPEAKER = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL_PAIRS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
SOUND, UNUSABLE, TRUNCATED = range(3)

WHITE_SPACE = " \t\n\x0b\f\r"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = "conv_id long, position long, role string, text string"


def _after(state: int, speaker: int) -> int | None:
    """The state after a kept turn, or None where its speaker may not follow."""
    return speaker if speaker == NEXT_SPEAKER[state] or (state == NOTHING and speaker == SYSTEM) else None


def cheapest_repair(turns: bytes) -> tuple[int, str]:
    """Least cost and edits for turns coded as 3 * speaker + fault; equal costs go to the ASCII-least edits.

    The result is a system turn or none, then pairs of a user and an assistant
    turn, or no turn at all.  The search goes depth first over (turns done,
    state) nodes with an explicit stack.  ``bounds`` holds the least cost of
    finishing from every node; ``reached`` the least cost of any prefix that got
    there.  Edits are tried in ASCII order, so of equally cheap prefixes or
    solutions the first found is the ASCII-least, and a later one must be cheaper.
    """
    n = len(turns)
    bounds = [(0, 2 * INSERT_COST, INSERT_COST, 0)]
    for code in reversed(turns):
        after, finish = bounds[-1], []
        for state in range(4):
            finish.append(min(cost + after[following] for _, following, cost in _row_edits(code, state)))
        for _ in range(2):
            finish = [min(own, INSERT_COST + finish[NEXT_SPEAKER[state]]) for state, own in enumerate(finish)]
        bounds.append(tuple(finish))
    bounds.reverse()

    unreached = bounds[0][NOTHING] + 1
    reached = [[unreached] * 4 for _ in range(n + 1)]
    best, audit, path = unreached, b"", bytearray()
    stack = [(0, NOTHING, 0, 0, 0)]
    while stack:
        done, state, cost, depth, edit = stack.pop()
        if cost + bounds[done][state] >= best or cost >= reached[done][state]:
            continue
        reached[done][state] = cost
        del path[max(depth - 1, 0) :]
        if depth:
            path.append(edit)
        if done == n and state in (NOTHING, ASSISTANT):
            best, audit = cost, bytes(path)
            continue
        edits = [(INSERT, done, NEXT_SPEAKER[state], INSERT_COST)]
        if done < n:
            edits += [(letter, done + 1, following, more) for letter, following, more in _row_edits(turns[done], state)]
        for letter, at, following, more in sorted(edits, reverse=True):
            stack.append((at, following, cost + more, depth + 1, letter))
    return best, audit.decode()


def _row_edits(code: int, state: int) -> list[tuple[int, int, int]]:
    """(edit, next state, cost) of what can be done with one turn."""
    speaker, fault = divmod(code, 3)
    edits = [(DELETE, state, DELETE_COST)]
    if fault != UNUSABLE:
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        edits.append((REROLE, NEXT_SPEAKER[state], REROLE_COST + extra))
        if _after(state, speaker) is not None:
            edits.append((KEEP, speaker, extra))
    return edits


def _speaker(role: Column) -> Column:
    initial = F.substring(role, 1, 1)
    return F.coalesce(*[F.when(initial == letter, F.lit(speaker)) for letter, speaker in INITIALS.items()], F.lit(NOTHING))


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with nulls in role and text as one space, and a fixed order among turns of one number."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    return rows.withColumn("content", F.unhex(F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256)))


#: Ascending, so that turns without a number come first.
ORDER = ["turn", "content"]


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bool, tuple]]:
    """The rows of sorted batches, and whether each begins another conversation."""
    last: object = _runs
    for batch in batches:
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            yield row[0] != last, row
            last = row[0]


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that give it a legal structure.

    Takes rows (conv_id, turn, role, text) in the order of ``turn``, nulls first;
    turns that share a number but not their content come in a fixed order.  Each
    turn's first fault counts: blank, duplicate (role and text came earlier) or
    truncated (no end of a sentence).  ``audit`` has one letter per edit, in
    order: K keeps a turn, R gives it to the next speaker, D deletes it and I
    inserts an empty one.  ``gaps`` counts missing turn numbers, ``illegal``
    neighbours that may not follow each other.  Null conversation ids are one
    conversation; other columns are ignored.

    Texts don't leave the tasks that read them: a conversation is searched as one
    byte per turn, so its size is that of the audit returned.
    """
    shown = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    rows = _turns(conversations).select("conv_id", "turn", "content", _speaker(F.col("role")).alias("speaker"), (shown == "").alias("blank"), F.right(shown, F.lit(1)).isin(*".!?").alias("ended"))
    again = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("turn")) > 1
    kinds = F.when(F.col("blank"), "blank").when(F.col("again"), "duplicate").when(~F.col("ended"), "truncated")
    rows = rows.withColumn("again", again).select("conv_id", "turn", "speaker", kinds.alias("fault"), "content", "again")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER, "again").select("conv_id", "turn", "speaker", "fault")

    def plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in REPORT.split(", ")]
        codes, counts, numbers, previous, last = bytearray(), {}, [], None, None

        def report() -> pa.RecordBatch:
            cost, audit = cheapest_repair(bytes(codes))
            gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
            row = [last, gaps, *(counts.get(k, 0) for k in ("blank", "duplicate", "truncated", "illegal")), cost, audit]
            return pa.RecordBatch.from_arrays([*(pa.array([v], pa.int64()) for v in row[:-1]), pa.array([row[-1]])], names)

        for begins, (conv_id, turn, speaker, fault) in _runs(batches):
            if begins:
                if codes:
                    yield report()
                codes, counts, numbers, previous, last = bytearray(), {}, [], None, conv_id
            if turn is not None:
                # First, latest and distinct turn numbers; they come in ascending order.
                numbers = [numbers[0], turn, numbers[2] + (turn != numbers[1])] if numbers else [turn, turn, 1]
            if previous is not None and (previous, speaker) not in LEGAL_PAIRS:
                counts["illegal"] = counts.get("illegal", 0) + 1
            if fault:
                counts[fault] = counts.get(fault, 0) + 1
            codes.append(3 * speaker + (SOUND if fault is None else TRUNCATED if fault == "truncated" else UNUSABLE))
            previous = speaker
        if codes:
            yield report()

    return ordered.mapInArrow(plan, REPORT)


def apply_repairs(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, position, role, text), positions from 0.

    Every conversation's edits are sorted before its turns, so that a task reads
    both as one stream and holds a single text at a time.
    """
    edits = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), F.lit(None).cast("binary").alias("content"), "audit")
    rows = _turns(conversations).withColumn("audit", F.lit(None).cast("string")).unionByName(edits)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER).select("conv_id", "audit", "role", "text")

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _turn_batches(_edited(batches))

    return ordered.mapInArrow(edit, REPAIRED)


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, int, str, str]]:
    letters, at, state, position, last = b"", 0, NOTHING, 0, None

    def inserted() -> Iterator[tuple[int | None, int, str, str]]:
        nonlocal at, state, position
        while at < len(letters) and letters[at] == INSERT:
            state = NEXT_SPEAKER[state]
            yield last, position, ROLE_NAMES[state], ""
            at, position = at + 1, position + 1

    for begins, (conv_id, audit, role, text) in _runs(batches):
        if begins:
            yield from inserted()
            letters, at, state, position, last = audit.encode(), 0, NOTHING, 0, conv_id
            continue
        yield from inserted()
        letter, at = letters[at], at + 1
        if letter == DELETE:
            continue
        state = NEXT_SPEAKER[state] if letter == REROLE else INITIALS[role[0]]
        yield last, position, ROLE_NAMES[state] if letter == REROLE else role, text
        position += 1
    yield from inserted()


def _turn_batches(rows: Iterable[tuple], limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches that end at about ``limit`` characters."""
    names, held, size = [c.split()[0] for c in REPAIRED.split(", ")], [], 0
    types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    for row in rows:
        held.append(row)
        size += len(row[3]) + 50
        if size >= limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) over each conversation's ``role:text`` lines, read as a stream."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, last = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([last], pa.int64()), pa.array([state.hexdigest()])], ["conv_id", "repaired_sha256"])

        for begins, (conv_id, role, text) in _runs(batches):
            if begins:
                if state:
                    yield row()
                state, last = hashlib.sha256(), conv_id
            else:
                state.update(b"\n")
            state.update(f"{role}:{text}".encode())
        if state:
            yield row()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "role", "text")
    return ordered.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, edits and the digest of the repaired turns for every id of ``conv_ids`` (a table with that column).

    Ids without turns have no faults, no edits and the digest of an empty text.
    """
    plans = plan_repairs(conversations).checkpoint()
    digests = conversation_digests(apply_repairs(conversations, plans)).withColumnRenamed("conv_id", "id")
    found = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id").withColumnRenamed("conv_id", "id")
    ids = conv_ids.select("conv_id").distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256")
    )
