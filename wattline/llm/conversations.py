"""Repair conversations whose turns no longer follow each other, with the cheapest edits.

A conversation should hold an optional system message, then user and assistant
in turn, ending with the assistant, or nothing at all. Each message is kept,
given another role or deleted, and empty messages may be inserted anywhere.

The cheapest edits are a shortest path through a lattice of how many messages
are used and which role came last. Two searches start from both ends, one heap
each. Once no cheaper path can be left they have met; of all places where they
meet at the least cost, the one whose edits read first in ASCII order counts.

Messages are numbered in one global order and judged in blocks of bounded
size, so a conversation may be longer than a task could hold. A block within a
longer conversation is solved from and to every role, and the blocks' solutions
are then chained.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from wattline.llm.ordering import numbered
from wattline.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added to the cost of a truncated message that isn't deleted.
TRUNCATED_COST = 5

#: What came last: nothing yet, a system message, a user's or an assistant's.
BEGIN, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
FOLLOWING = {
    BEGIN: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
COMPLETE = (BEGIN, AFTER_ASSISTANT)
LEGAL_PAIRS = ("su", "ua", "au")
ROLE = {"u": "user", "a": "assistant"}

#: Faults by sign; a message has the first that applies.
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "."
WHITE_SPACE = " \t\n\v\f\r"
#: Messages are cut into blocks by number / 2^BLOCK_BITS.
BLOCK_BITS = 10

#: The cost of a path and its edits.
Path = tuple[int, str]


def _edits(roles: str, faults: str, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible after `at` messages: sign, cost, messages used then, state then."""
    for role, after in FOLLOWING[state].items():
        if role in ROLE:
            yield INSERT, COST[INSERT], at, after
    if at == len(roles):
        return
    yield DELETE, COST[DELETE], at + 1, state
    if faults[at] in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST if faults[at] == TRUNCATED else 0
    for role, after in FOLLOWING[state].items():
        if role == roles[at]:
            yield KEEP, COST[KEEP] + extra, at + 1, after
        if role in ROLE:
            yield REROLE, COST[REROLE] + extra, at + 1, after


class _Search:
    """Shortest paths from some nodes of the lattice, nearest first.

    Edits that cost nothing always use a message, so among nodes at one
    distance those nearer the start are final first.
    """

    def __init__(self, starts: list[tuple[int, int]], forward: bool) -> None:
        self.forward = forward
        self.found: dict[tuple[int, int], Path] = {node: (0, "") for node in starts}
        self.heap = [(0, self._steps(at), at, state) for at, state in starts]
        self.done: set[tuple[int, int]] = set()

    def _steps(self, at: int) -> int:
        return at if self.forward else -at

    def least(self) -> float:
        """Least cost of a node that isn't final yet."""
        while self.heap and self.heap[0][2:] in self.done:
            heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def advance(self, edges: dict) -> None:
        """Make the nearest node final and follow its edges."""
        _, _, *node = heappop(self.heap)
        node = tuple(node)
        self.done.add(node)
        cost, edits = self.found[node]
        for sign, price, *other in edges[node]:
            other = tuple(other)
            path = (cost + price, edits + sign if self.forward else sign + edits)
            if other not in self.found or path < self.found[other]:
                self.found[other] = path
                heappush(self.heap, (path[0], self._steps(other[0]), *other))


@lru_cache(maxsize=64)
def _lattice(roles: str, faults: str) -> tuple[dict, dict]:
    """Edges out of and into every node."""
    after = {(at, state): [*_edits(roles, faults, at, state)] for at in range(len(roles) + 1) for state in STATES}
    before: dict = {node: [] for node in after}
    for node, edges in after.items():
        for sign, price, *other in edges:
            before[tuple(other)].append((sign, price, *node))
    return after, before


@lru_cache(maxsize=1 << 14)
def cheapest_edits(roles: str, faults: str, begin: int = BEGIN, ends: tuple[int, ...] = COMPLETE) -> Path | None:
    """Least cost and edits that lead from state `begin` to one of `ends`; None if nothing does.

    `roles` holds the initial of each message's role, `faults` its fault.
    Equally cheap edits never are the beginning of one another, so the first in
    ASCII order of both halves together is the first of the whole.
    """
    after, before = _lattice(roles, faults)
    first, last = _Search([(0, begin)], True), _Search([(len(roles), state) for state in ends], False)
    best = float("inf")
    while True:
        near, far = first.least(), last.least()
        if near + far > best or min(near, far) == float("inf"):
            break
        side, edges, other = (first, after, last) if near <= far else (last, before, first)
        node = side.heap[0][2:]
        side.advance(edges)
        for met in [node, *(tuple(e[2:]) for e in edges[node])]:
            if met in other.found:
                best = min(best, side.found[met][0] + other.found[met][0])
    meetings = [(cost + last.found[node][0], node) for node, (cost, _) in first.found.items() if node in last.found]
    crossings = [first.found[node][1] + last.found[node][1] for cost, node in meetings if cost == best]
    crossings += [
        first.found[node][1] + sign + last.found[tuple(other)][1]
        for node in first.found
        for sign, price, *other in after[node]
        if tuple(other) in last.found and first.found[node][0] + price + last.found[tuple(other)][0] == best
    ]
    return (int(best), min(crossings)) if crossings else None


def _replayed(roles: str, edits: str, state: int) -> tuple[list[int | None], list[str | None]]:
    """For every message after the edits: which one it was (None: inserted) and its new role (None: its own)."""
    sources, given, at = [], [], 0
    for edit in edits:
        if edit != DELETE:
            role = roles[at] if edit == KEEP else next(r for r in FOLLOWING[state] if r in ROLE)
            state = FOLLOWING[state][role]
            sources.append(None if edit == INSERT else at)
            given.append(None if edit == KEEP else ROLE[role])
        at += edit != INSERT
    return sources, given


_OPTION = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
_OPTIONS = "array<struct<begin: int, end: int, cost: long, edits: string>>"


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each block its cheapest edits between all states, or only those of the whole conversation."""
    for batch in batches:
        options = []
        for roles, faults, whole in zip(*(batch.column(c).to_pylist() for c in ("roles", "faults", "whole"))):
            ways = [(BEGIN, COMPLETE)] if whole else [(a, (b,)) for a in STATES for b in STATES]
            found = [(begin, ends[0], cheapest_edits(roles, faults, begin, ends)) for begin, ends in ways]
            options.append([{"begin": a, "end": b, "cost": path[0], "edits": path[1]} for a, b, path in found if path])
        yield batch.append_column("options", pa.array(options, pa.list_(_OPTION)))


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose for every conversation the option of each of its blocks."""
    for batch in batches:
        chosen = []
        for blocks in batch.column("blocks").to_pylist():
            if len(blocks) == 1 and blocks[0]["whole"]:
                chosen.append([{**blocks[0]["options"][0], "block": blocks[0]["block"]}])
                continue
            # Paths are compared by cost and edits, and every block's choice is remembered.
            reached: dict[int, tuple[int, list[str]]] = {BEGIN: (0, [])}
            for block in blocks:
                onward: dict[int, tuple[int, list[str]]] = {}
                for option in block["options"]:
                    if option["begin"] in reached:
                        cost, edits = reached[option["begin"]]
                        path = (cost + option["cost"], [*edits, option["edits"]])
                        known = onward.get(option["end"])
                        if known is None or (path[0], "".join(path[1])) < (known[0], "".join(known[1])):
                            onward[option["end"]] = path
                reached = onward
            _, edits = min((reached[s] for s in COMPLETE if s in reached), key=lambda p: (p[0], "".join(p[1])))
            state, rows = BEGIN, []
            for block, own in zip(blocks, edits):
                option = next(o for o in block["options"] if o["begin"] == state and o["edits"] == own)
                rows.append({**option, "block": block["block"]})
                state = option["end"]
            chosen.append(rows)
        kind = pa.list_(pa.struct([*_OPTION, ("block", pa.int64())]))
        yield pa.record_batch([batch.column("conversation"), pa.array(chosen, kind)], ["conversation", "chosen"])


def _messages_after(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_replayed(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("roles", "edits", "begin")))]
        columns = [pa.array([f[0] for f in found], pa.list_(pa.int64())), pa.array([f[1] for f in found], pa.list_(pa.string()))]
        yield pa.record_batch([*(batch.column(c) for c in ("conversation", "block", "first")), *columns], ["conversation", "block", "first", "sources", "given"])


def _fault(text: Column, repeated: Column) -> Column:
    last = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    return F.when(last == "", BLANK).when(repeated, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)


def _illegal_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [Counter(map("".join, zip(r, r[1:]))) for r in batch.column("roles").to_pylist()]
        illegal = [sum(n for pair, n in found.items() if pair not in LEGAL_PAIRS) for found in pairs]
        yield batch.drop_columns(["roles"]).append_column("illegal", pa.array(illegal, pa.int64()))


def repair_conversations(
    messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Find the faults of every conversation and the cheapest edits that repair it.

    Messages are taken by turn, those of one turn by role and then by the digest
    of their text; nulls come first. A null text is empty; a null or unknown role can't be kept. A message
    is blank without a sign that isn't white space, a duplicate if an earlier
    one has its role and text, truncated if it doesn't end in `.`, `!` or `?`.
    Blank messages and duplicates must be deleted.

    Returns two tables. The report has one row per conversation: conversation,
    gaps (turns missing between the first and last), blank, duplicate,
    truncated, illegal (neighbours whose roles can't follow each other), cost and
    audit (one sign per edit). The other table holds the repaired messages:
    conversation, position (ascending, with gaps), role and text.
    """
    source = messages.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    ordered = numbered(source.withColumn("digest", F.md5("text")), "conversation", "turn", "role", "digest")
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    light = ordered.select(
        "conversation",
        "turn",
        "number",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        _fault(F.col("text"), F.lit(False)).alias("fault"),
        "role",
        "digest",
    )
    # Only messages that occur more than once take part in the search for duplicates.
    repeats = light.groupBy("conversation", "role", "digest").agg(F.min("number").alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    same = [F.col(f"m.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("conversation", "role", "digest")]
    again = F.coalesce(F.col("number") > F.col("earliest"), F.lit(False)) & (F.col("fault") != BLANK)
    judged = light.alias("m").join(repeats.alias("r"), same, "left").select("m.conversation", "turn", "number", "initial", F.when(again, DUPLICATE).otherwise(F.col("fault")).alias("fault"))
    signs = F.array_sort(F.collect_list(F.struct("number", "initial", "fault")))
    blocks = (
        judged.groupBy("conversation", F.shiftright("number", BLOCK_BITS).alias("block"))
        .agg(F.min("number").alias("first"), signs.alias("signs"))
        .select("*", F.array_join("signs.initial", "").alias("roles"), F.array_join("signs.fault", "").alias("faults"))
        .drop("signs")
    )
    blocks = stored(blocks, "blocks")
    whole = F.count(F.lit(1)).over(Window.partitionBy("conversation")) == 1
    solved_schema = f"conversation {_type(ordered, 'conversation')}, block long, first long, roles string, faults string, whole boolean, options {_OPTIONS}"
    solved = blocks.select("*", whole.alias("whole")).mapInArrow(_solved, solved_schema)
    chain = solved.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("block", "whole", "options"))).alias("blocks"))
    chosen_schema = f"conversation {_type(ordered, 'conversation')}, chosen array<struct<begin: int, end: int, cost: long, edits: string, block: long>>"
    chosen = stored(chain.mapInArrow(_chained, chosen_schema), "chosen")

    faults = lambda sign: F.sum(F.length("faults") - F.length(F.replace("faults", F.lit(sign)))).cast("long")
    counted = blocks.groupBy("conversation").agg(
        faults(BLANK).alias("blank"),
        faults(DUPLICATE).alias("duplicate"),
        faults(TRUNCATED).alias("truncated"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "roles"))), lambda b: b["roles"]), "").alias("roles"),
    )
    counted = counted.mapInArrow(_illegal_pairs, f"conversation {_type(ordered, 'conversation')}, blank long, duplicate long, truncated long, illegal long")
    turns = ordered.select("conversation", "turn").distinct().groupBy("conversation")
    gaps = turns.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    cost = F.aggregate("chosen", F.lit(0).cast("long"), lambda total, c: total + c["cost"])
    report = _null_safe(_null_safe(chosen, gaps), counted).select(
        "conversation", "gaps", "blank", "duplicate", "truncated", "illegal", cost.alias("cost"), F.array_join("chosen.edits", "").alias("audit")
    )

    edits = chosen.select("conversation", F.inline("chosen")).select("conversation", "block", "begin", "edits")
    plans = _null_safe(blocks, edits, "block").select("conversation", "block", "first", "roles", "begin", "edits").mapInArrow(
        _messages_after, f"conversation {_type(ordered, 'conversation')}, block long, first long, sources array<long>, given array<string>"
    )
    # Inserted messages have no number of their own; negative ones match nothing and spread them over tasks.
    number = F.coalesce(F.col("first") + F.col("m.sources"), -1 - F.col("first") - F.col("place"))
    results = plans.select("conversation", "block", "first", F.posexplode(F.arrays_zip("sources", "given")).alias("place", "m")).select(
        "conversation", F.struct("block", "place").alias("position"), number.alias("number"), F.col("m.given").alias("given")
    )
    own = ordered.select("number", "role", "text")
    repaired = results.join(own, "number", "left").select(
        "conversation", "position", F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return report, repaired


def _type(rows: DataFrame, column: str) -> str:
    return rows.schema[column].dataType.simpleString()


def _null_safe(left: DataFrame, right: DataFrame, *also: str) -> DataFrame:
    """Join on the conversation, which may be null, and on other columns."""
    keys = ["conversation", *also]
    match = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    return left.alias("l").join(right.alias("r"), match).select("l.*", *[f"r.{c}" for c in right.columns if c not in keys])
