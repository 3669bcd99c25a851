"""Repair of conversations whose turns are out of order, missing, repeated or cut off.

A conversation should be an optional system message followed by pairs of a user's and an assistant's message. The cheapest edits that
lead there are found by dynamic programming over four states (what came last), from the end of the conversation to its
start. A conversation can be longer than one task should handle, so its messages are cut into chunks:

1. Every chunk computes the costs at its start from guessed costs at its end, all at once.
2. Where the next chunk found other costs than were guessed, the chunk is computed again, until nothing changes. Costs that
   differ by a constant lead to the same edits and count as equal, which they soon are whatever the guess was.
3. With the costs known, edits are chosen from the first message on. A chunk tells for each state in which it may begin how it would end, which
   gives the state in which the next one begins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from unfurl.operators.lineage import staged

SPACES = " \t\n\x0b\x0c\r"
CHUNK_MESSAGES, CHUNK_CHARS = 10_000, 4_000_000
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1  # costs; the last one for each message that stays though it is cut off

# States: nothing yet, after the system, after a user, after an assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLES = {_SYSTEM: "system", _USER: "user", _ASSISTANT: "assistant"}
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # the state that an inserted or renamed message leads to
AT_END = (0, 2 * INSERT, INSERT, 0)  # what is left to pay in each state after the last message

Costs = tuple[int, int, int, int]


def _kept(initial: str, state: int) -> int | None:
    """The state after a message that stays as it is, or None where it can't."""
    if initial == "s":
        return _SYSTEM if state == _START else None
    return _NEXT[state] if initial == _ROLES[_NEXT[state]][0] else None


@cache
def step_back(message: str, after: Costs) -> tuple[Costs, tuple]:
    """Costs before a message, given those after it, and for each state the edits up to the message with the states they lead to.

    A message is the initial of its role, in upper case when its text is cut off, or "-" when it must go. Costs are
    relative to the lowest. Of equally cheap edits the first in the alphabet counts.
    """
    if message == "-":
        return after, tuple((("D", state),) for state in range(4))
    extra = CUT_OFF if message.isupper() else 0
    choices = []
    for state in range(4):
        found = [("D", DELETE + after[state], state), ("R", REROLE + extra + after[_NEXT[state]], _NEXT[state])]
        kept = _kept(message.lower(), state)
        if kept is not None:
            found.append(("K", KEEP + extra + after[kept], kept))
        choices.append(found)
    costs = [min(cost for _, cost, _ in found) for found in choices]
    for _ in range(2):  # two insertions lead from any state to any other that can be reached
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    edits = []
    for state in range(4):
        path: list[tuple[str, int]] = []
        while not path or path[-1][0] == "I":
            options = [*choices[state], ("I", INSERT + costs[_NEXT[state]], _NEXT[state])]
            edit, _, state_after = min(o for o in options if o[1] == costs[state])
            path.append((edit, state_after))
            state = state_after
        edits.append(tuple(path))
    least = min(costs)
    return tuple(c - least for c in costs), tuple(edits)


def costs_at_start(messages: str, at_end: Costs) -> Costs:
    """Costs before the first of some messages, given those after the last."""
    for message in reversed(messages):
        at_end = step_back(message, at_end)[0]
    return at_end


def trace(messages: str, at_end: Costs, state: int) -> tuple[list, int]:
    """The cheapest edits for each message from a state on, and the state after the last."""
    steps = []
    for message in reversed(messages):
        at_end, edits = step_back(message, at_end)
        steps.append(edits)
    path = []
    for edits in reversed(steps):
        path.append(edits[state])
        state = edits[state][-1][1]
    return path, state


def _pack(schema: pa.Schema, most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted messages into chunks of one conversation and at most ``most`` messages each."""
    number = TaskContext.get().partitionId() << 33
    chunk, seen, chars = None, set(), 0

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([chunk | {"turns": len(chunk["turns"]), "first_turn": min(chunk["turns"], default=None),
                                                    "last_turn": max(chunk["turns"], default=None)}], schema)

    for batch in batches:
        for conv, turn, role, text, key in zip(*(c.to_pylist() for c in batch.columns)):
            other = chunk is None or chunk["conv"] != conv
            if other or len(chunk["roles"]) >= most or chars >= CHUNK_CHARS:
                if chunk:
                    yield done()
                chunk = {"conv": conv, "chunk": number, "turns": set(), "roles": [], "texts": [], "keys": [], "faults": ""}
                number, chars, seen = number + 1, 0, set() if other else seen
            said = text.strip(SPACES)
            fault = "b" if not said else "d" if key in seen else "." if said[-1] in ".!?" else "t"
            seen.add(key)
            chunk["faults"] += fault
            chunk["roles"].append(role)
            chunk["texts"].append(text if fault in ".t" else None)
            chunk["keys"].append(key if fault in ".t" else None)
            chars += len(text)
            if turn is not None:
                chunk["turns"].add(turn)
    if chunk:
        yield done()


def _repeated_later(chunks: DataFrame) -> DataFrame:
    """Places of messages that an earlier chunk of the same conversation holds already: ``(chunk, later)``."""
    several = F.count(F.lit(1)).over(Window.partitionBy("conv")) > 1
    split = chunks.select("conv", "chunk", several.alias("several")).where("several").select("chunk")
    keys = chunks.select("conv", "chunk", "keys").join(split, "chunk", "left_semi") \
        .select("conv", "chunk", F.posexplode("keys").alias("place", "key")).where("key is not null")
    first = keys.groupBy("conv", "key").agg(F.min("chunk").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keys.alias("k").join(first.alias("f"), F.col("k.conv").eqNullSafe(F.col("f.conv")) & (F.col("k.key") == F.col("f.key"))) \
        .where("chunk > first").groupBy("chunk").agg(F.collect_list("place").alias("later"))


def _messages(roles: Column, faults: Column) -> Column:
    """The letters that ``step_back`` takes, one for each message."""
    initials = F.transform(roles, lambda role: F.when(F.left(role, F.lit(1)).isin("s", "u", "a"), F.left(role, F.lit(1))).otherwise("o"))
    return F.array_join(F.zip_with(initials, F.split(faults, ""), lambda role, fault: F.when(fault.isin("b", "d"), "-")
                                   .when(fault == "t", F.upper(role)).otherwise(role)), "")


def _fix_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute chunks whose costs at the end have changed."""
    for rows in batches:
        at_end = [tuple(x) for x in rows["at_end"]]
        rows["at_start"] = [start if start is not None and tuple(used) == end else costs_at_start(messages, end)
                            for messages, used, end, start in zip(rows["messages"], rows["used"], at_end, rows["at_start"])]
        yield rows.assign(used=at_end)


def _begin(rows: pd.DataFrame) -> pd.DataFrame:
    """The state in which each chunk of a conversation begins: one row a chunk, none of the messages."""
    rows, state, found = rows.sort_values("chunk"), _START, []
    for ends in rows["ends"]:
        found.append(state)
        state = ends[state]
    return pd.DataFrame({"chunk": rows["chunk"], "at_end": rows["at_end"], "state": found, "last": [False] * (len(found) - 1) + [True]})


def _guides(chunks: DataFrame) -> DataFrame:
    """For conversations in several chunks: costs at the end of each chunk and the state in which it begins."""
    in_order = Window.partitionBy("conv").orderBy("chunk")
    final = F.array(*map(F.lit, AT_END))
    rows = chunks.select("conv", "chunk", _messages(F.col("roles"), F.col("faults")).alias("messages"),
                         F.count(F.lit(1)).over(Window.partitionBy("conv")).alias("n")).where("n > 1").drop("n")
    rows = rows.select("*", final.alias("used"), F.lit(None).cast("array<int>").alias("at_start"), final.alias("at_end"))
    while True:
        rows = staged(rows.mapInPandas(_fix_up, rows.schema))
        rows = rows.withColumn("at_end", F.coalesce(F.lead("at_start").over(in_order), final))
        if rows.where("at_end != used").isEmpty():
            break

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in batches:
            some["ends"] = [[trace(m, tuple(end), state)[1] for state in range(4)] for m, end in zip(some["messages"], some["at_end"])]
            yield some[["conv", "chunk", "at_end", "ends"]]

    kind = rows.schema["conv"].dataType.simpleString()
    return rows.mapInPandas(ends, f"conv {kind}, chunk long, at_end array<int>, ends array<int>") \
        .groupBy("conv").applyInPandas(_begin, "chunk long, at_end array<int>, state int, last boolean")


def _edit(schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the cheapest edits to every chunk."""
    for batch in batches:
        for row in batch.to_pylist():
            path, state = trace(row["messages"], tuple(row["at_end"]), row["state"])
            if row["last"]:
                path.append(tuple(("I", s) for s in {_SYSTEM: (_USER, _ASSISTANT), _USER: (_ASSISTANT,)}.get(state, ())))
            roles, texts, cost = [], [], 0
            for i, edits in enumerate(path):
                for edit, after in edits:
                    if edit != "D":
                        roles.append(row["roles"][i] if edit == "K" else _ROLES[after])
                        texts.append("" if edit == "I" else row["texts"][i])
                    cost += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (edit in "KR" and row["faults"][i] == "t") * CUT_OFF
            audit = "".join(edit for edits in path for edit, _ in edits)
            yield pa.RecordBatch.from_pylist([row | {"new_roles": roles, "new_texts": texts, "cost": cost, "audit": audit}], schema)


@dataclass(frozen=True)
class RepairedConversations:
    """What ``repair_conversations`` gives."""

    pieces: DataFrame

    def messages(self) -> DataFrame:
        """The repaired messages: ``(conv_id, place, role, text)``; places ascend within a conversation, with gaps."""
        both = F.arrays_zip(F.col("new_roles").alias("role"), F.col("new_texts").alias("text"))
        return self.pieces.select(F.col("conv").alias("conv_id"), "chunk", F.posexplode(both).alias("at", "m")) \
            .select("conv_id", F.struct("chunk", "at").alias("place"), "m.role", "m.text")

    def audits(self) -> DataFrame:
        """One row for each conversation: how many messages of it were blank, duplicate or truncated (the first that holds
        counts), how many turns are missing between the first and last (``gaps``), how many messages follow one of an unfitting role (``illegal``), what the edits cost, and
        the edits in order: K(eep), R(ename the role), D(elete), I(nsert)."""
        before = Window.partitionBy("conv").orderBy("chunk")
        initials = F.transform("roles", lambda role: F.rpad(F.left(role, F.lit(1)), 1, " "))
        joined = F.concat(F.coalesce(F.lag(F.element_at(initials, -1)).over(before), F.lit("")), F.array_join(initials, ""))
        pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.length("joined") - 1, F.lit(1))), lambda i: F.substring("joined", i, 2))
        rows = self.pieces.select(
            "conv", "chunk", "faults", "cost", "audit", "first_turn", "last_turn", joined.alias("joined"),
            (F.col("turns") - F.coalesce((F.lag("last_turn").over(before) == F.col("first_turn")).cast("int"), F.lit(0))).alias("turns"))
        rows = rows.withColumn("illegal", F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au"))))

        def faulty(letter: str) -> Column:
            return F.sum(F.length("faults") - F.length(F.replace("faults", F.lit(letter), F.lit(""))))

        return rows.groupBy(F.col("conv").alias("conv_id")).agg(
            F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
            faulty("b").alias("blank"), faulty("d").alias("duplicate"), faulty("t").alias("truncated"),
            F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "audit"))), lambda p: p["audit"]), "").alias("audit"))

    def checksums(self) -> DataFrame:
        """SHA-256 of every repaired conversation, as lines ``role:text``: ``(conv_id, sha256)``.

        A checksum runs through a conversation from start to end, so one task reads each conversation, a chunk at a time.
        """
        lines = F.array_join(F.zip_with("new_roles", "new_texts", lambda role, text: F.concat(role, F.lit(":"), text)), "\n")
        kind = self.pieces.schema["conv"].dataType
        arrow = to_arrow_type(kind)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, state, empty = None, None, True
            for batch in batches:
                for conv, text, n in zip(*(batch.column(i).to_pylist() for i in range(3))):
                    if state is None or conv != current:
                        if state:
                            yield pa.RecordBatch.from_arrays([pa.array([current], arrow), pa.array([state.hexdigest()])], names=["conv_id", "sha256"])
                        current, state, empty = conv, hashlib.sha256(), True
                    if n:
                        state.update(("" if empty else "\n").encode() + text.encode())
                        empty = False
            if state:
                yield pa.RecordBatch.from_arrays([pa.array([current], arrow), pa.array([state.hexdigest()])], names=["conv_id", "sha256"])

        rows = self.pieces.select("conv", lines.alias("text"), F.size("new_roles").alias("n"), "chunk")
        return rows.repartition("conv").sortWithinPartitions("conv", "chunk").mapInArrow(run, f"conv_id {kind.simpleString()}, sha256 string")


def repair_conversations(messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", chunk_messages: int = CHUNK_MESSAGES) -> RepairedConversations:
    """Give every conversation the form: an optional system message, then pairs of user and assistant.

    Messages are taken by turn, those without a turn first; those with one turn by role, then text. Blank ones and repeats of an earlier role and text go. The
    rest is kept, renamed, deleted or completed by empty messages at the least cost. A NULL role or text counts as one
    space, a NULL ``conv_id`` is a conversation of its own, and only roles' initials (s, u, a) matter. A conversation may end up without any message. Other columns are left out, since
    inserted messages have none.
    """
    def filled(name: str) -> Column:
        return F.coalesce(F.col(f"`{name}`"), F.lit(" "))

    rows = messages.select(F.col(f"`{conv_id}`").alias("conv"), F.col(f"`{turn}`").cast("bigint").alias("turn"), filled(role).alias("role"), filled(text).alias("text"))
    rows = rows.withColumn("key", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    # equal messages can be many, so the last part of the order only spreads them
    order = ["conv", F.asc_nulls_first("turn"), "role", F.left("text", F.lit(40)), "key", "spread"]
    kind = rows.schema["conv"].dataType
    packed = pa.schema([("conv", to_arrow_type(kind)), ("chunk", pa.int64()), ("turns", pa.int64()), ("first_turn", pa.int64()), ("last_turn", pa.int64()),
                        ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())), ("keys", pa.list_(pa.string())), ("faults", pa.string())])
    columns = f"conv {kind.simpleString()}, chunk long, turns long, first_turn long, last_turn long, roles array<string>, texts array<string>, keys array<string>, faults string"
    chunks = staged(rows.withColumn("spread", F.rand(0)).repartitionByRange(*order).sortWithinPartitions(*order).drop("spread").mapInArrow(partial(_pack, packed, chunk_messages), columns))

    chunks = chunks.join(_repeated_later(chunks), "chunk", "left")
    faults = F.array_join(F.transform(F.split("faults", ""), lambda fault, i: F.when(F.array_contains("later", i), "d").otherwise(fault)), "")
    chunks = chunks.withColumn("faults", F.when(F.col("later").isNull(), F.col("faults")).otherwise(faults)).drop("later", "keys")
    guided = chunks.join(_guides(chunks), "chunk", "left").select(
        *chunks.columns, _messages(F.col("roles"), F.col("faults")).alias("messages"), F.coalesce("at_end", F.array(*map(F.lit, AT_END))).alias("at_end"),
        F.coalesce("state", F.lit(_START)).alias("state"), F.coalesce("last", F.lit(True)).alias("last"))
    result = [("conv", to_arrow_type(kind)), ("chunk", pa.int64()), ("turns", pa.int64()), ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("roles", pa.list_(pa.string())),
              ("faults", pa.string()), ("new_roles", pa.list_(pa.string())), ("new_texts", pa.list_(pa.string())), ("cost", pa.int64()), ("audit", pa.string())]
    return RepairedConversations(staged(guided.mapInArrow(
        partial(_edit, pa.schema(result)), f"conv {kind.simpleString()}, chunk long, turns long, first_turn long, last_turn long, roles array<string>, "
        "faults string, new_roles array<string>, new_texts array<string>, cost long, audit string")))
