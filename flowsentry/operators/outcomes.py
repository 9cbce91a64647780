"""Where each key's session ends, by composing transitions instead of tracing rows.

A session has few possible states (see ``sessions`` for the rules), so what a
run of rows does to it is a small table from the state before to the state
after, and tables combine in any grouping. Rows are sorted by key and order
across range partitions, which cuts a busy key into several runs. Each task
reduces its runs to tables in one pass, and a short fold per key joins them:
only one row per key and partition is left by then.

A state is one byte and a table is a byte string, so a step from all states at
once is ``bytes.translate``. Clean rows between alerts are one step, and a run
that is blocked from every state needs no further steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.operators.sessions import CRITICAL_RANK, MAX_STRIKES, RECOVERY_ROWS

#: All states as (name, strikes, clean rows since the last alert); the open ones come first.
OPEN = [("NORMAL", 0, 0), *(("SUSPICIOUS", k, r) for k in range(1, MAX_STRIKES) for r in range(RECOVERY_ROWS))]
BLOCKED = [("BLOCKED", k, 0) for k in range(MAX_STRIKES + 1)]
STATES = OPEN + BLOCKED
CLEAN, ALERT, CRITICAL = 0, 1, 2

OUTCOME = "struct<to:int,at:bigint,attacks:bigint,normals:bigint>"


def step(state: tuple[str, int, int], kind: int) -> tuple[str, int, int]:
    """The state after one row."""
    name, strikes, streak = state
    if name == "BLOCKED" or (name == "NORMAL" and kind == CLEAN):
        return state
    if kind == CRITICAL:
        return "BLOCKED", strikes, 0
    if kind == ALERT:
        return ("BLOCKED" if strikes + 1 == MAX_STRIKES else "SUSPICIOUS"), strikes + 1, 0
    return OPEN[0] if streak + 1 == RECOVERY_ROWS else (name, strikes, streak + 1)


def transitions(kind: int) -> bytes:
    """The table of one row of a kind, as ``bytes.translate`` takes it."""
    return bytes(STATES.index(step(s, kind)) for s in STATES).ljust(256, b"\0")


class Run:
    """One key's consecutive rows: states reached from each state in `starts`, and where each start was blocked."""

    def __init__(self, key: str, first: int, starts: bytes) -> None:
        self.key, self.first, self.now = key, first, starts
        self.n = self.clean = self.attacks = self.normals = 0
        self.blocked: dict[int, tuple[int, int, int]] = {}

    def add(self, order: np.ndarray, kinds: np.ndarray, attack: np.ndarray, tables: list[bytes], gaps: list[bytes]) -> None:
        """Follow the next rows. `attack` is 1 for an attack, 0 for a normal row and -1 for neither."""
        attacks, normals = np.cumsum(attack == 1), np.cumsum(attack == 0)
        before = -1 - self.clean
        for i in np.flatnonzero(kinds).tolist() if len(self.blocked) < len(self.now) else ():
            self.now = self.now.translate(gaps[min(i - before - 1, RECOVERY_ROWS)]).translate(tables[kinds[i]])
            before = i
            for s, state in enumerate(self.now):
                if state >= len(OPEN) and s not in self.blocked:
                    self.blocked[s] = int(order[i]), self.attacks + int(attacks[i]), self.normals + int(normals[i])
            if len(self.blocked) == len(self.now):
                break
        self.clean = len(kinds) - 1 - before
        self.n, self.attacks, self.normals = self.n + len(kinds), self.attacks + int(attacks[-1]), self.normals + int(normals[-1])

    def row(self, gaps: list[bytes]) -> dict:
        ends = self.now.translate(gaps[min(self.clean, RECOVERY_ROWS)])
        made = [{"to": e, "at": None, "attacks": 0, "normals": 0} for e in ends]
        for s, (at, attacks, normals) in self.blocked.items():
            made[s] |= {"at": at, "attacks": self.attacks - attacks, "normals": self.normals - normals}
        return {"key": self.key, "first": self.first, "n": self.n, "attacks": self.attacks, "normals": self.normals, "outcomes": made}


def session_runs(df: DataFrame, key: str, order: str, rank: str, attack: Column | None = None, resumed: bool = False) -> DataFrame:
    """Per key and partition: first order value, rows, attacks, normal rows, and the outcome from each open state.

    An outcome is the state reached, where it was blocked, and the attacks and
    normal rows after that row. Only a partition's first key may have begun
    before it, so other runs begin NORMAL, unless all sessions are `resumed`.
    """
    kind = F.when(F.col(rank).isNull(), CLEAN).when(F.col(rank) >= CRITICAL_RANK, CRITICAL).otherwise(ALERT)
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(order).cast("bigint").alias("order"), kind.cast("tinyint").alias("kind"),
                                                   F.coalesce((F.lit(None) if attack is None else attack).cast("tinyint"), F.lit(-1).cast("tinyint")).alias("attack"))
    every = bytes(range(len(OPEN)))
    result = f"key string, first bigint, n bigint, attacks bigint, normals bigint, outcomes array<{OUTCOME}>"

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [transitions(k) for k in (CLEAN, ALERT, CRITICAL)]
        gaps = [bytes(range(256))]
        for _ in range(RECOVERY_ROWS):
            gaps.append(gaps[-1].translate(tables[CLEAN]))
        run, done = None, []
        for batch in batches:
            keys = batch.column("key").dictionary_encode()
            codes, names = keys.indices.to_numpy(), keys.dictionary.to_pylist()
            values = [batch.column(c).to_numpy() for c in ("order", "kind", "attack")]
            cuts = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), len(codes)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                name = names[codes[start]]
                if run is None or run.key != name:
                    starts = every if resumed or run is None else every[:1]
                    done += [run.row(gaps)] if run else []
                    run = Run(name, int(values[0][start]), starts)
                run.add(*(v[start:end] for v in values), tables, gaps)
            if len(done) > 5000:
                yield pa.RecordBatch.from_pylist(done, kind_of)
                done = []
        if run:
            yield pa.RecordBatch.from_pylist([*done, run.row(gaps)], kind_of)

    outcome = pa.struct([("to", pa.int32()), ("at", pa.int64()), ("attacks", pa.int64()), ("normals", pa.int64())])
    kind_of = pa.schema([("key", pa.string()), *((c, pa.int64()) for c in ("first", "n", "attacks", "normals")), ("outcomes", pa.list_(outcome))])
    return rows.repartitionByRange("key", "order").sortWithinPartitions("key", "order").mapInArrow(reduce, result)


def session_outcomes(runs: DataFrame, key: str, start: Column | None = None) -> DataFrame:
    """Per key: state, strikes and steps after its last row, `code` (the state's number), blocked_at (order value of the first
    BLOCKED row), its attacks, and the attacks and normal rows that came after it was blocked.

    `start` is an aggregate that gives the number of the state before the first run, by default NORMAL.
    """
    first = F.struct((F.lit(0) if start is None else start).cast("int").alias("to"), F.lit(None).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("attacks"), F.lit(0).cast("bigint").alias("normals"))
    after = lambda now, r: F.when(now["to"] >= len(OPEN), F.struct(
        now["to"].alias("to"), now["at"].alias("at"), (now["attacks"] + r["attacks"]).alias("attacks"), (now["normals"] + r["normals"]).alias("normals"))
    ).otherwise(F.get(r["outcomes"], now["to"]))
    ordered = runs.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("first", "attacks", "normals", "outcomes"))).alias("runs"),
                                      first.alias("start"), F.sum("n").alias("steps"), F.sum("attacks").alias("attacks"))
    found = ordered.select("key", "steps", "attacks", F.aggregate("runs", F.col("start"), after).alias("end"))
    listed = lambda i: F.get(F.array(*[F.lit(s[i]) for s in STATES]), F.col("end.to"))
    return found.select(F.col("key").alias(key), listed(0).alias("state"), listed(1).alias("strikes"), "steps", F.col("end.to").alias("code"),
                        F.col("end.at").alias("blocked_at"), "attacks", F.col("end.attacks").alias("attacks_stopped"), F.col("end.normals").alias("normal_stopped"))


def final_sessions(df: DataFrame, key: str, order: str, rank: str, attack: Column | None = None) -> DataFrame:
    """The outcome of every key's session, as ``session_outcomes`` gives it, with rows taken in ascending `order`."""
    return session_outcomes(session_runs(df, key, order, rank, attack), key)
