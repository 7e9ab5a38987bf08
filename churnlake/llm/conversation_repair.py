"""Cheapest repair of a conversation's turn structure, by precomputed block tables.

A conversation is well formed when it is empty, or an optional system turn is followed
by pairs of a user's and an assistant's turn. Each turn can be kept, given to the other
speaker or deleted, and empty turns can be inserted. What the rest of a conversation
costs depends only on who spoke last, so one vector of four costs describes it.

Less their least value, these vectors take few different forms. For every form and every
block of turns the form before the block and the added cost are computed once, after the
Four-Russians method, and a conversation is then read backward, a block per lookup. The
repair itself is traced forward: each block is expanded backward from the form that
follows it, and of equally cheap steps the one with the least letter is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.llm.staging import shared_folder

SPEAKERS = {"u": "user", "a": "assistant"}
#: Costs of another speaker, a deletion, an insertion, and a truncated turn that stays.
RESPEAK, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Who spoke last: nobody, the system, the user or the assistant; and who may speak next, with the state after.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
FINAL = (0, 3)
#: Kinds of turn: one that must go; or the role's initial, as a capital if truncated. "-" stands for no turn.
KINDS = "-xsuaoSUAO"
BLOCK = 3
FAR = 1 << 20

Form = tuple[int, int, int, int]


def inserted(costs: list[int]) -> list[int]:
    """Costs from each state when turns may be inserted first."""
    for _ in costs:
        costs = [min([c, *(INSERT + costs[to] for who, to in NEXT[state].items() if who in SPEAKERS)]) for state, c in enumerate(costs)]
    return costs


def steps(kind: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, next state) of everything that can be done with a turn."""
    yield "D", DELETE, state
    if kind != "x":
        extra, kind = TRUNCATED * kind.isupper(), kind.lower()
        if kind in NEXT[state]:
            yield "K", extra, NEXT[state][kind]
        for who, to in NEXT[state].items():
            if who in SPEAKERS:
                yield "R", RESPEAK + extra, to


def before_turn(kind: str, after: Form) -> Form:
    """Costs before a turn, from those after it."""
    if kind == "-":
        return after
    return tuple(inserted([min(cost + after[to] for _, cost, to in steps(kind, state)) for state in range(len(NEXT))]))


END: Form = tuple(inserted([0 if state in FINAL else FAR for state in range(len(NEXT))]))


class BlockTables:
    """The form before each block of turns and the cost it adds, for every form that can follow it."""

    def __init__(self) -> None:
        self.forms: list[Form] = [END]
        known = {END: 0}
        before: list[list[int]] = []
        added: list[list[int]] = []
        # A form's turns can bring up new forms, which come later in the same loop.
        for form in self.forms:
            costs = [before_turn(kind, form) for kind in KINDS]
            added.append([min(c) for c in costs])
            forms = [tuple(x - min(c) for x in c) for c in costs]
            for new in forms:
                if new not in known:
                    known[new] = len(self.forms)
                    self.forms.append(new)
            before.append([known[new] for new in forms])
        turn, cost = np.array(before), np.array(added)
        table, total = turn, cost
        for _ in range(BLOCK - 1):
            total = (total[:, :, None] + cost[table]).transpose(0, 2, 1).reshape(len(turn), -1)
            table = turn[table].transpose(0, 2, 1).reshape(len(turn), -1)
        self.before, self.added = table.tolist(), total.tolist()

    def repair(self, kinds: np.ndarray) -> tuple[int, str]:
        """The least cost of repairing turns of these kinds (places in ``KINDS``), and the steps' letters."""
        blocks = np.append(kinds, np.zeros(-len(kinds) % BLOCK, kinds.dtype)).reshape(-1, BLOCK)
        codes = (blocks @ (len(KINDS) ** np.arange(BLOCK - 1, -1, -1))).tolist()
        form, total = 0, 0
        after = np.empty(len(codes), np.int32)
        for i in range(len(codes) - 1, -1, -1):
            after[i] = form
            total += self.added[form][codes[i]]
            form = self.before[form][codes[i]]
        letters, state = [], 0
        total += self.forms[form][0]
        for code, following in zip(codes, after.tolist()):
            text, state = self.traced(code, following, state)
            letters.append(text)
        return total, "".join(letters) + ending(state)

    @lru_cache(maxsize=1 << 16)
    def traced(self, code: int, following: int, state: int) -> tuple[str, int]:
        """The letters of a block's cheapest steps from a state, and the state after them."""
        block = [KINDS[code // len(KINDS) ** k % len(KINDS)] for k in range(BLOCK - 1, -1, -1)]
        costs = [self.forms[following]]
        for kind in reversed(block):
            costs.append(before_turn(kind, costs[-1]))
        letters = ""
        for kind in block:
            here, after = costs.pop(), costs[-1]
            while kind != "-":
                options = [(letter, to, True) for letter, cost, to in steps(kind, state) if cost + after[to] == here[state]]
                options += [("I", to, False) for who, to in NEXT[state].items() if who in SPEAKERS and INSERT + here[to] == here[state]]
                letter, state, used = min(options)
                letters += letter
                if used:
                    break
        return letters, state


def ending(state: int) -> str:
    """Insertions after the last turn."""
    letters = ""
    while state not in FINAL:
        letters, state = letters + "I", next(to for who, to in NEXT[state].items() if who in SPEAKERS)
    return letters


@lru_cache(maxsize=1)
def tables() -> BlockTables:
    """The tables of this Python process; they don't depend on the data."""
    return BlockTables()


def repaired_turns(letters: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """(role, text) of the turns after the steps with these letters."""
    state = 0
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        if letter != "K":
            role = next(SPEAKERS[who] for who in NEXT[state] if who in SPEAKERS)
        state = NEXT[state][role[0]]
        yield role, text


_SPACE = " \t\n\x0b\x0c\r"


def features(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns with what their faults depend on; null roles and texts count as one space."""
    said = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text_col), F.lit(" ")).alias("text"),
    )
    visible = F.rtrim("text", F.lit(_SPACE))
    last: Column = F.right(visible, F.lit(1))
    return said.select(
        "*", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"))).alias("digest"), (visible == "").alias("blank"), F.left("role", F.lit(1)).alias("initial"), last.isin(".", "!", "?").alias("ended")
    )


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
LEGAL = {"su", "ua", "au"}


def audited(turn: np.ndarray, initials: list[str], digests: np.ndarray, blank: np.ndarray, ended: np.ndarray) -> tuple[list[int], str]:
    """The ``COUNTS`` of one conversation, and the letters of its repair; ``turn`` has known numbers only."""
    repeated = np.ones(len(blank), dtype=bool)
    repeated[np.unique(digests, return_index=True)[1]] = False
    repeated &= ~blank
    truncated = ~(blank | repeated | ended)
    spoken = np.array([KINDS.index(i if i and i in "sua" else "o") for i in initials], np.int64)
    cost, letters = tables().repair(np.where(blank | repeated, KINDS.index("x"), spoken + 4 * truncated))
    gaps = int(turn.max()) - int(turn.min()) + 1 - len(np.unique(turn)) if len(turn) else 0
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    return [gaps, int(blank.sum()), int(repeated.sum()), int(truncated.sum()), illegal, cost], letters


def _repaired_file(file: pq.ParquetFile) -> pa.RecordBatch | None:
    """The repair of each conversation in a file of sorted turns, whose texts pass by one batch at a time."""
    facts = file.read(["conv", "turn", "initial", "digest", "blank", "ended"]).combine_chunks()
    if not len(facts):
        return None
    convs = pc.dictionary_encode(facts["conv"].combine_chunks(), null_encoding="encode").indices.to_numpy()
    starts = np.flatnonzero(np.diff(convs, prepend=-1))
    numbered = facts["turn"].is_valid().to_numpy()
    turn = pc.fill_null(facts["turn"], 0).to_numpy()
    initials, digests = facts["initial"].to_pylist(), np.array(facts["digest"].to_pylist(), "S16")
    blank, ended = facts["blank"].to_numpy(), facts["ended"].to_numpy()
    said = ((role, text) for batch in file.iter_batches(4096, columns=["role", "text"]) for role, text in zip(*(c.to_pylist() for c in batch.columns)))
    rows = []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(convs)]):
        own = slice(start, end)
        counts, letters = audited(turn[own][numbered[own]], initials[own], digests[own], blank[own], ended[own])
        content, between = hashlib.sha256(), ""
        for role, text in repaired_turns(letters, said):
            content.update(f"{between}{role}:{text}".encode())
            between = "\n"
        rows.append((*counts, letters, content.hexdigest()))
    columns = dict(zip([*COUNTS, "audit", "repaired_sha256"], map(list, zip(*rows))))
    return pa.RecordBatch.from_pydict({"conv": facts["conv"].combine_chunks().take(pa.array(starts)), **columns})


def repaired(
    turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: the faults found, and the cheapest repair.

    Turns are taken by number, null first, then by role and text. ``gaps`` counts the
    missing numbers between the least and the greatest, ``illegal`` neighbours whose
    roles can't follow each other. A turn is blank, else a duplicate of an earlier one,
    else truncated if it doesn't end in ``.``, ``!`` or ``?``; the first two must go.
    ``audit`` spells the repair: Keep, Respeak, Delete, Insert; ``repaired_sha256`` is
    the hash of its ``role:text`` lines. Null roles and texts count as one space, null
    conversation ids as one conversation. With ``conversations``, every id there is
    returned, also without turns: zeros, no audit and the hash of nothing.

    The hash takes a conversation's turns in order, so one task reads all of them: their
    texts in small batches, and some 50 bytes of facts per turn at once.
    """
    spark = turns.sparkSession
    folder = shared_folder(spark, "sorted-turns")
    ordered = features(turns, conv_col, turn_col, role_col, text_col).repartition("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "role", "text")
    ordered.write.option("maxRecordsPerFile", 0).parquet(folder)
    kind = ordered.schema["conv"].dataType.simpleString()
    paths = [(path,) for path in spark.read.schema(ordered.schema).parquet(folder).inputFiles()]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    if (found := _repaired_file(pq.ParquetFile(source))) is not None:
                        yield found

    schema = f"conv {kind}, " + ", ".join(f"{n} long" for n in COUNTS) + ", audit string, repaired_sha256 string"
    found = spark.createDataFrame(paths, "path string").repartition(max(1, len(paths))).mapInArrow(repair, schema).withColumnRenamed("conv", conv_col)
    if conversations is None:
        return found
    ids = conversations.select(F.col(conv_col).alias("every")).distinct()
    nothing = {**{n: F.coalesce(n, F.lit(0)) for n in COUNTS}, "audit": F.coalesce("audit", F.lit("")), "repaired_sha256": F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest()))}
    return ids.join(found, F.col("every").eqNullSafe(F.col(conv_col)), "left").withColumns(nothing).select(F.col("every").alias(conv_col), *found.columns[1:])
