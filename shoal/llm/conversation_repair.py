"""Repair of conversations: the cheapest edits that give every conversation proper turns.

Proper is an optional system turn, then user and assistant in turn, ending with
the assistant; or no turn at all. Turns are written as symbols for their role
and fault. Sequences of symbols that conversations have in common are
compressed by a Re-Pair grammar, and the costs of repairing them are worked out
once per rule of the grammar instead of once per conversation.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.llm.staging import staged

RULES, CANDIDATES = 4096, 2000  # most rules of a grammar; most frequent pairs looked at in each of its rounds
BLANKS = " \t\n\x0b\x0c\r"

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # of leaving a truncated turn in
ROLES = {"u": "user", "a": "assistant"}  # that edits can give

# what the turns so far end with, and what a role makes of it
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
PROPER_ENDS = (START, ASSISTANT)

#: A rope is a string of edits, or a pair of ropes; joined ropes share their parts.
Rope = str | tuple
#: Cheapest edits from each state to each other: (cost, rope), at 4 * from + to; None if there are none.
Transfer = list


def comes_first(a: Rope, b: Rope) -> bool:
    """Whether the letters of ``a`` sort before those of ``b``; parts that they share are skipped whole."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple) or isinstance(y, tuple):
            for part, rest in ((x, left), (y, right)):
                rest += part[::-1] if isinstance(part, tuple) else (part,)
            continue
        n = min(len(x), len(y))
        if x[:n] != y[:n]:
            return x[:n] < y[:n]
        left += [x[n:]] if x[n:] else []
        right += [y[n:]] if y[n:] else []
    return bool(right)


def letters(rope: Rope) -> str:
    found, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, tuple):
            waiting += part[::-1]
        else:
            found.append(part)
    return "".join(found)


def _better(new: tuple[int, Rope], old: tuple[int, Rope] | None) -> bool:
    return old is None or new[0] < old[0] or new[0] == old[0] and comes_first(new[1], old[1])


def then(first: Transfer, second: Transfer) -> Transfer:
    """Min-plus product: the cheapest edits for two sequences in a row."""
    out: Transfer = [None] * 16
    for at, left in enumerate(first):
        if left is None:
            continue
        start, middle = at & 12, at % 4
        for end in range(4):
            right = second[4 * middle + end]
            if right is None:
                continue
            cost, old = left[0] + right[0], out[start + end]
            if old is None or cost <= old[0]:
                new = cost, (left[1], right[1])
                if _better(new, old):
                    out[start + end] = new
    return out


def insertions() -> Transfer:
    """Transfers by inserted turns alone."""
    out: Transfer = [(0, "") if at % 5 == 0 else None for at in range(16)]
    for _ in range(3):  # more would come back to a state
        for at, found in enumerate(list(out)):
            for role in ROLES if found else ():
                end = FOLLOWS[role].get(at % 4)
                if end is not None:
                    new = found[0] + COSTS[INSERT], found[1] + INSERT
                    if _better(new, out[at & 12 | end]):
                        out[at & 12 | end] = new
    return out


def turn_transfer(symbol: str) -> Transfer:
    """Transfers by one turn and insertions before it.

    Symbols are s, u, a and o for turns by role (o is any other), capital ones
    for truncated turns, and x for turns that have to go.
    """
    out: Transfer = [None] * 16
    for at, found in enumerate(insertions()):
        if found is None:
            continue
        moves = [(at % 4, DELETE, COSTS[DELETE])]
        if symbol != "x":
            extra = TRUNCATED_COST * symbol.isupper()
            moves += [(FOLLOWS.get(symbol.lower(), {}).get(at % 4), KEEP, COSTS[KEEP] + extra)]
            moves += [(FOLLOWS[role].get(at % 4), REROLE, COSTS[REROLE] + extra) for role in ROLES]
        for end, letter, cost in moves:
            new = found[0] + cost, found[1] + letter
            if end is not None and _better(new, out[at & 12 | end]):
                out[at & 12 | end] = new
    return out


def compress(symbols: str, rules: dict[str, str], pairs: dict[str, str]) -> str:
    """Replace pairs by their rules' symbols, the oldest rule first; ``pairs`` is ``rules`` turned around."""
    while len(symbols) > 1:
        oldest = min((rules[a + b] for a, b in set(zip(symbols, symbols[1:])) if a + b in rules), default=None)
        if oldest is None:
            break
        symbols = symbols.replace(pairs[oldest], oldest)
    return symbols


class Repairs:
    """Cheapest repairs of sequences, from one transfer matrix per symbol and rule."""

    def __init__(self, rules: dict[str, str]) -> None:
        self._rules, self._pairs = rules, {symbol: pair for pair, symbol in rules.items()}
        self._transfers = {symbol: turn_transfer(symbol) for symbol in "suaoSUAOx"}
        for (a, b), symbol in rules.items():  # a rule's parts are older than it
            self._transfers[symbol] = then(self._transfers[a], self._transfers[b])
        self._last = insertions()

    def cheapest(self, symbols: str) -> tuple[int, str]:
        """(cost, edits) of a conversation."""
        row = [self._transfers[s] for s in compress(symbols, self._rules, self._pairs)] + [self._last]
        while len(row) > 1:  # halves, so that ropes stay flat
            row = [then(*row[k:k + 2]) if k + 1 < len(row) else row[k] for k in range(0, len(row), 2)]
        best = None
        for end in PROPER_ENDS:
            found = row[0][4 * START + end]
            if found is not None and _better(found, best):
                best = found
        return best[0], letters(best[1])


def learn_rules(sequences: DataFrame) -> dict[str, str]:
    """Re-Pair grammar of all ``sequences`` (symbols, n: how many conversations have them): pairs and their new symbols.

    Every round replaces the most frequent pairs that can't overlap each other,
    until no pair occurs twice or there are RULES rules. Sequences stay in
    their tasks; only counts of pairs leave them.
    """
    rules: dict[str, str] = {}

    def counted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = {symbol: pair for pair, symbol in rules.items()}
        for batch in source:
            found: Counter[str] = Counter()
            for symbols, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                symbols = compress(symbols, rules, pairs)
                for a, b in set(zip(symbols, symbols[1:])):
                    found[a + b] += n * symbols.count(a + b)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["pair", "n"])

    while len(rules) < RULES:
        frequent = (sequences.select("symbols", "n").mapInArrow(counted, "pair string, n long").groupBy("pair")
                    .agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair").limit(CANDIDATES).collect())
        firsts, seconds = set(), set()
        for a, b in (row.pair for row in frequent):
            if a not in seconds and b not in firsts and len(rules) < RULES:
                firsts.add(a)
                seconds.add(b)
                rules[a + b] = chr(0x100 + len(rules))
        if not frequent:
            break
    return rules


def _order(text: Column) -> list[Column]:
    """Turns by number, nulls first; those of one number by role and text."""
    return [F.asc_nulls_first("turn"), F.col("role"), text]


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, digest, copy, fault) of every row; texts themselves are not moved.

    fault is the first that holds of: blank (only white space), duplicate (an
    earlier turn of the conversation has the same role and text) and truncated
    (the last visible character is none of ``.!?``); null if none does.
    """
    stripped = F.rtrim("text", F.lit(BLANKS))
    rows = _filled(turns).select("conv_id", "turn", "role", _digest("text").alias("digest"), F.right(stripped, F.lit(1)).alias("last"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    return rows.withColumn("copy", F.row_number().over(same)).select(
        "conv_id", "turn", "role", "digest", "copy",
        F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.col("last").isin(*".!?"), "truncated").alias("fault"))


def describe(turns: DataFrame) -> DataFrame:
    """(conv_id, symbols, gaps, blank, duplicate, truncated, illegal) of every conversation.

    gaps counts the turn numbers missing between the first and the last;
    illegal the neighbours whose roles may not follow each other.
    """
    names = ["conv_id", "symbols", "gaps", "blank", "duplicate", "truncated", "illegal"]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, before, first, last, symbols = (), None, None, None, []
        counts: Counter[str] = Counter()

        def closed() -> tuple:
            gaps = last - first + 1 - counts["numbers"] if first is not None else 0
            return conv, "".join(symbols), gaps, *(counts[n] for n in names[3:])

        for batch in source:
            done = []
            for row, turn, role, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row != conv:
                    if symbols:
                        done.append(closed())
                    conv, before, first, last, symbols = row, None, None, None, []
                    counts.clear()
                if turn is not None and turn != last:
                    first, last = turn if first is None else first, turn
                    counts["numbers"] += 1
                if before is not None and before + role not in ("su", "ua", "au"):
                    counts["illegal"] += 1
                if fault:
                    counts[fault] += 1
                before = role
                symbols.append("x" if fault in ("blank", "duplicate") else role.upper() if fault else role)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)
        if symbols:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(closed(), types, strict=True)], names)

    types = [pa.int64(), pa.string(), *[pa.int64()] * 5]
    initial = F.left("role", F.lit(1))
    ordered = find_faults(turns).repartition("conv_id").sortWithinPartitions("conv_id", *_order(F.col("digest")), "copy")
    return ordered.select(F.col("conv_id").cast("long"), "turn", F.when(initial.isin(*FOLLOWS), initial).otherwise("o"), "fault").mapInArrow(
        batches, "conv_id long, symbols string, " + ", ".join(f"{n} long" for n in names[2:]))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text), with counts of its faults.

    Returns (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit).
    audit has one letter for each edit in order: K keeps a turn, R gives it
    another role, D deletes it, I inserts an empty one. Blank and duplicate turns are
    deleted. Of equally cheap repairs the audit that sorts first is taken.

    Null roles and texts count as one space. Turns of the same number are
    taken by role and text. Rows with a null conv_id are one conversation. One task sees a
    conversation's symbols, one byte a turn; its texts stay where they are.
    """
    described = staged(describe(turns), "conversation-symbols")
    rules = learn_rules(staged(described.groupBy("symbols").agg(F.count(F.lit(1)).alias("n")), "symbol-sequences"))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairs = Repairs(rules)
        for batch in source:
            found = [repairs.cheapest(s) for s in batch.column("symbols").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())],
                [*names, "cost", "audit"])

    names = [c for c in described.columns if c != "symbols"]
    return described.mapInArrow(batches, ", ".join(f"{n} long" for n in names) + ", cost long, audit string")


def _edited(source: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """(conv_id, edit, role, text) of repaired turns, for each batch of audits and the turns that they are about."""
    conv, audit, at, before = None, "", 0, ""

    def given(edit: str, text: str) -> tuple:
        nonlocal before
        before = "a" if before == "u" else "u"
        return conv, edit, ROLES[before], text

    def inserted() -> Iterator[tuple]:
        nonlocal at
        while audit[at:at + 1] == INSERT:
            at += 1
            yield given(INSERT, "")

    for batch in source:
        out = []
        for row, plan, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if plan is not None:
                out += inserted()
                conv, audit, at, before = row, plan, 0, ""
                continue
            out += inserted()
            edit, at = audit[at], at + 1
            if edit == KEEP:
                before = role[0]
                out.append((conv, edit, role, text))
            elif edit == REROLE:
                out.append(given(edit, text))
        yield out
    yield list(inserted())


def _with_audits(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's audit, then its turns in order, as one stream that stays in a partition."""
    none = F.lit(None).cast("string")
    rows = _filled(turns).select("conv_id", "turn", "role", "text", _digest("text").alias("digest"), none.alias("audit"))
    audits = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), none.alias("role"), none.alias("text"),
                          F.lit(None).cast("binary").alias("digest"), "audit")
    return rows.unionByName(audits).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), *_order(F.col("digest"))).select(F.col("conv_id").cast("long"), "audit", "role", "text")


def repair(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, turn, role, text, edit), turns numbered in order within a conversation.

    ``plans`` are those of ``plan_repairs`` for the same turns. The numbers leave gaps.
    """
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for rows in _edited(source):
            if rows:
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(range(number, number + len(rows)), pa.int64()),
                     *(pa.array(columns[k], pa.string()) for k in (2, 3, 1))], ["conv_id", "turn", "role", "text", "edit"])
                number += len(rows)

    return _with_audits(turns, plans).mapInArrow(batches, "conv_id long, turn long, role string, text string, edit string")


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of the repaired ``role:text`` lines; conversations without any are left out.

    A digest needs its texts in order, so one task reads a whole conversation,
    as a stream that only holds a batch at a time.
    """
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for rows in _edited(source):
            done = []
            for row, _, role, text in rows:
                if digest is None or row != conv:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = row, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done])], names)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([digest.hexdigest()])], names)

    names = ["conv_id", "repaired_sha256"]
    return _with_audits(turns, plans).mapInArrow(batches, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """``plan_repairs`` with the digest of each repaired conversation; one without turns left has the empty string's."""
    plans = staged(plan_repairs(turns), "conversation-repairs")
    digests = repaired_digests(turns, plans).withColumnRenamed("conv_id", "_conv")
    return plans.join(digests, plans.conv_id.eqNullSafe(F.col("_conv")), "left").drop("_conv").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
