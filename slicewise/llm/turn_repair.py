"""Repairing the structure of conversations with the fewest, cheapest edits.

A sound conversation has an optional system turn, then user and assistant in
turn, starting with the user and ending with the assistant. Each row is kept
(K), given another role (R) or deleted (D), and missing turns are inserted (I).
A dynamic program finds the cheapest edits, of equally cheap ones those whose
letters come first in the alphabet.

For each way a conversation can stand (:data:`NEXT`), only the best edits so
far are held. They share their beginnings: an edit is a node linked to the
one before it. To compare two long lists of edits, each node also has one far
link and a rolling hash of all letters up to it, by which the first difference
is found in logarithmic time. What all remaining lists agree on is written
out early, so a long conversation needn't fit in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3
#: Where a role's first letter leads: from the start (0), after the system turn (1), the user (2) or the assistant (3).
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The turn that may follow, for edits that choose a role.
FOLLOWING = {0: "user", 1: "user", 2: "assistant", 3: "user"}
COMPLETE = (0, 3)
#: Rows and characters that wait for a decision before the lists are searched for their common beginning.
WAITING_ROWS, WAITING_CHARACTERS = 256, 1 << 22
OUTPUT_ROWS = 4096
_PRIME = (1 << 61) - 1
_LAST = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")

TRAIL = "conv_id long, edit string, fault string, turn long, old_role string, role string, text string"
_TRAIL = pa.schema(
    [("conv_id", pa.int64()), ("edit", pa.string()), ("fault", pa.string()), ("turn", pa.int64())]
    + [(c, pa.string()) for c in ("old_role", "role", "text")]
)
AUDIT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


class Edit:
    """One edit, linked to the edits before it."""

    __slots__ = ("before", "far", "depth", "letter", "role", "hash")

    def __init__(self, before: Edit | None, letter: str, role: str | None):
        self.before, self.letter, self.role = before, letter, role
        if before is None:
            self.depth, self.hash, self.far = 0, 0, self
            return
        self.depth = before.depth + 1
        self.hash = (before.hash * 257 + ord(letter)) % _PRIME
        # Far links double in length as links of the same length meet, as in a skew binary number.
        far = before.far
        self.far = far.far if before.depth - far.depth == far.depth - far.far.depth else before


def _letters(edit: Edit) -> Iterator[str]:
    while edit.before is not None:
        yield edit.letter
        edit = edit.before


def _parting(a: Edit, b: Edit) -> tuple[Edit, Edit]:
    """The first edits in which ``a`` and ``b``, of one depth, differ by their hashes."""
    while a.before.hash != b.before.hash:
        a, b = (a.far, b.far) if a.far.hash != b.far.hash else (a.before, b.before)
    return a, b


def _at_depth(edit: Edit, depth: int) -> Edit:
    while edit.depth > depth:
        edit = edit.far if edit.far.depth >= depth else edit.before
    return edit


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the letters up to ``a`` sort before those up to ``b``.

    Both must cost the same and cover the same rows; neither then begins with
    the other, as more edits would cost more.
    """
    depth = min(a.depth, b.depth)
    low, high = _parting(_at_depth(a, depth), _at_depth(b, depth))
    if low.before is not high.before and any(x != y for x, y in zip(_letters(low.before), _letters(high.before), strict=True)):
        return [*_letters(a)][::-1] < [*_letters(b)][::-1]  # two different beginnings with one hash
    return low.letter < high.letter


class Repair:
    """The cheapest edits of one conversation, whose rows are added in order."""

    def __init__(self):
        self.best = {0: (0, Edit(None, "", None))}
        self.rows: list[tuple] = []
        self.characters = 0
        self.seen: set[bytes] = set()

    def _offer(self, best: dict, state: int, cost: int, before: Edit, letter: str, role: str | None) -> bool:
        known = best.get(state)
        if known is not None and known[0] < cost:
            return False
        edit = Edit(before, letter, role)
        if known is not None and known[0] == cost and not comes_first(edit, known[1]):
            return False
        best[state] = cost, edit
        return True

    def _insert(self, best: dict) -> None:
        """Let turns be inserted behind the edits so far, where that is the cheapest way to a state."""
        for state in sorted(best, key=lambda s: best[s][0]):
            while True:
                cost, edit = best[state]
                role = FOLLOWING[state]
                state = NEXT[state, role[0]]
                if state in best and best[state][0] < cost + COSTS["I"]:
                    break
                if not self._offer(best, state, cost + COSTS["I"], edit, "I", role):
                    break

    def fault(self, role: str | None, text: str | None) -> str | None:
        last = _LAST.search(text or "")
        if last is None:
            return "blank"
        key = hashlib.blake2b(f"{len(role or '')}:{role}{text}".encode(errors="surrogatepass"), digest_size=16).digest()
        if key in self.seen:
            return "duplicate"
        self.seen.add(key)
        return None if last[0] in ".!?" else "truncated"

    def add(self, turn: int | None, role: str | None, text: str | None) -> None:
        fault = self.fault(role, text)
        if not self.rows:
            self._insert(self.best)
        kept = TRUNCATED_COST if fault == "truncated" else 0
        best: dict[int, tuple[int, Edit]] = {}
        for state, (cost, edit) in self.best.items():
            self._offer(best, state, cost + COSTS["D"], edit, "D", None)
            if fault not in ("blank", "duplicate"):
                if role and (follows := NEXT.get((state, role[0]))) is not None:
                    self._offer(best, follows, cost + kept + COSTS["K"], edit, "K", role)
                chosen = FOLLOWING[state]
                self._offer(best, NEXT[state, chosen[0]], cost + kept + COSTS["R"], edit, "R", chosen)
        self._insert(best)
        # What can follow the start or a system turn can follow the assistant too, at most with one more deletion.
        for state, more in ((0, COSTS["D"]), (1, 0)):
            if state in best and 3 in best and best[3][0] + more < best[state][0]:
                del best[state]
        self.best = best
        self.rows.append((fault, turn, role, text))
        self.characters += len(text or "")

    def decided(self, end: bool = False) -> Iterator[tuple]:
        """Edits that no further row can change, as rows of :data:`TRAIL` without the id; all of them at the ``end``."""
        if end:
            complete = [self.best[s] for s in COMPLETE if s in self.best]
            common = complete[0][1]
            for cost, edit in complete[1:]:
                if cost < complete[0][0] or cost == complete[0][0] and comes_first(edit, common):
                    common = edit
        else:
            heads = [edit for _, edit in self.best.values()]
            depth = min(edit.depth for edit in heads)
            common, *others = (_at_depth(edit, depth) for edit in heads)
            for other in others:
                other = _at_depth(other, common.depth)
                while common is not other:
                    common, other = (common.far, other.far) if common.far is not other.far else (common.before, other.before)
        path, edit = [], common
        while edit.before is not None:
            path.append(edit)
            edit = edit.before
        used = 0
        for edit in reversed(path):
            if edit.letter == "I":
                yield "I", None, None, None, edit.role, ""
            else:
                fault, turn, role, text = self.rows[used]
                yield edit.letter, fault, turn, role, edit.role, text
                used += 1
        for edit in path:  # nothing needs these any more, but for the few that far links lead to
            edit.before = None
        self.characters -= sum(len(row[3] or "") for row in self.rows[:used])
        del self.rows[:used]


def _trail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, repair, out = None, None, []

    def settle(end: bool) -> None:
        out.extend((current, *edit) for edit in repair.decided(end))

    def flush() -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else [[] for _ in _TRAIL]
        batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _TRAIL, strict=True)], schema=_TRAIL)
        out.clear()
        return batch

    for batch in batches:
        for conv_id, turn, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if repair is None or conv_id != current:
                if repair is not None:
                    settle(end=True)
                current, repair, limit = conv_id, Repair(), WAITING_ROWS
            repair.add(turn, role, text)
            if len(repair.rows) >= limit or repair.characters >= WAITING_CHARACTERS:
                settle(end=False)
                limit = max(WAITING_ROWS, 2 * len(repair.rows))
            if len(out) >= OUTPUT_ROWS:
                yield flush()
    if repair is not None:
        settle(end=True)
    yield flush()


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The edits that make every conversation of ``rows`` (``conv_id, turn, role, text``) sound, in order.

    Returns one row per edit: ``conv_id, edit`` (K, R, D or I), ``fault`` (blank,
    duplicate or truncated; the first that applies), ``turn`` and ``old_role`` as
    they were, ``role`` (null if deleted) and ``text``. The repaired conversation
    is what isn't deleted. Rows come by turn, null first, then role and text. A
    null text is blank; a null or empty role fits nowhere. Rows without an id
    form one conversation. Other columns are not read.
    """
    read = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return read.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_trail, TRAIL)


class _Summary:
    """What one conversation's edits add up to."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.faults, self.letters = conv_id, dict.fromkeys(("blank", "duplicate", "truncated"), 0), []
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.hash, self.glue = hashlib.sha256(), ""

    def add(self, edit: str, fault: str | None, turn: int | None, old_role: str | None, role: str | None, text: str | None) -> None:
        self.letters.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.turns += 1
                self.first, self.last = turn if self.first is None else self.first, turn
            initial = (old_role or "")[:1]
            self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
            self.role = initial
        if edit != "D":
            self.hash.update(f"{self.glue}{role}:{text}".encode())
            self.glue = "\n"

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.hash.hexdigest()


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in AUDIT.split(", ")]
    kinds = [pa.string() if c.endswith("string") else pa.int64() for c in AUDIT.split(", ")]
    summary = None
    for batch in batches:
        done = []
        for conv_id, *edit in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if summary is None or conv_id != summary.conv_id:
                if summary is not None:
                    done.append(summary.row())
                summary = _Summary(conv_id)
            summary.add(*edit)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)
    if summary is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(summary.row(), kinds, strict=True)], names)


def audit_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows``: its faults and the edits of :func:`repair_conversations` in short.

    ``gaps`` are missing turn numbers; ``blank, duplicate, truncated`` count
    faulty rows and ``illegal`` neighbours whose roles can't follow each other;
    ``cost`` and ``audit`` are the edits' price and letters, and
    ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.
    """
    # The edits of a conversation leave one task in order and are added up right there.
    return repair_conversations(rows).mapInArrow(_audits, AUDIT)
