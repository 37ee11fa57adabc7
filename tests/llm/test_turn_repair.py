"""Repairs of conversations against a search through all edits. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from slicewise.llm import turn_repair

ROWS = "conv_id long, turn long, role string, text string, edit string"
SOUND = re.compile(r"(s?(ua)+)?")


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        words = (text or "").strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append(fault)
    return out


def cheapest(rows):
    """Cost, letters and result of the best edits: edits are tried in order of cost, then letters."""
    found, queue = faults(rows), [(0, "", 0, "", ())]
    done = set()
    while True:
        cost, letters, at, roles, result = heapq.heappop(queue)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, letters, result
        state = (at, roles[-1:], len(roles) == 1)
        best = {(c, s) for c, s, where in done if where == state}
        if best and all(c < cost or (c == cost and s < letters) for c, s in best) or len(letters) > 2 * len(rows) + 3:
            continue  # something better already stands there
        done.add((cost, letters, state))
        steps = [("I", 3, at, role, "") for role in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            extra = 3 if found[at] == "truncated" else 0
            steps.append(("D", 4, at + 1, None, None))
            if found[at] not in ("blank", "duplicate"):
                steps += [("K", extra, at + 1, role, text)] if role else []
                steps += [("R", 3 + extra, at + 1, new, text) for new in ("user", "assistant")]
        for letter, price, then, role, text in steps:
            now = roles + (role[0] if role else "")
            if re.fullmatch(r"s?(ua)*u?", now):
                heapq.heappush(queue, (cost + price, letters + letter, then, now, result + (((role, text),) if role else ())))


def conversations():
    rng = random.Random(3)
    texts = ["Hello there.", "What is it?", "cut off here", "", " \n", None, "Fine!", "Fine! "]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    cases = [[], [(0, "system", "Be kind.")], [(0, "assistant", "Hi.")], [(None, "user", "a."), (5, "assistant", "b.")]]
    for n in range(60):
        cases.append([(t, rng.choice(roles), rng.choice(texts)) for t in range(rng.randint(1, 7))])
    for n in range(30):  # mostly sound, with several turns of one role
        cases.append([(t, ("user", "assistant")[(t + (t > n % 5)) % 2], f"Number {t}.") for t in range(rng.randint(4, 9))])
    return {i: case for i, case in enumerate(cases)}


def test_cheapest_edits(spark):
    cases = conversations()
    rows = [(i, t, role, text, "extra") for i, case in cases.items() for t, role, text in case]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, ROWS)
    got = {r.conv_id: r for r in turn_repair.audit_conversations(frame).collect()}
    assert set(got) == {i for i, case in cases.items() if case}
    for i, r in got.items():
        cost, letters, result = cheapest(cases[i])
        text = "\n".join(f"{role}:{text}" for role, text in result)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, letters, hashlib.sha256(text.encode()).hexdigest()), cases[i]
        found = faults(cases[i])
        assert [r.blank, r.duplicate, r.truncated] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [(role or "")[:1] for _, role, _ in cases[i]]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_long_conversation_is_settled_early():
    rng = random.Random(5)
    rows = [(t, rng.choice(["user", "assistant"]), rng.choice(["Yes.", "no", f"{t}."])) for t in range(3000)]

    def repaired(every):
        repair, out, most = turn_repair.Repair(), [], 0
        for n, row in enumerate(rows, 1):
            repair.add(*row)
            if n % every == 0:
                out += repair.decided()
            most = max(most, len(repair.rows))
        return out + list(repair.decided(end=True)), most

    whole, _ = repaired(10**9)
    parts, waiting = repaired(50)
    assert parts == whole and waiting < 200
    assert SOUND.fullmatch("".join(e[4][0] for e in whole if e[0] != "D"))


def test_hash_collisions_do_no_harm(monkeypatch):
    """With a hash of three values, nearly every comparison meets different beginnings that look alike."""
    cases = [case for case in conversations().values() if case]
    monkeypatch.setattr(turn_repair, "_PRIME", 3)
    for case in cases:
        repair = turn_repair.Repair()
        for row in case:
            repair.add(*row)
        assert "".join(e[0] for e in repair.decided(end=True)) == cheapest(case)[1]


def test_missing_turns_and_empty_table(spark):
    rows = [(1, None, "user", "a.", ""), (1, 3, "assistant", "b.", ""), (1, 7, "user", "c.", ""), (1, 7, "assistant", "d.", "")]
    frame = spark.createDataFrame(rows, ROWS)
    assert turn_repair.audit_conversations(frame).first().gaps == 3
    assert turn_repair.audit_conversations(frame.limit(0)).count() == 0
