"""Conversation repair against an exhaustive search over edits."""

import hashlib
import heapq
import random

import pytest

from depotflow.llm import conversations as cv

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string, seen int"


def cheapest(turns):
    """Cost and least initials by Dijkstra over (turns used, last role), extending whole strings."""
    queue = [(0, "", 0, "", ())]
    done = set()
    while queue:
        cost, edits, used, state, out = heapq.heappop(queue)
        if used == len(turns) and state in ("", "a"):
            return cost, edits, out
        if (used, state) in done:
            continue
        done.add((used, state))
        after = "a" if state == "u" else "u"
        name = {"u": "user", "a": "assistant"}[after]
        heapq.heappush(queue, (cost + 3, edits + "I", used, after, (*out, f"{name}:")))
        if used < len(turns):
            role, text, fault = turns[used]
            heapq.heappush(queue, (cost + 4, edits + "D", used + 1, state, out))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + 3 + more, edits + "R", used + 1, after, (*out, f"{name}:{text}")))
                if role[:1] == after or (role[:1] == "s" and state == ""):
                    heapq.heappush(queue, (cost + more, edits + "K", used + 1, role[:1], (*out, f"{role}:{text}")))


def with_faults(rows):
    seen, out = set(), []
    for role, text in rows:
        out.append((role, text, cv.fault_of(text, (role, text) in seen)))
        seen.add((role, text))
    return out


def repaired(rows):
    work, edits = cv.Repair(), []
    for i, (role, text, fault) in enumerate(with_faults(rows)):
        edits += work.take((i, role, text, fault))
    edits += work.finish()
    return "".join(e[1] for e in edits), tuple(f"{e[4]}:{e[5]}" for e in edits if e[1] != "D")


def random_rows(rng, n):
    # made-up turns, many of them faulty
    role = lambda: rng.choice(["user", "assistant", "user", "assistant", "system", "tool"])
    return [(role(), rng.choice(["", " \t", "so.", f"{i}.", f"{i}!", f"{i} and"])) for i in range(n)]


def test_repairs_are_cheapest_and_least():
    rng = random.Random(4)
    for n in [0, 1, 2, 3] * 40 + [7, 20, 60] * 60:
        rows = random_rows(rng, n)
        assert repaired(rows) == cheapest(with_faults(rows))[1:]


def test_settled_edits_leave_early():
    work, most = cv.Repair(), 0
    for i in range(20_000):
        list(work.take((i, ("user", "assistant")[i % 2], f"{i}.", "")))
        most = max(most, len(work.open))
    assert most < 50
    same = cv.Repair()  # two survivors differ from the second turn on
    edits = [e for i in range(20_001) for e in same.take((i, "user", f"{i}.", ""))] + list(same.finish())
    assert "".join(e[1] for e in edits) == "KI" + "KR" * 10_000 and len(same.open) > 10_000


@pytest.mark.parametrize("batch_chars", [50, 4_000_000])
def test_tables_of_conversations(spark, monkeypatch, batch_chars):
    monkeypatch.setattr(cv, "BATCH_CHARS", batch_chars)
    rng = random.Random(5)
    talks = {i: random_rows(rng, i % 9 + 1) for i in range(40)} | {None: [("user", "a."), ("assistant", None)], 41: [(None, "b.")], 42: random_rows(rng, 3000)}
    rows = [(c, t, role, text, "x", 1) for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in cv.summarise(cv.repair(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert set(got) == set(talks)
    for key, talk in talks.items():
        turns = with_faults([(role or " ", " " if text is None else text) for role, text in talk])
        cost, edits, out = cheapest(turns)
        assert (got[key].cost, got[key].audit, got[key].gaps) == (cost, edits, 0)
        assert got[key].repaired_sha256 == hashlib.sha256("\n".join(out).encode()).hexdigest()
        assert got[key].blank == sum(t[2] == "blank" for t in turns)
        assert got[key].illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_gaps_repeated_rows_and_null_numbers(spark):
    rows = [(1, t, "user", f"{t}.", None, None) for t in (None, 2, 2, 5, 9)] + [(2, None, "user", "x.", None, None)]
    got = {r.conv_id: r for r in cv.summarise(cv.repair(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert (got[1].gaps, got[1].duplicate, got[2].gaps) == (5, 1, 0)
    assert cv.summarise(cv.repair(spark.createDataFrame([], SCHEMA))).count() == 0
