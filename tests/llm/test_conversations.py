import random
from functools import cache
from hashlib import sha256
from itertools import product

import pytest

from tidemark.llm.conversations import Repair, audit_conversations

SPACE = " \t\n\v\f\r"


def faults(turns):
    """Each turn's fault, the plain way."""
    out = []
    for n, (_, role, text) in enumerate(turns):
        seen = any(t[1:] == (role, text) for t in turns[:n])
        out.append("blank" if not text.strip(SPACE) else "duplicate" if seen else None if text.rstrip(SPACE)[-1] in ".!?" else "truncated")
    return out


def cheapest(turns):
    """(cost, edits, repaired lines) by trying every edit of the remaining turns; edits before others keep their order."""
    bad, names = faults(turns), {"u": "user", "a": "assistant"}

    @cache
    def rest(n, state, inserted=0):
        ways = [(0, "", ())] if n == len(turns) and state in ("", "a") else []
        follow = {"": "su", "s": "u", "u": "a", "a": "u"}[state]
        def way(cost, letter, lines, then):
            if then:
                ways.append((cost + then[0], letter + then[1], lines + then[2]))
        if inserted < 3:
            for r in set(follow) - {"s"}:
                way(3, "I", (names[r] + ":",), rest(n, r, inserted + 1))
        if n < len(turns):
            _, role, text = turns[n]
            way(4, "D", (), rest(n + 1, state))
            if bad[n] not in ("blank", "duplicate"):
                more = 3 * (bad[n] == "truncated")
                if role[:1] and role[0] in follow:
                    way(more, "K", (f"{role}:{text}",), rest(n + 1, role[0]))
                for r in set(follow) - {"s"}:
                    way(3 + more, "R", (f"{names[r]}:{text}",), rest(n + 1, r))
        return min(ways, default=None)
    return rest(0, "")


def expected(turns):
    cost, audit, lines = cheapest(tuple(turns))
    numbers, bad = [t[0] for t in turns if t[0] is not None], faults(turns)
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *map(bad.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest()


def repaired(turns, block):
    repair = Repair(block)
    for (_, role, text), fault in zip(turns, faults(turns)):
        repair.add(role, text, fault)
    return repair.result()


@pytest.mark.parametrize("block", [1, 2, 5, 128])
def test_finds_the_first_of_the_cheapest_repairs(block):
    # Made-up turns: every order of roles up to a length, then random ones with faults.
    cases = [[(n, r, f"text {n}.") for n, r in enumerate(roles)] for k in range(6) for roles in product(("system", "user", "assistant"), repeat=k)]
    r = random.Random(block)
    cases += [[(n, r.choice(["system", "user", "assistant", "tool", ""]), r.choice(["Yes.", "", " ", "cut", f"{n}!", f"so {n}"])) for n in range(r.randrange(40))] for _ in range(150)]
    cases += [[(n, role, f"{n}.") for n, role in enumerate(["user", "user", "assistant", "assistant"] * 12)]]
    for turns in cases:
        cost, audit, lines = cheapest(tuple(turns))
        assert repaired(turns, block) == (cost, audit, sha256("\n".join(lines).encode()).hexdigest()), turns


def test_long_conversation_is_repaired_in_blocks():
    turns = [(n, ["user", "user", "assistant", "assistant"][n % 4], f"{n}.") for n in range(5000)]
    repair = Repair()
    for _, role, text in turns:
        repair.add(role, text, None)
    cost, audit, _ = repair.result()
    assert cost == 7500 and audit == "KIKKIK" * 1250


def test_audits_odd_conversations(spark):
    # Made-up turns with missing values, repeated numbers and texts, gaps, and one very long text.
    r = random.Random(4)
    role = lambda: r.choice(["system", "user", "assistant", "user", "assistant", None])
    text = lambda n: r.choice(["Yes.", "", " \n", "cut", f"{n}! ", None, "é?\v"])
    rows = [(c, r.choice([None, *range(12)]), role(), text(n)) for c in [None, *range(40)] for n in range(r.randrange(1, 14))] + [(50, 1, "user", "x" * 1_000_000)]
    turns = spark.createDataFrame([(*row, 1) for row in rows], "conv_id long, turn long, role string, text string, nth int")
    got = {x[0]: tuple(x)[1:] for x in audit_conversations(turns, turns.select("conv_id").union(spark.sql("select 99L"))).collect()}
    assert set(got) == {None, 50, 99, *range(40)} and got[99] == (0,) * 6 + ("", sha256().hexdigest())
    for key in set(got) - {99}:
        mine = [(t, " " if a is None else a, " " if b is None else b) for c, t, a, b in rows if c == key]
        assert got[key] == expected(sorted(mine, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2].encode()))), key


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert audit_conversations(turns).count() == audit_conversations(turns, turns).count() == 0
