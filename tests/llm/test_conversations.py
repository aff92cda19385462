"""Conversation audits against a search over all edits.  All turns are made up for the tests."""

import re
from functools import lru_cache

from candlewick.llm import conversations as C

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_audit(turns):
    """Cheapest edits of (role, text) rows by trying them all; ties to the smaller text."""
    seen, faults = set(), []
    for role, text in turns:
        written = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("x" if not written or (role, text) in seen else "t" if written[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, before, inserted):
        options = []
        if i == len(turns):
            if before in ("", "a"):
                options.append((0, ""))
        else:
            cost, rest = best(i + 1, before, 0)
            options.append((cost + 4, "D" + rest))
            if faults[i] != "x":
                extra = 3 if faults[i] else 0
                role = turns[i][0][:1]
                if role == NEXT[before] or (role == "s" and before == ""):
                    cost, rest = best(i + 1, role, 0)
                    options.append((cost + extra, "K" + rest))
                cost, rest = best(i + 1, NEXT[before], 0)
                options.append((cost + extra + 3, "R" + rest))
        if inserted < 3:
            cost, rest = best(i, NEXT[before], inserted + 1)
            options.append((cost + 3, "I" + rest))
        return min(options, default=(10**6, ""))

    return best(0, "", 0)


TALKS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
    2: [(0, "user", "Hi."), (1, "user", "Hi."), (5, "assistant", "And then"), (6, "assistant", "Yes.")],
    3: [(0, "assistant", "First."), (1, "user", "  \n"), (2, "tool", "42."), (2, "tool", "42.")],
    4: [(None, None, None), (3, "user", "Why?"), (4, "system", "Late.")],
    5: [(7, "user", "")],
    6: [(i, ("user", "assistant")[i % 2], f"Turn {i}." if i % 7 else f"Turn {i}") for i in range(300)],
    7: [(i, "user", "Same.") for i in range(40)],
}


def table(spark, talks=TALKS):
    rows = [(conv, *row, "own") for conv, turns in talks.items() for row in turns]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(4)


def clean(turns):
    return [tuple(" " if v is None else v for v in row[1:]) for row in turns]


def test_audits_are_the_cheapest_edits(spark):
    got = {r.conv: r for r in C.audit_conversations(table(spark)).collect()}
    assert set(got) == set(TALKS)
    for conv, turns in TALKS.items():
        assert (got[conv].cost, got[conv].audit) == plain_audit(clean(turns)), conv
    assert tuple(got[2])[1:6] == (3, 0, 1, 1, 2)
    assert tuple(got[3])[1:6] == (0, 1, 1, 0, 2)
    assert (got[4].gaps, got[4].blank, got[7].duplicate) == (0, 1, 39)


def test_repaired_turns_follow_the_grammar(spark):
    turns = table(spark)
    rows = C.repair_conversations(turns, C.audit_conversations(turns)).collect()
    for conv, before in TALKS.items():
        own = sorted((r.turn, r.role, r.text) for r in rows if r.conv == conv)
        assert [r[0] for r in own] == list(range(len(own)))
        assert re.fullmatch("(s?(ua)+)?", "".join(r[1][0] for r in own))
        assert {r[2] for r in own} <= {text for _, text in clean(before)} | {""}
    assert sorted((r.turn, r.role, r.text) for r in rows if r.conv == 1) == TALKS[1]


def test_shared_endings_are_worked_out_once():
    endings = C.Endings()
    for signature in sorted(["uaua", "auaua", "suaua", "xua"], key=lambda s: s[::-1]):
        endings.repair(signature)
    assert endings.steps == len({s[i:] for s in ("uaua", "auaua", "suaua", "xua") for i in range(len(s))})


def test_no_turns_give_no_audits(spark):
    empty = table(spark).where("false")
    assert C.audit_conversations(empty).collect() == []
    assert C.conversation_digests(C.repair_conversations(empty, C.audit_conversations(empty))).collect() == []
