"""Conversation repair against a search through all edits. All chat turns are made up for the tests."""

import random
import re
from itertools import product

from carrinho.llm.conversation_repair import cheapest_audit, repair_conversations, with_digest


def _by_trial(turns, most):
    """(cost, audit) of the cheapest edits with up to ``most`` inserted turns, by trying all of them."""
    found = []

    def go(at, roles, audit, cost, inserts):
        if at == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            found.append((cost, audit))
        if inserts < most:
            for role in "ua":
                go(at, roles + role, audit + "I", cost + 3, inserts + 1)
        if at < len(turns):
            initial, unwanted, truncated = turns[at]
            go(at + 1, roles, audit + "D", cost + 4, inserts)
            if not unwanted:
                go(at + 1, roles + initial, audit + "K", cost + 3 * truncated, inserts)
                for role in "ua":
                    go(at + 1, roles + role, audit + "R", cost + 3 + 3 * truncated, inserts)

    go(0, "", "", 0, 0)
    return min(found)


def test_cheapest_audit_equals_trying_all_edits():
    kinds = [(initial, *marks) for initial in "suat" for marks in [(False, False), (False, True), (True, False)]]
    for length in range(3):
        for turns in product(kinds, repeat=length):
            assert cheapest_audit(list(turns)) == _by_trial(turns, length + 1), turns
    rng = random.Random(5)
    for _ in range(150):
        turns = [rng.choice(kinds) for _ in range(rng.randrange(3, 6))]
        assert cheapest_audit(turns) == _by_trial(turns, 3), turns


def test_long_conversations_take_linear_time():
    turns = [("u", False, False), ("a", False, False)] * 20_000
    assert cheapest_audit(turns) == (0, "K" * 40_000)
    assert cheapest_audit([("u", False, False)] * 6_000)[0] == 3 * 3_000


def test_faults_and_repaired_turns(spark):
    rows = [  # conv_id, turn, role, text
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Why?"), (2, 3, "user", "Why?"), (2, 4, "assistant", "Because"), (2, None, "user", " \n"),
        (3, 5, None, None), (3, 5, "tool", None),
        (None, 1, "assistant", "A."), (None, 2, "user", "B."),
    ]
    damaged = spark.createDataFrame([(*r, "x", "x") for r in rows], "conv_id long, turn long, role string, text string, cost string, turns string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(damaged.repartition(4), ids).collect()}
    faults = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert faults(got[1]) == (0, 0, 0, 0, 0, 0, "KKK")
    assert faults(got[2]) == (2, 1, 1, 1, 2, 11, "DKDK")
    assert faults(got[3]) == (0, 2, 0, 0, 1, 8, "DD")
    assert faults(got[4]) == (0, 0, 0, 0, 0, 0, "")
    assert faults(got[None]) == (0, 0, 0, 0, 0, 6, "IKKI")
    assert [tuple(t) for t in got[2].turns] == [("user", "Why?"), ("assistant", "Because")]
    assert [tuple(t) for t in got[None].turns] == [("user", ""), ("assistant", "A."), ("user", "B."), ("assistant", "")]
    assert len(got) == 5
    digests = {r.conv_id: r.repaired_sha256 for r in with_digest(repair_conversations(damaged, ids)).collect()}
    assert digests[4] == digests[3] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert repair_conversations(damaged.limit(0)).count() == 0
