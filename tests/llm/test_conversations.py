import hashlib
import random
import re

import pytest

from quarterline.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, conv string, nth int"
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns, faults):
    """Cost, edits and lines of the best repair, over every output there is."""
    def with_inserts(found):
        for _ in range(2):
            for roles, (cost, edits, lines) in list(found.items()):
                for r, name in NAMES.items():
                    offer(found, roles + r, (cost + 3, edits + "I", (*lines, f"{name}:")))
        return found

    def offer(found, roles, way):
        if re.fullmatch("s?(ua)*u?", roles) and way < found.get(roles, (float("inf"),)):
            found[roles] = way

    found = with_inserts({"": (0, "", ())})
    for (_, role, text), fault in zip(turns, faults):
        after = {}
        for roles, (cost, edits, lines) in found.items():
            offer(after, roles, (cost + 4, edits + "D", lines))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                offer(after, roles + (role[:1] or "-"), (cost + extra, edits + "K", (*lines, f"{role}:{text}")))
                for r, name in NAMES.items():
                    if r != role[:1]:
                        offer(after, roles + r, (cost + extra + 3, edits + "R", (*lines, f"{name}:{text}")))
        found = with_inserts(after)
    return min(way for roles, way in found.items() if re.fullmatch("(s?(ua)+)?", roles))


def fault_of(turns, k):
    _, role, text = turns[k]
    if not text.strip(" \t\n\x0b\f\r"):
        return "blank"
    if (role, text) in [t[1:] for t in turns[:k]]:
        return "duplicate"
    return None if text.strip()[-1] in ".!?" else "truncated"


def test_repairs_match_a_search_over_every_output(spark):
    rng = random.Random(6)
    # Chat turns made up for this test.
    texts = ["Hello.", "How are you?", "And then", "Fine!", " ", None, "é. \n", "Yes.", "No.", "Maybe"]
    chats = {k: [(rng.choice([None, 0, 1, 2, 3, 5, 8]), rng.choice(["system", "user", "assistant", "user", "assistant",
                                                                   "tool", None]), rng.choice(texts))
                 for _ in range(rng.randrange(1, 9))] for k in range(300)}
    chats[None] = [(1, "user", "Hi."), (1, "user", "Hi.")]
    rows = [(k, *turn, "own", 1) for k, turns in chats.items() for turn in turns]
    got = {r["conv_id"]: r for r in
           conversations.summarize_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == set(chats)
    for k, turns in chats.items():
        turns = sorted(((n, role or "", text or "") for n, role, text in turns),
                       key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        faults = [fault_of(turns, i) for i in range(len(turns))]
        cost, edits, lines = cheapest(turns, faults)
        assert (got[k]["cost"], got[k]["audit"]) == (cost, edits)
        assert got[k]["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [got[k][f] for f in conversations.FAULTS] == [faults.count(f) for f in conversations.FAULTS]
        numbers = {t[0] for t in turns} - {None}
        assert got[k]["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_empty_table_has_no_conversations(spark):
    assert conversations.summarize_repairs(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("role", ["ua", "usa", "uaa"])
def test_settled_edits_leave_the_search(role):
    search, settled = conversations.Search(), 0
    for k in range(3000):
        settled += sum(1 for _ in search.read(role[k % len(role)], None, (k, role[k % len(role)], "", None)))
        assert k - settled < 10
