"""Conversation repair against a search through all edits. Every turn here is made up for the tests."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

from ripple.llm import conversation_repair
from ripple.llm.conversation_repair import conversation_reports, repaired_turns

SPACE = "\x20\x09-\x0D"


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        words = re.sub(f"[{SPACE}]+$", "", text)
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """Least (cost, letters) over all edits with at most two inserted turns, and the repaired lines."""
    found = faults(rows)
    choices = []
    for (_, role, text), fault in zip(rows, found):
        extra = 5 * (fault == "truncated")
        options = [(2, "D", None)]
        if fault not in ("blank", "duplicate"):
            options += [(extra, "K", (role, text)), (1 + extra, "R", ("user", text)), (1 + extra, "R", ("assistant", text))]
        choices.append(options)
    places = [()] + [(p,) for p in range(len(rows) + 1)] + list(itertools.combinations_with_replacement(range(len(rows) + 1), 2))
    best = None
    for edits in itertools.product(*choices):
        for gaps in places:
            for roles in itertools.product(("user", "assistant"), repeat=len(gaps)):
                inserted = defaultdict(list)
                for gap, role in zip(gaps, roles):
                    inserted[gap].append((5, "I", (role, "")))
                steps = [s for i in range(len(rows) + 1) for s in inserted[i] + list(edits[i:i + 1])]
                lines = [turn for _, _, turn in steps if turn]
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in lines)):
                    option = (sum(c for c, _, _ in steps), "".join(e for _, e, _ in steps), "\n".join(f"{r}:{t}" for r, t in lines))
                    best = min(best or option, option)
    return best


def plain_report(rows):
    rows = sorted([(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows], key=lambda r: (r[0] is not None, r))
    found = faults(rows)
    turns = [t for t, _, _ in rows if t is not None]
    cost, audit, text = cheapest(rows)
    initials = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(found.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_equals_a_search_through_all_edits(spark):
    rng = random.Random(12)
    talks = {0: [(0, "system", "Be kind.")], 1: [(None, None, None), (3, "user", "Hi."), (3, "user", "Hi.")], 2: [(5, "", "x."), (9, "tool", "y. \n")]}
    for key in range(3, 90):
        talks[key] = [(rng.choice([None, *range(6)]), rng.choice(["user", "user", "assistant", "assistant", "system", "other"]),
                       rng.choice(["One.", "Two!", "Three?\n", "cut off", "é\x1c", " \t", ""])) for _ in range(rng.randrange(1, 5))]
    rows = [(k, *r, "n") for k, talk in talks.items() for r in talk]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(4)
    assert {r[0]: tuple(r)[1:] for r in conversation_reports(turns).collect()} == {k: plain_report(t) for k, t in talks.items()}


def test_long_conversation_is_given_out_in_parts():
    rng = random.Random(4)
    talk = conversation_repair._Conversation("long")
    rows = [(i, rng.choice(["user", "assistant"]), f"{i}" + rng.choice([".", ""])) for i in range(5000)]
    early = [r for turn, role, text in rows for r in talk.add(turn, role, text, "" if text[-1] == "." else "truncated")]
    held = len(talk.held)
    out = early + list(talk.end())
    assert held < 600 and [r[1] for r in out if r[1] is not None] == list(range(5000))
    assert re.fullmatch("(ua)+", "".join(r[6][0] for r in out if r[6]))
    whole = conversation_repair._with_inserts({conversation_repair.START: (0, "", (conversation_repair.START, None))})
    for _, role, text in rows:
        whole = conversation_repair._read(whole, role[0], None if text[-1] == "." else "truncated")
    best = min(whole[s][:2] for s in conversation_repair.ACCEPTING if s in whole)
    assert best == (sum(r[5] for r in out), "".join(r[4] for r in out))


def test_no_rows_and_missing_keys(spark):
    turns = spark.createDataFrame([(None, 1, "user", "A."), (None, 2, "assistant", "B.")], "conv_id long, turn long, role string, text string")
    assert [r.edit for r in repaired_turns(turns).collect()] == ["K", "K"]
    assert conversation_reports(turns.limit(0)).count() == 0
