"""Repairs of conversations compared with a search through all lists of edits; all turns are made up."""

import re
import time
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from citymetrics.llm.conversation_repair import BLANK, DUPLICATE, SOUND, TRUNCATED, cheapest_edits, repair_conversations

WHOLE, BEGUN = re.compile("(s?(ua)+)?"), re.compile("s?(ua)*u?")


def all_repairs(initials, faults, most):
    """Every list of edits up to a cost that leaves a whole conversation."""
    found, open_lists = [], [(0, "", 0, "")]
    while open_lists:
        cost, letters, at, roles = open_lists.pop()
        if at == len(initials) and WHOLE.fullmatch(roles):
            found.append((cost, letters))
        steps = [(2, "I", at, roles + r) for r in "ua"]
        if at < len(initials):
            steps.append((3, "D", at + 1, roles))
            if faults[at] not in (BLANK, DUPLICATE):
                extra = int(faults[at] == TRUNCATED)
                steps.append((extra, "K", at + 1, roles + initials[at]))
                steps += [(2 + extra, "R", at + 1, roles + r) for r in "ua"]
        open_lists += [(cost + c, letters + x, a, r) for c, x, a, r in steps if cost + c <= most and BEGUN.fullmatch(r)]
    return found


def test_cheapest_edits_match_exhaustive_search():
    cases = [(initials, [SOUND] * n) for n in range(4) for initials in product("suax", repeat=n)]
    rng = np.random.default_rng(1)
    for _ in range(1500):
        n = rng.integers(1, 8)
        cases.append((rng.choice(list("suuaax"), n), list(rng.choice([SOUND, SOUND, TRUNCATED, BLANK, DUPLICATE], n))))
    for initials, faults in cases:
        initials = "".join(initials)
        cost, audit = cheapest_edits(initials, faults)
        assert (cost, audit) == min(all_repairs(initials, faults, cost)), (initials, faults)


@pytest.mark.parametrize("pattern", ["ua", "u", "a", "uua", "x", "uxa", "s", "usaa"])
def test_search_grows_with_the_length_of_a_conversation(pattern):
    started = time.process_time()
    cost, audit = cheapest_edits((pattern * 20_000)[:20_000], [SOUND] * 20_000)
    assert len(audit) >= 20_000 and time.process_time() - started < 10


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 4, "user", "Again"), (1, 4, "user", "Again"),
        (2, None, None, None), (2, 3, "system", "Be brief."), (2, 5, "user", "Why?"), (2, 6, "user", "Because."),
        (None, 1, "assistant", "é."), (3, None, "", "\t"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("audit", F.lit("x"))
    got = {r["conv_id"]: r for r in repair_conversations(table).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [("user", "Hi."), ("assistant", "Hello.")]
    assert (got[1]["audit"], got[1]["cost"], got[1]["duplicate"], got[1]["truncated"], got[1]["gaps"]) == ("KKDD", 6, 1, 1, 2)
    assert (got[2]["audit"], got[2]["cost"], got[2]["blank"], got[2]["illegal"], got[2]["gaps"]) == ("DKKR", 5, 1, 2, 1)
    assert [tuple(t) for t in got[None]["turns"]] == [("user", ""), ("assistant", "é.")]
    assert (got[3]["audit"], got[3]["turns"], got[3]["gaps"]) == ("D", [], 0)
    assert repair_conversations(table.limit(0)).count() == 0
