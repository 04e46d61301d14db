"""Conversation repair against a plain search over whole edit lists, on chat turns made up for these tests."""

from __future__ import annotations

import hashlib
import random

from ledgerlens.llm.conversation_repair import apply_repairs, cheapest_repair, plan_repairs, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_best(turns):
    """(cost, audit) by extending every state's best edit list one edit at a time; turns are (initial, fault)."""
    def spread(found):
        for _ in range(3):
            for state, (cost, audit) in list(found.items()):
                following = "a" if state == "u" else "u"
                found[following] = min(found.get(following, (10**9, "")), (cost + 5, audit + "I"))
        return found

    found = spread({"": (0, "")})
    for initial, fault in turns:
        options = []
        for state, (cost, audit) in found.items():
            following = "a" if state == "u" else "u"
            options.append((state, cost + 2, audit + "D"))
            if fault != "unusable":
                more = 5 if fault == "truncated" else 0
                options.append((following, cost + 1 + more, audit + "R"))
                if initial == following or (state == "" and initial == "s"):
                    options.append((initial, cost + more, audit + "K"))
        found = {}
        for state, cost, audit in options:
            found[state] = min(found.get(state, (10**9, "")), (cost, audit))
        found = spread(found)
    return min(found[s] for s in ("", "a") if s in found)


def test_search_equals_a_plain_one():
    rng = random.Random(3)
    for _ in range(3000):
        turns = [(rng.choice("suauax"), rng.choice(["sound"] * 5 + ["unusable", "truncated"])) for _ in range(rng.randrange(11))]
        codes = bytes(3 * "xsua".index(i) + ["sound", "unusable", "truncated"].index(f) for i, f in turns)
        assert cheapest_repair(codes) == plain_best(turns), turns


def test_long_conversations_take_one_pass():
    codes = bytes([3 * 2, 3 * 3 + 2, 3 * 2 + 1, 3 * 3] * 20_000)
    cost, audit = cheapest_repair(codes)
    assert len(audit) - audit.count("I") == len(codes) and 0 < cost <= 2 * len(codes)


def test_faults_edits_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there."), (1, 1, "user", "Hello there."), (1, 3, "assistant", "Hi!"),
        (2, 5, "user", "Where is it?"), (2, 6, "user", "It is here."), (2, None, "user", " \t"),
        (3, 0, None, "Who speaks?"), (3, 1, "assistant", "I do"), (3, 2, "user", None),
        (None, 0, "user", "a?"), (None, 1, "assistant", "b."),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", `a.b` string")
    plans = {r.conv_id: r for r in plan_repairs(table).collect()}
    assert tuple(plans[1])[1:] == (1, 0, 1, 0, 1, 2, "KKDK")
    assert tuple(plans[2])[1:] == (0, 1, 0, 0, 2, 3, "DKR")
    assert (plans[3].blank, plans[3].truncated, plans[3].illegal) == (1, 1, 1)
    assert (plans[None].cost, plans[None].audit) == (0, "KK")
    turns = {}
    for r in sorted(apply_repairs(table, plan_repairs(table)).collect(), key=lambda r: r.position):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert turns[2] == [("user", "Where is it?"), ("assistant", "It is here.")]
    assert turns[1] == [("system", "Be kind."), ("user", "Hello there."), ("assistant", "Hi!")]


def test_report_keeps_ids_without_turns(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a?"), (1, 1, "assistant", "b."), (2, 0, "user", "")], SCHEMA)
    found = {r.conv_id: r for r in repair_report(rows, spark.range(1, 4).withColumnRenamed("id", "conv_id")).collect()}
    assert found[1].repaired_sha256 == hashlib.sha256(b"user:a?\nassistant:b.").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert (found[2].blank, found[2].cost, found[2].audit, found[2].repaired_sha256) == (1, 2, "D", nothing)
    assert tuple(found[3]) == (3, 0, 0, 0, 0, 0, 0, "", nothing)
    assert repair_report(rows.limit(0), rows.limit(0)).count() == 0
