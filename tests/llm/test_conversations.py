"""Conversation repair against a search through all edits, with hashes that collide and odd rows."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from archivescan.llm.conversations import Audit, Edits, audit_conversations, conversation_digests, repair_summary, repaired_turns

GRAMMAR = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Best first over all edit lists, whole strings compared: cost, audit and repaired lines."""
    found, queue = faults(rows), [(0, "", 0, ())]
    best = None
    while queue:
        cost, audit, at, lines = heapq.heappop(queue)
        if best and cost > best[0]:
            break
        roles = "".join(line[:1] or " " for line in lines)
        if at == len(rows) and GRAMMAR.fullmatch(roles):
            best = min(best or (cost, audit, lines), (cost, audit, lines))
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in ("user", "assistant"):
            if audit[-2:] != "II":
                heapq.heappush(queue, (cost + 5, audit + "I", at, (*lines, f"{role}:")))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, lines))
            if found[at] not in ("blank", "duplicate"):
                extra = 5 if found[at] else 0
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, (*lines, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, (*lines, f"{other}:{text}")))
    return best


def invented(chance):
    """A made-up conversation with faults."""
    return [(chance.choice(["user", "assistant", "system", "user", "assistant", " ", ""]),
             chance.choice(["Fine.", "Cut", " ", "", "So?\n", f"Turn {chance.random()}!"])) for _ in range(chance.randrange(1, 7))]


@pytest.mark.parametrize("prime", [(1 << 61) - 1, 3])
def test_audits_equal_a_search_through_all_edits(prime):
    chance = random.Random(5)
    for _ in range(250):
        rows = invented(chance)
        audit = Audit(prime)
        for at, (role, text) in enumerate(rows):
            audit.add(at, role, text)
        found = audit.result()
        assert (found["cost"], found["audit"]) == cheapest(rows)[:2], rows


@pytest.mark.parametrize("prime", [(1 << 61) - 1, 2])
def test_edit_lists_compare_as_strings(prime):
    chance, lists = random.Random(1), [Edits()]
    for _ in range(300):
        lists.append(Edits(chance.choice("KD"), chance.choice(lists[-9:]), prime))
    for _ in range(2000):
        one, two = chance.choice(lists), chance.choice(lists)
        assert (one < two) == (str(one) < str(two))


def test_tables_of_conversations(spark):
    chance = random.Random(9)
    groups = {i if i else None: [(chance.choice([None, 0, 1, 2, 3, 7]), *row) for row in invented(chance)] for i in range(80)}
    # A long conversation that lacks a turn near its start.
    groups[500] = [(at, "assistant" if at % 2 else "user", f"Turn {at}.") for at in range(3001) if at != 4]
    rows = [(i, turn, role if role != " " else None, text if text != " " else None, "clash")
            for i, turns in groups.items() for turn, role, text in turns]
    chance.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    audits = audit_conversations(table)
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(repaired_turns(table, audits)).collect()}
    found = {r.conv_id: r for r in audits.collect()}
    assert set(found) == set(groups)
    for i, turns in groups.items():
        turns = sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        own, plain = found[i], [row[1:] for row in turns]
        known = [turn for turn, *_ in turns if turn is not None]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(plain, plain[1:])]
        assert own.gaps == (max(known) - min(known) + 1 - len(set(known)) if known else 0)
        assert own.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert [own.blank, own.duplicate, own.truncated] == [faults(plain).count(name) for name in ("blank", "duplicate", "truncated")]
        if i != 500:
            cost, audit, lines = cheapest(plain)
            assert (own.cost, own.audit) == (cost, audit)
            assert digests.get(i) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
    summary = {r.conv_id: r for r in repair_summary(table).collect()}
    assert {i: (r.audit, r.repaired_sha256) for i, r in summary.items()} == {
        i: (found[i].audit, digests.get(i, hashlib.sha256().hexdigest())) for i in groups}
    # Turns 3 and 5 are both the assistant's and turn 3000 has no answer.
    assert (found[500].cost, found[500].audit[:6], found[500].audit[-3:]) == (4, "KKKDKK", "KKD")


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    audits = audit_conversations(empty)
    assert audits.count() == 0 and conversation_digests(repaired_turns(empty, audits)).count() == 0
    assert repair_summary(empty).count() == 0
