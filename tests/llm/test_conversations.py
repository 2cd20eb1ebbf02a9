"""Operators on conversations against brute force. All chat turns are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import numpy as np

from starbrew.llm import conversation_repair, prefix_trie

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "": None}
SCHEMA = "conv_id long, turn long, role string, text string, audit int"


def _faults(rows):
    seen, found = set(), []
    for role, text in rows:
        words = (text or "").strip(" \t\n\x0b\x0c\r")
        key = (role or "", text or "")
        found.append("blank" if not words else "duplicate" if key in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add(key)
    return found


def _cheapest(rows):
    """Every way to keep, change or delete each row, with up to two insertions before and after it."""
    faults, best = _faults(rows), None
    gaps = ["", "u", "a", "ua", "au"]
    options = [["D"] + ["Ru", "Ra", "K"] * (f not in ("blank", "duplicate")) for f in faults]
    for edits in product(*options):
        for inserted in product(gaps, repeat=len(rows) + 1):
            cost, audit, roles = 5 * len(inserted[0]), "I" * len(inserted[0]), inserted[0]
            for (role, _), fault, edit, more in zip(rows, faults, edits, inserted[1:]):
                cost += {"D": 2, "K": 0}.get(edit, 1) + (5 if fault == "truncated" and edit != "D" else 0) + 5 * len(more)
                audit += edit[0] + "I" * len(more)
                roles += {"D": "", "K": (role or "-")[0]}.get(edit, edit[1:]) + more
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best or (cost, audit), (cost, audit))
    return best


def test_repair_is_the_cheapest_of_all(spark):
    rng, rows, wanted = random.Random(5), [], {}
    for conv in range(60):
        turns = [(ROLES[rng.choice("suuaat" + "u")], rng.choice(["Yes.", "No!", "Well", "Why?", " ", f"Case {conv}."])) for _ in range(conv % 4)]
        rows += [(conv, turn * 2, role, text, 1) for turn, (role, text) in enumerate(turns)]
        wanted[conv] = (*(_faults(turns).count(f) for f in ("blank", "duplicate", "truncated")), *_cheapest(turns))
    ids = spark.range(60).withColumnRenamed("id", "conv_id")
    found, repaired = conversation_repair.repair(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    got = {r.conv_id: (r.blank, r.duplicate, r.truncated, r.cost, r.audit) for r in found.collect()}
    assert got == wanted
    turns = {}
    for r in repaired.orderBy("conv_id", "turn").collect():
        turns.setdefault(r.conv_id, []).append(r)
    for conv, own in turns.items():
        assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in own))
        assert [r.turn for r in own] == list(range(len(own)))
        assert "".join(r.edit for r in own) == wanted[conv][-1].replace("D", "")
    assert turns.keys() == {c for c, w in wanted.items() if w[-1].strip("D")}


def test_repair_of_odd_rows(spark):
    rows = [(None, None, None, None, 1), (1, 1, "user", "a" * 100_000 + ".", 1), (1, None, "system", "Rules.", 1), (1, 9, "assistant", "Ünï 漢字?", 1)]
    rows += [(2, t // 2, ("user", "assistant")[t % 2], f"Turn {t}.", 1) for t in range(5000)]
    found, repaired = conversation_repair.repair(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: r for r in found.collect()}
    assert (got[None].audit, got[None].blank, got[None].gaps) == ("D", 1, 0)
    assert (got[1].audit, got[1].cost, got[1].gaps, got[1].illegal) == ("KKK", 0, 7, 0)
    # Within a turn the assistant comes first, so all pairs but the outer rows are in disorder.
    assert len(got[2].audit) >= 5000 and got[2].gaps == 0
    assert repaired.where("conv_id = 1").count() == 3
    found, repaired = conversation_repair.repair(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and repaired.count() == 0


def test_parentheses_find_their_partners():
    rng = random.Random(2)
    for n in (1, 2, 31, 200, 3000):
        opened, closed, depth = [], [], 0
        while sum(opened) < n:
            opened.append(rng.randint(1, rng.choice([2, 90])))
            depth += opened[-1]
            closed.append(rng.randint(1, depth - 1) if depth > 1 and sum(opened) < n else depth)
            depth -= closed[-1]
            if not depth:
                break
        tree = prefix_trie.Parentheses(np.array(opened), np.array(closed))
        waiting, partner = [], {}
        for i, bit in enumerate(tree.bits):
            if bit:
                waiting.append(i)
            else:
                partner[waiting.pop()] = i
        assert tree.find_close(tree.opens).tolist() == [partner[i] for i in tree.opens]


def _nodes(paths):
    """Members, children, leaves and savings of every beginning of the paths."""
    members = Counter(path[:d] for path in paths.values() for d in range(len(path) + 1))
    children = Counter(p[:-1] for p in members if p)
    out = []
    for top, n in members.items():
        below = [p for p in members if p[: len(top)] == top]
        saved = sum((members[p] - 1) * len(p[-1]) for p in below if p)
        smallest = min(c for c, path in paths.items() if path[: len(top)] == top)
        out.append((smallest, len(top), n, children[top], sum(not children[p] for p in below), saved))
    return sorted(out)


def test_trie_over_many_shards(spark):
    rng, paths = random.Random(4), {}
    for conv in range(300):
        paths[conv] = tuple(rng.choice(["", "Hi.", "Ünï 🙂"]) for _ in range(rng.choice([0, 1, 3, 6])))
    paths[300] = paths[301] = tuple(f"{i}" for i in range(150))
    rows = [(c, None if t == 0 else t, None, text or None, 1) for c, path in paths.items() for t, text in enumerate(path)]
    rows.append((None, 1, "user", "No conversation.", 1))
    ids = spark.range(302).withColumnRenamed("id", "conv_id")
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        nodes, ends = prefix_trie.build(spark.createDataFrame(rows, SCHEMA), ids)
        got = nodes.select("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()
    finally:
        spark.conf.unset(name)
    assert sorted(map(tuple, got)) == _nodes(paths)
    keys = {(r.depth, r.key): r.conv_id for r in nodes.collect()}
    assert all(paths[keys[r.depth, r.key]][: r.depth] == paths[r.conv_id] for r in ends.collect())
    assert nodes.where("parent_conv_id is null").count() == 1
    nodes, ends = prefix_trie.build(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ends.count() == 0
