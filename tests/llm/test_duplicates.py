"""Near-duplicates, repeated passages and benchmark leaks, against brute force on small made-up texts."""

from __future__ import annotations

import random
import re

import xxhash

from staffwise.llm.decontamination import drop_contaminated, find_contamination
from staffwise.llm.repeats import repeated_passages
from staffwise.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates
from staffwise.operators.components import smallest_reachable

DOCS = "doc_id BIGINT, text STRING, fingerprint STRING, id INT"


def words(seed, count):
    choose = random.Random(seed)
    return ["".join(choose.choice("abcdefghij") for _ in range(5)) for _ in range(count)]


def plain_fingerprint(text):
    parts = (text or "").encode().lower().split()
    shingles = [b" ".join(parts[k:k + 4]) for k in range(max(1, len(parts) - 3))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def components(prints):
    part = {i: i for i in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if b < a and ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 4 and part[a] != part[b]:
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {k: new if v == old else v for k, v in part.items()}
    return part


def test_near_duplicates_equal_brute_force(spark):
    base = words(1, 300)
    texts = [" ".join(base), " ".join(base), " ".join(base[:299]), " ".join(base[:150] + ["X"] + base[150:]), None, "", "a", "A", "a b c"]
    texts += [" ".join(words(s, 40)) for s in range(2, 12)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    expected = components(prints)
    assert got == {i: (prints[i], expected[i]) for i in prints}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_crowded_blocks_are_compared_in_tiles(spark):
    choose = random.Random(3)
    center = fingerprint(b"some text of many copies", 4)
    prints = {0: center}
    while len(prints) < 120:
        value = center
        for bit in choose.sample(range(63), choose.randint(1, 6)):
            value ^= 1 << bit
        if value not in prints.values():
            prints[len(prints)] = value
    rows = spark.createDataFrame([(v, k) for k, v in prints.items()], "fingerprint BIGINT, id BIGINT")
    parts = {r.node: r.component for r in smallest_reachable(fingerprint_links(rows, 4, tile_rows=16)).collect()}
    assert {k: parts.get(k, k) for k in prints} == components(prints)


def test_every_long_shared_passage_is_found(spark):
    texts, shared = {}, words(99, 51)
    for i in range(12):
        own = words(i, 150)
        texts[i] = " ".join(own[:20 + i] + (shared if i % 3 == 0 else []) + own[20 + i:])
    texts |= {20: None, 21: "", 22: " ".join(shared), 23: "same " * 5000, 24: " ".join(words(5, 60)[:43])}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], DOCS)
    found = repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {0, 3, 6, 9, 22}
    for r in found:
        assert texts[r.doc_id][r.first:r["last"]] == texts[r.other_id][r.other_first:r.other_last] == " ".join(shared)
    assert repeated_passages(docs.limit(0)).count() == 0


def test_questions_are_found_with_other_values(spark):
    question = "Yesterday morning Alice bought 12 red apples and 7 green pears, then Alice gave 12 of them to Bob for 3 euros."
    renamed = question.replace("Alice", "Carla").replace("12", "40").replace("Bob", "David").replace("3 euros", "9 dollars")
    mixed = question.replace("then Alice", "then Carla")
    docs = spark.createDataFrame([(1, f"Intro. {question} Outro.", "x", 1), (2, f"Intro text here. {renamed}", "x", 1), (3, f"Other. {mixed}", "x", 1),
                                  (4, " ".join(words(1, 400)), "x", 1), (5, None, "x", 1), (None, question, "x", 1)], DOCS)
    items = spark.createDataFrame([(7, question), (8, "Too short."), (9, None)], "item_id BIGINT, text STRING")
    assert sorted((r.doc_id, r.item_id) for r in find_contamination(docs, items).collect()) == [(1, 7), (2, 7)]
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == 4
    assert find_contamination(docs, items.limit(0)).count() == find_contamination(docs.limit(0), items).count() == 0


def test_questions_are_found_with_other_marks_and_capitals(spark):
    question = "In March, Alice's brother asked: \"Why does Bob own 3 boats?\" Nobody in Élan-sur-Mer - not even Carla - could tell."
    bare = "".join(c for c in question if c.isalnum() or c in " -").replace("-", " ")
    copies = [bare, question.title().replace("'S", "'s"), question.upper(), question.replace("'", "’").replace('"', "“").replace(" - ", "—"), "so what is the CAPITAL of france"]
    docs = spark.createDataFrame([(i, f"Some words first. {t} And more", "x", 1) for i, t in enumerate(copies)] + [(9, "What is the capital of Spain?", "x", 1)], DOCS)
    items = spark.createDataFrame([(7, question), (8, "What is the capital of France?")], "item_id BIGINT, text STRING")
    found = find_contamination(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 7), (1, 7), (2, 7), (3, 7), (4, 8)]
    assert all(r.coverage <= 1 for r in found)


def test_every_place_of_a_passage_is_found(spark):
    shared, own = " ".join(words(99, 60)), " ".join(words(98, 70))
    gaps = [" ".join(words(s, 20)) for s in range(10)]
    texts = {1: f"{gaps[0]} {shared} {gaps[1]} {shared} {gaps[2]}", 2: f"{gaps[3]} {shared} {gaps[4]}", 3: f"{gaps[5]} {own} {gaps[6]} {own} {gaps[7]}",
             4: f"{gaps[8]} {shared} {gaps[9]} {shared}"}
    found = repeated_passages(spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], DOCS)).collect()
    assert all(texts[r.doc_id][r.first:r["last"]] == texts[r.other_id][r.other_first:r.other_last] for r in found)
    expected = {(i, m.start()) for i, t in texts.items() for p in (shared, own) for m in re.finditer(p, t)}
    assert {(r.doc_id, r.first) for r in found} == expected


def test_copies_are_dropped_by_row(spark):
    one, two, three, four = (" ".join(words(s, 40)) for s in range(4))
    rows = [(1, one), (5, one), (5, two), (5, three), (6, four), (6, four), (6, four), (7, four), (None, one)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)
    kept = sorted((r.doc_id or 0, r.text) for r in drop_near_duplicates(docs).collect())
    assert kept == sorted([(0, one), (1, one), (5, two), (5, three), (6, four)])


def test_most_changed_questions_are_found(spark):
    # Made-up questions, each told again with other names, numbers and units.
    choose = random.Random(6)
    names = ["Tom", "Sara", "Mary Smith", "Bob", "Li Wei", "Ann", "Juan Carlos Ortega", "Eve"]
    numbers = ["5", "twelve", "1,200", "3.5", "twenty five", "40", "nine"]
    plots = ["{a} has {n} {x}. {a} eats {m} and gives the rest to {b}. How many {x} does {b} get in the end?",
             "A train that {a} takes covers {n} miles in {m} hours, while {b} drives at half that speed. How long does {b} need for the same {x}?",
             "{a} and {b} share {n} {x} fairly. After {m} days {b} wants two thirds of what is left. How much is that for {a}?",
             "If {a} pays {n} euros for {x} and sells them to {b} for {m} dollars, what does {a} earn or lose on the whole deal?"]
    items, docs = [], []
    for k in range(120):
        plot, things = choose.choice(plots), " ".join(words(k, choose.randint(1, 3)))
        for told, rows in (("", items), ("Before that came other words. ", docs)):
            (a, b), (n, m) = choose.sample(names, 2), choose.sample(numbers, 2)
            rows.append((k, told + plot.format(a=a, b=b, n=n, m=m, x=things)))
    found = find_contamination(spark.createDataFrame(docs, "doc_id BIGINT, text STRING"), spark.createDataFrame(items, "item_id BIGINT, text STRING")).collect()
    assert sum(r.doc_id == r.item_id for r in found) >= 0.9 * len(docs)
