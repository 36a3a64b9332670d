"""Operators on texts against brute force, on rows made up for the tests."""

import random
from collections import defaultdict

import pytest
import xxhash

from tallyloom.llm.decontamination import drop_contaminated, find_benchmark_passages
from tallyloom.llm.licences import TEXTS, find_licences
from tallyloom.llm.line_runs import remove_repeated_runs
from tallyloom.llm.quality import fit_quality, learn_quality, score_quality
from tallyloom.llm.simhash import BKTree, keep_one_per_group, simhash_groups

WORDS = "amber bolt cedar drift ember frost grove heron inlet jade kelp lunar maple north olive pearl quartz river stone thorn".split()
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "Ünï ©ode 🙂"), (904, "stone"), (904, "stone"), (None, "frost grove")]


def prose(draw, count):
    return " ".join(draw.choice(WORDS) for _ in range(count))


def frame(spark, rows):
    """Documents with an extra column whose name an operator might use itself."""
    return spark.createDataFrame([(i, t, "kept", 7) for i, t in rows], "doc_id long, text string, id string, print int")


def fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    draw = random.Random(1)
    base = [prose(draw, 60) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(100 + i, base[i % 12].replace(" ", "  ", 3) + " extra" * (i % 3)) for i in range(40)] + ODD
    prints = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    named = defaultdict(list)
    for (doc, _), g in zip(rows, group):
        named[g].append(doc)
    smallest = {g: min((d for d in docs if d is not None), default=None) for g, docs in named.items()}
    expected = sorted(((d, f"{p:016x}", smallest[g]) for (d, _), p, g in zip(rows, prints, group)), key=str)
    found = simhash_groups(frame(spark, rows)).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == expected
    kept = keep_one_per_group(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "id", "print"] and kept.count() == len(named)


def test_bk_tree_finds_what_a_scan_finds():
    draw = random.Random(2)
    values = [draw.getrandbits(12) for _ in range(300)]
    tree = BKTree()
    for value in values:
        tree.add(value)
    for value in values[:50]:
        assert sorted(tree.values[n] for n in tree.within(value, 2)) == sorted(v for v in values if (v ^ value).bit_count() <= 2)


def without_later_runs(rows, least):
    """Deletes every later copy of every run of lines, however long."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        lines = text.split("\n")
        full = [(p, x.strip()) for p, x in enumerate(lines) if x.strip()]
        gone = set()
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = tuple(x for _, x in full[a:b + 1])
                if sum(len(x.split()) for x in run) >= least:
                    if run in seen:
                        gone |= {p for p, _ in full[a:b + 1]}
                    seen.add(run)
        removed = sorted(gone)
        places = {p for p, _ in full}
        for a, b in zip(removed, removed[1:]):
            if not places & set(range(a + 1, b)):
                gone |= set(range(a, b))
        out[doc] = "\n".join(x for p, x in enumerate(lines) if p not in gone)
    return out


@pytest.mark.parametrize("least", [1, 4, 9])
def test_line_runs_match_brute_force(spark, least):
    draw = random.Random(least)
    lines = ["a b c", "d e", "f g h i", "x", "", "y z w", " a b c ", "k" + " " * 30 + "l", "m  n\tp"]
    rows = [(i, "\n".join(draw.choice(lines) for _ in range(draw.randrange(1, 13)))) for i in range(50)]
    found = {r.doc_id: r.text for r in remove_repeated_runs(frame(spark, rows), min_words=least).collect()}
    assert found == without_later_runs(rows, least)


def test_line_runs_keep_odd_rows(spark):
    found = remove_repeated_runs(frame(spark, ODD))
    assert sorted(((r.doc_id, r.text, r.id) for r in found.collect()), key=str) == sorted(((i, t, "kept") for i, t in ODD), key=str)
    assert remove_repeated_runs(frame(spark, ODD).limit(0)).count() == 0


def test_benchmark_passages_with_edits(spark):
    draw = random.Random(4)
    items = [(i, prose(draw, 40)) for i in range(20)] + [(50, None), (51, ""), (52, "tiny")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows, expected = [], set()
    for i in range(60):
        text = prose(draw, 300)
        if i % 3 == 0:
            item, passage = items[i % 20]
            letters = list(passage)
            for _ in range(i % 4 * 3):
                letters[draw.randrange(len(letters))] = draw.choice(["", "q", "zz"])
            text = text[:400].upper() + "".join(letters) + text[400:]
            expected.add((i, item))
        rows.append((i, text))
    long_text = prose(draw, 200_000)
    rows.append((70, long_text[:1_000_050] + items[3][1] + long_text[1_000_050:]))
    expected.add((70, 3))
    documents = frame(spark, rows + ODD)
    assert {(r.doc_id, r.item_id) for r in find_benchmark_passages(documents, benchmark).collect()} == expected
    assert {(r.doc_id, r.item_id) for r in find_benchmark_passages(documents, benchmark, characters_at_once=1500).collect()} == expected
    clean = drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert clean.count() == len(rows) + len(ODD) - len(expected)
    assert find_benchmark_passages(documents, benchmark.limit(0)).count() == 0


def test_benchmark_items_are_found_whatever_their_white_space(spark):
    draw = random.Random(10)
    code = ["def total(rows, limit):", "    count = 0", "    for row in rows:", "        if row.value > limit:", "            count += row.value * 2", "    return count"]
    forms = ["\n".join(code), " ".join(" ".join(code).split()), "\n\t".join(code), "\u00a0 ".join(" ".join(code).split()), "\r\n".join(code) + "\r\n", "   ".join(" ".join(code).split())]
    for number, item in enumerate(forms):
        benchmark = spark.createDataFrame([(number, item)], "item_id int, text string")
        rows = [(i, f"{prose(draw, 40)}\n{form}\n{prose(draw, 40)}") for i, form in enumerate(forms)] + [(90, prose(draw, 100)), (91, " " * 1_200_000 + forms[0])]
        found = find_benchmark_passages(frame(spark, rows), benchmark).collect()
        assert {r.doc_id for r in found} == {*range(len(forms)), 91} and all(r.edits == 0 for r in found)
        for row in found:
            part = dict(rows)[row.doc_id][row.first_char:row.last_char]
            assert part.split() == " ".join(code).split()


def least_edits(item, text):
    """Fewest edits between ``item`` and any part of ``text``, by the full table."""
    above = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
        above = row
    return min(above)


def test_short_items_are_found_exactly_within_their_edits(spark):
    draw = random.Random(11)
    items = [(i, prose(draw, 30)[:draw.randrange(40, 100)].strip()) for i in range(12)]
    rows = []
    for i in range(90):
        letters = list(items[i % 12][1])
        for place in draw.sample(range(len(letters)), draw.randrange(11)):
            letters[place] = draw.choice(["", "#", letters[place] + "#"])
        rows.append((i, prose(draw, 6) + " ~ " + "".join(letters) + " ~ " + prose(draw, 6)))
    expected = {}
    for doc, text in rows:
        for number, item in items:
            edits = least_edits(item, " ".join(text.split()))
            if edits <= min(int(0.08 * len(item)), len(item) // 8 - 1):
                expected[doc, number] = edits
    found = find_benchmark_passages(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.edits for r in found} == expected and 20 < len(expected) < 90


def test_cut_passages_at_the_start_of_a_document(spark):
    draw = random.Random(8)
    items = [(i, prose(draw, 40)[:100 if i % 2 else 170]) for i in range(9)]
    rows = []
    for cut, (item, passage) in enumerate(items):
        rows += [(2 * item, prose(draw, 50)), (2 * item + 1, passage[cut:] + " " + prose(draw, 50))]
    documents = frame(spark, rows).coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_char) for r in found} == {(2 * i + 1, i, 0) for i, _ in items}
    assert {r.doc_id for r in drop_contaminated(documents, benchmark).collect()} == {2 * i for i, _ in items}


def test_partial_quotes_are_found_wherever_they_start(spark):
    draw = random.Random(9)
    item = prose(draw, 45)
    rows = []
    for start in range(len(item) - 99):
        letters = list(item[start:start + 100])
        for place in draw.sample(range(100), start % 9):
            letters[place] = draw.choice(["", "#", letters[place] + "#"])
        rows.append((start, prose(draw, 30) + " " + "".join(letters) + " " + prose(draw, 30)))
    found = find_benchmark_passages(frame(spark, rows), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {start for start, _ in rows}


def test_quality_is_learned_and_calibrated(spark):
    draw = random.Random(5)
    rows = [(i, prose(draw, 80) if i % 3 else " ".join(w.upper() + "!!" for w in prose(draw, 80).split())) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows] + [(None, 1), (3, None)], "doc_id long, quality int")
    documents = frame(spark, rows + ODD)
    from pyspark.sql import functions as F

    model = learn_quality(documents, labels, F.col("doc_id") < 600)
    scored = score_quality(documents, model).collect()
    assert len(scored) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.doc_id is not None and 600 <= r.doc_id < 900]
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held) / len(held) > 0.97
    nothing = fit_quality([], [])
    assert {r.score for r in score_quality(documents, nothing).collect()} == {0.5}


def test_licences_by_notice_and_folder(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/one.txt", "amber bolt"), ("a/b/two.txt", "cedar\nLicensed under the Apache License, Version 2.0."),
            ("a/b/COPYING.md", "All rights\nreserved."), ("a/c/d/three.txt", None), ("four.txt", ""), (None, "drift"), ("a/c/LICENSE", "the license of the river"),
            ("e/five.txt", "This work is licensed under the GNU General Public License, version 3.")]
    files = spark.createDataFrame([(*r, 1) for r in rows], "path string, text string, term int")
    found = {r.path: (r.licence, r.found, r.licence_path) for r in find_licences(files).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "notice", None), "a/b/one.txt": ("proprietary", "folder", "a/b/COPYING.md"), "a/b/two.txt": ("Apache-2.0", "notice", None),
        "a/b/COPYING.md": ("proprietary", "notice", None), "a/c/d/three.txt": ("MIT", "folder", "a/LICENSE"), "four.txt": (None, None, None),
        None: (None, None, None), "a/c/LICENSE": ("MIT", "folder", "a/LICENSE"), "e/five.txt": ("GPL-3.0", "notice", None)}
    assert find_licences(files.limit(0)).count() == 0


def test_standard_licence_texts_and_wrapped_headers(spark):
    # Standard wording; the holders are made up for the test.
    bsd = """Copyright (c) 2020, Amber Bolt
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.

* Neither the name of the copyright holder nor the names of its
  contributors may be used to endorse or promote products derived from
  this software without specific prior written permission.
"""
    gpl = """/* Copyright (C) 2021 Cedar Drift. All rights reserved.
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */
int main(void) { return 0; }
"""
    mit = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights
# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
# copies of the Software, and to permit persons to whom the Software is
# furnished to do so, subject to the following conditions:
"""
    rows = [("b/LICENSE", bsd), ("b/one.c", "int one;"), ("b/two.c", gpl), ("b/three.py", mit + "print(3)"), ("c/LICENSE", "All rights reserved."), ("c/four.c", "int four;")]
    rows += [(f"{path.stem}/COPYING", path.read_text()) for path in TEXTS.glob("*.txt")]
    found = {r.path: r.licence for r in find_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"b/LICENSE": "BSD-3-Clause", "b/one.c": "BSD-3-Clause", "b/two.c": "GPL-3.0", "b/three.py": "MIT", "c/LICENSE": "proprietary", "c/four.c": "proprietary",
                     **{f"{path.stem}/COPYING": path.stem for path in TEXTS.glob("*.txt")}}
