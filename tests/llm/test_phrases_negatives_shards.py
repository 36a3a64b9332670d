"""Phrases, hard negatives and shards against plain Python, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.collocations import collocations, phrase_counts
from tallyloom.llm.hard_negatives import Candidates, first_k, hard_negatives, lowest_allowed
from tallyloom.llm.phrase_index import PhraseIndex
from tallyloom.llm.sharding import interleave_sources


def test_index_lists_all_phrases_with_counts():
    symbols = np.random.default_rng(4).integers(0, 5, 300).astype(np.int32)
    symbols[-1] = 0
    index = PhraseIndex(symbols, 4)
    pairs = index.longer_left(index.words())
    grown = [(index.words(), 1), (pairs, 2), (index.longer_right(index.words()), 2), (index.longer_right(pairs), 3), (index.longer_left(pairs), 3),
             (index.longer_left(index.longer_right(pairs)), 4)]
    for found, length in grown:
        expected = Counter(tuple(symbols[i:i + length].tolist()) for i in range(len(symbols) - length + 1))
        assert dict(zip(map(tuple, found.words.tolist()), found.count.tolist())) == {p: n for p, n in expected.items() if 0 not in p}


def phrases_by_hand(rows, max_words, least, percent, most):
    """A direct reading of the rules, with Python integers."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in frequent.items():
            holds = lambda long: any(long[i:i + len(phrase)] == phrase for i in range(len(long) - len(phrase) + 1))
            if any(len(q) > len(phrase) and holds(q) and 100 * b >= percent * a for q, b in frequent.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]])
                                        for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def made_up_texts(seed, count):
    draw = random.Random(seed)
    words = ["a", "B", "cc", "É", "é", "日本", "x\x00", "d\u00a0e", "new", "York", "city"]
    glue = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ?! "]
    rows = []
    for _ in range(count):
        text = "".join(draw.choice(words) + draw.choice(glue) for _ in range(draw.randrange(30)))
        rows.append((draw.choice(["en", "en", "de", None, "und"]), text + draw.choice(["", "New York city hall"])))
    return [*rows, ("en", None), ("en", ""), ("xx", " \n "), (None, "one two " * 3000), *rows[:20]]


@pytest.mark.parametrize(("max_words", "least", "percent"), [(3, 10, 50), (2, 3, 50), (4, 4, 90)])
def test_collocations_match_a_direct_count(spark, max_words, least, percent):
    rows = made_up_texts(max_words, 150)
    frame = spark.createDataFrame([(i, *r, 1, 2) for i, r in enumerate(rows)], "doc_id int, lang string, text string, n int, words int").repartition(5)
    found = collocations(frame, max_words=max_words, min_count=least, covered_percent=percent, most=40)
    assert sorted(tuple(r) for r in found.collect()) == phrases_by_hand(rows, max_words, least, percent, 40)
    assert collocations(frame.limit(0)).count() == 0


def test_phrase_counts_do_not_depend_on_shards(spark):
    frame = spark.createDataFrame(made_up_texts(9, 200), "lang string, text string").repartition(3)
    whole, cut = (phrase_counts(frame, max_words=4, min_count=3, shard_bytes=size) for size in (1 << 20, 300))
    assert whole.count() > 100 and whole.exceptAll(cut).count() == 0 and cut.exceptAll(whole).count() == 0


def test_table_lookups_give_exact_products():
    draw = np.random.default_rng(5)
    for dim, size in ((1, 3), (8, 200), (13, 70_000), (64, 2**28)):
        rows, anchors = draw.integers(-size, size, (50, dim)), draw.integers(-size, size, (7, dim))
        assert (Candidates(np.arange(50), np.zeros(50), rows).scores(anchors, slice(None)) == anchors @ rows.T).all()


def test_first_k_and_share():
    scores = np.array([[3, 5, 5, 5, 1], [2, 2, 2, 2, 2], [np.iinfo(np.int64).min] * 4 + [7]])
    assert first_k(scores, 2).astype(int).tolist() == [[0, 1, 1, 0, 0], [1, 1, 0, 0, 0], [0, 0, 0, 0, 1]]
    values = np.arange(-300, 300)
    assert lowest_allowed(values, 80).tolist() == [-(-80 * v // 100) for v in values.tolist()]


def negatives_by_hand(rows, step, k):
    usable = [(i, np.floor(np.float32(v).astype(float) * 256).astype(int), lab) for i, v, lab in rows
              if None not in (i, v, lab) and v and None not in v and np.isfinite(v).all()]
    out = []
    for anchor, vector, label in usable:
        if anchor % step:
            continue
        score = lambda r: int(vector @ r[1]) if len(r[1]) == len(vector) else None
        others = sorted((-score(r), r[0], r[2]) for r in usable if r[0] != anchor and score(r) is not None)
        for high, positive, _ in [r for r in others if r[2] == label][:k]:
            fitting = [(s, i) for s, i, lab in others if lab != label and 80 * -high <= 100 * -s <= 100 * -high]
            out += [(anchor, positive, rank, i, -high, -s) for rank, (s, i) in enumerate(fitting[:k], 1)]
    return sorted(out)


def test_hard_negatives_match_a_full_scan(spark):
    draw = np.random.default_rng(6)
    base = draw.normal(0, 0.4, (5, 12))
    rows = [(i, [float(x) for x in (base[i % 5] + draw.normal(0, 0.1, 12)).round(1)], int(draw.integers(0, 4))) for i in range(400)]
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(60)]  # many copies of one vector
    rows += [(2000, None, 1), (2010, [float("nan")] * 12, 1), (2020, [None] * 12, 1), (2030, [], 1), (2040, [5.0, 5.0], 1), (2050, [5.0, 4.0], 1), (2060, [5.0, 4.0], 2),
             (None, [9.0] * 12, 1), (2070, [1.0] * 12, None)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, score int").repartition(3)
    is_anchor = F.col("vec_id") % 10 == 0
    expected = negatives_by_hand(rows, 10, 5)
    assert len(expected) > 500
    assert sorted(tuple(r) for r in hard_negatives(frame, is_anchor).collect()) == expected
    named = frame.withColumn("label", F.concat(F.lit("c"), "label"))
    assert sorted(tuple(r) for r in hard_negatives(named, is_anchor).collect()) == expected
    assert hard_negatives(frame.limit(0), is_anchor).count() == 0


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_have_equal_length_and_mixture(spark, shards):
    sources = ["web"] * 400 + ["books"] * 200 + ["code"] * 90 + [None] * 61 + [f"small{i}" for i in range(48)]
    rows = [(i, s, None if i % 50 == 0 else f"text {i % 9}", -1) for i, s in enumerate(sources)] + [(5, "web", "text 5", -1)] * 2
    frame = spark.createDataFrame(rows, "doc_id int, source string, text string, place int")
    found = interleave_sources(frame.repartition(4), shards).toPandas()
    assert sorted(zip(found.doc_id, found.text.fillna(""), found.place)) == sorted((r[0], r[2] or "", r[3]) for r in rows)
    sizes = found.groupby("shard").size()
    assert sizes.index.tolist() == list(range(shards)) and sizes.max() - sizes.min() <= 1
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in found.groupby("shard"))
    shares = found.assign(source=found.source.fillna("none")).groupby(["source", "shard"]).size().unstack(fill_value=0)
    for source in ("web", "books", "code", "none"):
        assert (abs(shares.loc[source] - shares.loc[source].sum() / shards) <= 6).all()
    again = interleave_sources(frame.repartition(7), shards).toPandas()
    assert sorted(zip(found.doc_id, found.shard, found.slot)) == sorted(zip(again.doc_id, again.shard, again.slot))


def test_empty_table_has_no_shards(spark):
    assert interleave_sources(spark.createDataFrame([], "source string, shard int")).count() == 0
