"""Removal of repeated byte strings against brute force, on texts made up for the tests."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import repeated_bytes
from tallyloom.llm.repeated_bytes import remove_repeated_bytes
from tallyloom.llm.suffix_groups import suffix_array, window_classes


def test_suffix_array_matches_sorting():
    draw = random.Random(3)
    for _ in range(2000):
        text = bytes(draw.choices(b"abc"[:draw.randint(1, 3)], k=draw.randint(0, 40)))
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_window_classes_tell_equal_windows():
    classes = window_classes(b"abcxabc", np.array([0, 1, 4]), 3)
    assert classes[0] == classes[2] != classes[1]


def brute_force(texts, length):
    counts = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    out = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = []
        i = 0
        while i < len(text):
            j = i
            while j < len(text) and gone[j] == gone[i]:
                j += 1
            if gone[i]:
                spans.append((i, j - i))
            i = j
        out.append((text, bytes(b for b, g in zip(text, gone) if not g), tuple(spans)))
    return Counter(out)


@pytest.mark.parametrize("runs_a_gram", [512, 5, 1])
def test_removed_bytes_match_brute_force(spark, monkeypatch, runs_a_gram):
    monkeypatch.setattr(repeated_bytes, "RUNS_A_GRAM", runs_a_gram)
    monkeypatch.setattr(repeated_bytes, "SORTED_BYTES", 2000)
    draw = random.Random(5)
    prose = lambda n: "".join(draw.choices("abcdeé \n", k=n))
    passage = prose(420)
    texts = [prose(draw.randint(0, 300)) + passage[draw.randint(0, 150):draw.randint(300, 420)] + prose(draw.randint(0, 300)) for _ in range(40)]
    texts += [texts[0], texts[1][:250], "a" * 450, "ab" * 220, "abc" * 70, passage + passage, prose(199), prose(200), "🙂" * 60, "", None, None]
    long = prose(40_000)
    texts += [long, long[:20_000] + "!" + long[20_000:]]
    documents = spark.createDataFrame([(i // 2 if i % 9 else None, t, "kept", 1) for i, t in enumerate(texts)], "doc_id long, text string, at string, runs int")
    rows = remove_repeated_bytes(documents).collect()
    got = Counter(((r.row.text or "").encode(), bytes(r.kept), tuple((s["first"], s["length"]) for s in r.removed)) for r in rows)
    assert got == brute_force([(t or "").encode() for t in texts], 200)
    assert all(r.row["at"] == "kept" for r in rows)


def near_copies(count):
    """A made-up passage with one word of its own in each copy."""
    draw = random.Random(11)
    passage = "".join(draw.choices("abcdefgh ", k=600))
    return [passage[:at] + f"<{i:05}>" + passage[at:] for i, at in enumerate(draw.choices(range(600), k=count))]


def test_near_copies_of_a_passage_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "RUNS_A_GRAM", 4)
    monkeypatch.setattr(repeated_bytes, "SORTED_BYTES", 500)
    texts = near_copies(60)
    texts += [text[:300] + "!" + text[300:] for text in texts[:20]]
    rows = remove_repeated_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), id_col="doc_id").collect()
    got = Counter((r.row.text.encode(), bytes(r.kept), tuple((s["first"], s["length"]) for s in r.removed)) for r in rows)
    assert got == brute_force([text.encode() for text in texts], 200)


def test_near_copies_leave_few_rows_to_count():
    texts = pa.array([text.encode() for text in near_copies(300)])
    cut = pa.Table.from_batches(repeated_bytes._cut([pa.RecordBatch.from_arrays([pa.array(range(300)), texts], names=["at", "text"])], 200)).to_pylist()
    runs = list({(run["gram"], run["digest"]): run for run in cut}.values())
    runs.sort(key=lambda run: run["gram"])
    piece = lambda run: texts[run["at"]].as_py()[run["first"]:run["first"] + run["windows"] + 199]
    batch = pa.RecordBatch.from_pydict({"gram": [run["gram"] for run in runs], "part": [0] * len(runs), "digest": [run["digest"] for run in runs],
                                        "copies": [1] * len(runs), "text": [piece(run) for run in runs]})
    assert sum(rows.num_rows for rows in repeated_bytes._compare([batch], 200)) < 12 * len(runs)


def test_ids_that_tell_rows_apart_replace_row_numbers(spark):
    texts = ["x" * 300 + str(i % 4) * 300 + "y" * i for i in range(12)]
    for ids in (range(12), [0, *range(11)], [None, *range(11)]):
        documents = spark.createDataFrame(list(zip(ids, texts)), "doc_id int, text string")
        got = Counter((r.row.text.encode(), bytes(r.kept), tuple((s["first"], s["length"]) for s in r.removed)) for r in remove_repeated_bytes(documents, id_col="doc_id").collect())
        assert got == brute_force([t.encode() for t in texts], 200)


def test_periodic_text_makes_few_runs():
    text = b"-" * 20_000 + b"ab" * 5_000 + b"\n"
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text])], names=["at", "text"])
    assert sum(runs.num_rows for runs in repeated_bytes._cut([batch], 200)) < 200


def test_empty_table_and_short_windows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(documents).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_bytes(documents, length=10)
