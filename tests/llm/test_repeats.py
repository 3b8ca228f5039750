"""Repeated passages against brute force, and the parts of their search.

All texts are made up for these tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from gasflow.llm import repeats
from gasflow.llm.layouts import Writer
from gasflow.llm.suffix_array import common_prefixes, suffix_array


def removed_bytes(rows):
    """The bytes to remove of each row, by comparing all strings of 50 bytes."""
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            window = data[i : i + 50]
            first[window] = min(first.get(window, doc_id), doc_id)
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < doc_id:
                gone[i : i + 50] = True
        yield bytes(np.frombuffer(data, np.uint8)[~gone])


@pytest.mark.parametrize("many", [repeats.MANY, 2])
def test_passages_in_changing_surroundings(spark, many):
    pick, write = random.Random(5), Writer(4).prose
    passages = [write(k) for k in (8, 12, 30, 60)]
    rows = [(k, f"{write(pick.randint(2, 9))} {pick.choice(passages)} {write(6)} {pick.choice(passages)[pick.randint(0, 30):]}") for k in range(60)]
    rows += [(7, write(40) + passages[2]), (9, rows[9][1]), (70, rows[3][1]), (-2, passages[3]), (71, None), (72, ""), (73, "ab" * 400), (74, "ab" * 300)]
    pick.shuffle(rows)
    given = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, start int, `spans.a` string")
    found = sorted((r["doc_id"], bytes(r["kept_text"])) for r in repeats.remove_repeats(given, 4000, many).collect())
    assert found == sorted(zip((row[0] for row in rows), removed_bytes(rows), strict=True))


def test_no_rows_and_rows_without_id(spark):
    text = Writer(5).prose(40)
    given = spark.createDataFrame([(None, text), (None, text), (1, text)], "doc_id long, text string")
    assert [r["n_removed"] for r in repeats.remove_repeats(given).collect()] == [0, 0, 0]
    assert repeats.remove_repeats(spark.createDataFrame([], given.schema)).collect() == []


def test_common_prefixes_count_equal_bytes():
    pick = random.Random(6)
    for _ in range(60):
        text = np.array([pick.randint(1, 2) for _ in range(pick.randint(1, 80))] + [0])
        order = suffix_array(text, 3, 200)
        found = common_prefixes(text, order, 20)
        for above, at in zip(order, order[1:], strict=False):
            pairs = zip(text[above:].tolist(), text[at:].tolist(), strict=False)
            assert found[at] == min(20, next((k for k, (a, b) in enumerate(pairs) if a != b), len(text)))
        assert found[order[0]] == 0
