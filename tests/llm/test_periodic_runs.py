"""Repeated stretches against a search over all periods and places."""

import random
import re

from tests.llm.conftest import ODD_ROWS
from tidewater.llm.periodic_runs import periodic_runs


def all_runs(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        first = 0
        while first + period < len(words):
            last = first
            while last + period < len(words) and words[last] == words[last + period]:
                last += 1
            length = last - first + period
            if length >= max(24, 3 * period) and not any(
                    all(words[i] == words[i + p] for i in range(first, first + length - p)) for p in range(1, period)):
                found.append((first, length, period))
            first = max(last, first + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_a_search_over_all_periods(spark):
    # Made-up words: random ones, and patterns of up to forty that come up to nine times.
    pick = random.Random(4)
    texts = []
    for _ in range(250):
        words = []
        for _ in range(pick.randrange(6)):
            pattern = [f"é{pick.randrange(pick.choice([2, 3, 60]))}" for _ in range(pick.randint(1, 40))]
            words += (pattern * pick.randint(1, 9))[:pick.randint(1, 200)]
        texts.append("".join(w + pick.choice([" ", "\n", " \t "]) for w in words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    total = 0
    for row in periodic_runs(rows).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id])
        runs = [tuple(r) for r in row.runs]
        assert runs == all_runs(words)
        assert row.collapsed == collapsed(words, runs)
        total += len(runs)
    assert total > 150


def test_a_long_text_of_one_word(spark):
    row = periodic_runs(spark.createDataFrame([(1, "on " * 300_000)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(0, 300_000, 1)] and row.collapsed == "on"


def test_odd_rows_are_kept(odd_docs, no_docs):
    found = periodic_runs(odd_docs).collect()
    assert len(found) == len(ODD_ROWS) and not any(r.runs for r in found)
    assert [r.collapsed for r in found if r.doc_id in (3, 4, 8)] == [""] * 3
    assert periodic_runs(no_docs).count() == 0
