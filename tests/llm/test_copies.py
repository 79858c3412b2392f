"""Exact copies, near copies and repeated lines against plain Python."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import as_bag
from tidewater.llm.components import connected_components
from tidewater.llm.exact_copies import EXACT_COPIES_SQL, document_copies, exact_copies
from tidewater.llm.line_runs import LineRuns
from tidewater.llm import near_copies as near
from tidewater.llm.near_copies import bit_planes, equal_coordinates, near_copies
from tidewater.llm.repeated_lines import drop_common_lines
from tests.llm.conftest import ODD_ROWS


def test_exact_copies_equal_the_sql(spark, small_dir):
    import duckdb

    path = os.path.join(small_dir, "documents.parquet")
    want = duckdb.sql(EXACT_COPIES_SQL.replace("documents", f"'{path}'")).df()
    got = document_copies(spark, small_dir).toPandas()
    assert as_bag(got, want.columns) == as_bag(want, want.columns)


def test_exact_copies_of_odd_rows(odd_docs, no_docs):
    rows = exact_copies(odd_docs).collect()
    assert len(rows) == len(ODD_ROWS) and exact_copies(no_docs).count() == 0
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows if r.doc_id in (1, 2, 3, 4, 7)) == Counter(
        [(1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True), (7, 7, 2, True), (7, 7, 2, False)])


def test_components_are_those_of_a_union_find(spark):
    pick = random.Random(5)
    links = [(pick.randrange(200), pick.randrange(200)) for _ in range(150)] + [(i, i + 1) for i in range(300, 340)]
    root = {n: n for link in links for n in link}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: find(n) for link in links if link[0] != link[1] for n in link}


def five_word_sequences(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_equal_coordinates_are_counted(spark):
    pick = np.random.default_rng(3)
    a, b = pick.integers(0, 1 << 31, (2, 128), dtype=np.int32)
    b[::3] = a[::3]
    row = spark.createDataFrame([(bit_planes(a).tolist(), bit_planes(b).tolist())], "a array<long>, b array<long>")
    assert row.select(equal_coordinates("a", "b")).first()[0] == int((a % 16 == b % 16).sum())


@pytest.mark.parametrize("slice_members", [near.SLICE_MEMBERS, 3])
def test_near_copies_equal_all_pairs(spark, monkeypatch, slice_members):
    """Made-up texts: groups of edited copies of a few originals, more and less alike."""
    monkeypatch.setattr(near, "SLICE_MEMBERS", slice_members)
    pick = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(12):
        original = pick.choices(words, k=pick.randint(3, 200))
        for _ in range(10):
            copy = list(original)
            for _ in range(pick.randint(0, max(1, len(copy) // 25))):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy))
    texts += ["", None, " \n", "one", "ONE"]
    sets = [five_word_sequences(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in near_copies(docs).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(sets[r.doc_id]) for r in rows.values())


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    rows = near_copies(odd_docs).collect()
    assert len(rows) == len(ODD_ROWS) and near_copies(no_docs).count() == 0
    assert Counter((r.component_id, r.kept) for r in rows if r.doc_id in (1, 2, 7)) == Counter(
        [(1, True), (1, False), (7, True), (7, False)])


def test_common_lines_leave_every_row(spark):
    rows = [(i, f"  Shared LINE \nown {i}\n\nshared line") for i in range(6)] + [(10, None), (11, "own 3"), (12, "shared line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n_lines")
    got = {r.doc_id: r for r in drop_common_lines(docs, min_docs=7).collect()}
    assert got[3].text == "own 3\n" and (got[3].n_lines_, got[3].n_dropped, got[3].n_lines) == (4, 2, 1)
    assert got[12].text == "" and got[12].n_lines_ == 1 and got[12].n_dropped == 1
    assert got[10].text == "" and got[10].n_dropped == 0 and got[11].text == "own 3"


def test_common_lines_of_odd_rows(odd_docs, no_docs):
    assert drop_common_lines(odd_docs, min_docs=2, batches=3).count() == len(ODD_ROWS)
    assert drop_common_lines(no_docs).count() == 0


def test_runs_count_the_lines_of_all_jobs(spark, scratch_dir):
    pick, counts = random.Random(7), Counter()
    for job in range(6):
        lines = Counter({pick.randrange(60): pick.randrange(1, 3) for _ in range(40)})
        counts.update(lines)
        runs = LineRuns(spark, f"{scratch_dir}/it's", min_docs=5, runs_per_level=3)
        runs.add(spark.createDataFrame([(k, -k, n) for k, n in lines.items()], "h1 long, h2 long, docs long"))
        assert Counter(r.h1 for r in runs.common().collect()) == Counter([k for k, n in counts.items() if n >= 5])
    assert len(runs.levels) == 2 and not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def test_a_batch_meets_earlier_runs_without_a_shuffle(spark, scratch_dir):
    runs = LineRuns(spark, scratch_dir + "/runs", min_docs=5)
    for first in (0, 50):
        runs.add(spark.range(first, first + 100).selectExpr("id AS h1", "id AS h2", "1L AS docs"))
    one, other = runs._runs()
    plan = one.join(other.hint("merge"), ["h1", "h2"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_common_lines_equal_plain_counting(spark, scratch_dir):
    pick = random.Random(11)
    words = ["", " ", "Menu", "menu ", "\tMENU", "é", "É", "home", "a b", "x\r"]
    texts = ["\n".join(pick.choice([*words, f"own {i}"]) for _ in range(pick.randrange(9))) for i in range(60)]
    key = lambda line: "".join(c.lower() if c < "\x7f" else c for c in line.strip(" \t\n\v\f\r"))
    holders = Counter(k for t in texts for k in {key(line) for line in t.split("\n")} if k)
    want = {i: "\n".join(line for line in t.split("\n") if holders[key(line)] < 20) for i, t in enumerate(texts)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_common_lines(docs, min_docs=20).collect()} == want

    # A second job with the same folder knows the lines of the first.
    first = drop_common_lines(docs, min_docs=20, batches=2, runs_dir=scratch_dir + "/kept")
    second = drop_common_lines(spark.createDataFrame([(99, "Home\nnew")], docs.schema), min_docs=20, batches=1, runs_dir=scratch_dir + "/kept")
    assert first.count() == 60 and holders["home"] >= 20 and second.first().text == "new"
