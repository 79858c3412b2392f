"""Running aggregates, count windows and sessions against short sequential models,
with buckets far smaller than the data so that every prefix crosses bucket edges."""

import random

from pyspark.sql import functions as F

from tidewater.operators.running import (
    first_row, running_aggregates, running_count, running_max, running_max_by, running_min,
    running_min_by, running_sum,
)
from tidewater.operators.windows import count_windows, gap_sessions, pending_count_windows


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    keys = ["a", "b", None, "c"]
    order = rnd.sample(range(1, 5 * n), n)
    # values with many ties; the key None is a group of its own
    return [(rnd.choice(keys), o, rnd.randint(-3, 3), f"p{o}") for o in order]


def _model(rows, include_current=True):
    out = {}
    for k in {r[0] for r in rows}:
        seen = []
        for r in sorted((r for r in rows if r[0] == k), key=lambda r: r[1]):
            if include_current:
                seen.append(r)
            vals = [s[2] for s in seen]
            mn = min(seen, key=lambda s: (s[2], s[1])) if seen else None
            mx = max(seen, key=lambda s: (s[2], -s[1])) if seen else None
            out[r[1]] = (sum(vals) if seen else None, len(seen) or None, min(vals) if seen else None,
                         max(vals) if seen else None, mn[1] if mn else None, mx[1] if mx else None)
            if not include_current:
                seen.append(r)
    return out


def test_running_aggregates_cross_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, o long, v int, p string")
    aggs = {"s": running_sum("v"), "n": running_count(), "mn": running_min("v"), "mx": running_max("v"),
            "mnb": running_min_by("v", "p"), "mxb": running_max_by("v", "p"), "f": first_row("p")}
    got = running_aggregates(df, ["k"], "o", aggs, bucket_width=37).select(
        "o", "k", "s", "n", "mn", "mx", F.col("mnb.order").alias("mnb"),
        (-F.col("mxb.order")).alias("mxb"), F.col("f.p").alias("f")).collect()
    model = _model(rows)
    firsts = {k: "p%d" % min(r[1] for r in rows if r[0] == k) for k in {r[0] for r in rows}}
    assert len(got) == len(rows)
    for r in got:
        assert (r.s, r.n, r.mn, r.mx, r.mnb, r.mxb) == model[r.o]
        assert r.f == firsts[r.k]


def test_running_exclusive_prefix(spark):
    rows = _rows(seed=3, n=200)
    df = spark.createDataFrame(rows, "k string, o long, v int, p string")
    got = running_aggregates(df, ["k"], "o", {"s": running_sum("v"), "mx": running_max("v")},
                             include_current=False, bucket_width=11).collect()
    model = _model(rows, include_current=False)
    for r in got:
        assert (r.s, r.mx) == (model[r.o][0], model[r.o][3])


def test_count_windows_and_pending(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([1, 2, 3]), o, rnd.randint(0, 9)) for o in range(1, 300)]
    rows += [(4, 1000 + i, 1) for i in range(9)]      # n - 1 rows: nothing complete
    rows += [(5, 2000 + i, 2) for i in range(20)]     # 2n rows: nothing pending
    df = spark.createDataFrame(rows, "k long, o long, v int")
    got = {(r.k, r.group_no): (r.value_sum, r.last_o)
           for r in count_windows(df, ["k"], "o", "v", 10, bucket_width=13).collect()}
    pend = {r.k: (r.pending_count, r.pending_sum)
            for r in pending_count_windows(df, ["k"], "o", "v", 10, bucket_width=13).collect()}
    want, want_pend = {}, {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        for g in range(len(seq) // 10):
            chunk = seq[g * 10:(g + 1) * 10]
            want[(k, g + 1)] = (sum(c[2] for c in chunk), chunk[-1][1])
        rest = seq[len(seq) - len(seq) % 10:]
        if rest:
            want_pend[k] = (len(rest), sum(c[2] for c in rest))
    assert got == want
    assert pend == want_pend


def test_gap_sessions_match_sequential_model(spark):
    rnd = random.Random(11)
    rows = []
    for k in ["u1", "u2", None]:
        t = 0
        for _ in range(150):
            t += rnd.choice([0, 1, 2, 5, 5, 6, 30])   # ties, exactly-gap steps, long breaks
            rows.append((k, t * 1_000_000))
    df = spark.createDataFrame(rows, "k string, t long")
    got = gap_sessions(df, ["k"], "t", 5_000_000, bucket_us=7_000_000).collect()
    want = {}
    for k in ["u1", "u2", None]:
        start, prev = None, None
        for t in sorted(r[1] for r in rows if r[0] == k):
            if prev is None or t - prev > 5_000_000:
                start = t
            want.setdefault((k, t), start)
            prev = t
    assert all(want[(r.k, r.t)] == r.session_start_us for r in got)
    assert len(got) == len(rows)
