"""The written deliverables of the jobs: text lines, side outputs, quarantines and
per-result folders."""

from tidewater.plans import cabs, clickstream, fraud, friends, sensors, staff


def test_fraud_alerts_written_one_line_each(spark, odd_dir, scratch_dir):
    alerts = fraud.fraud_alerts(spark, odd_dir, output_dir=f"{scratch_dir}/alerts")
    lines = spark.read.text(f"{scratch_dir}/alerts")
    first_fields = sorted(tuple(r.value.split(",")[:3]) for r in lines.collect())
    assert first_fields == sorted((r.rule, str(r.feed_offset), r.txn_id) for r in alerts.collect())
    assert all(r.value.split(",")[0] in {"flagged_customer", "lost_card", "velocity", "city_change"}
               for r in lines.collect())


def test_site_report_writes_each_result_to_its_own_folder(spark, odd_dir, scratch_dir):
    out = f"{scratch_dir}/report"
    clicks = clickstream.site_report(spark, odd_dir, output_dir=out)
    assert clicks.count() == clickstream.site_clicks(spark, odd_dir).count()
    for name, job in (("most_least_clicked", clickstream.site_most_least_clicked),
                      ("distinct_users", clickstream.site_distinct_users),
                      ("avg_time_spent", clickstream.user_avg_time_spent)):
        assert spark.read.parquet(f"{out}/{name}").count() == job(spark, odd_dir).count()


def test_cab_quarantine_keeps_unreadable_rows(spark, odd_dir, scratch_dir):
    cabs.cab_trip_load(spark, odd_dir, quarantine_dir=f"{scratch_dir}/q")
    q = spark.read.parquet(f"{scratch_dir}/q").collect()
    assert q and all(r.passengers != "'null'" and not r.passengers.lstrip("+-").isdigit() for r in q)


def test_odd_even_side_outputs(spark, odd_dir, scratch_dir):
    tagged = sensors.reading_odd_even_split(spark, odd_dir, f"{scratch_dir}/odd", f"{scratch_dir}/even")
    odd = [int(r.value) for r in spark.read.text(f"{scratch_dir}/odd").collect()]
    even = [int(r.value) for r in spark.read.text(f"{scratch_dir}/even").collect()]
    assert all(v % 2 for v in odd) and not any(v % 2 for v in even)
    assert len(odd) + len(even) == tagged.where("value IS NOT NULL").count()


def test_location_lines_are_space_separated(spark, odd_dir, scratch_dir):
    rows = staff.staff_location_join(spark, odd_dir, output_dir=f"{scratch_dir}/loc")
    lines = sorted(r.value for r in spark.read.text(f"{scratch_dir}/loc").collect())
    assert lines == sorted(" ".join(v or "" for v in r) for r in rows.collect())


def test_graph_vertices_delivered(spark, odd_dir, scratch_dir):
    edges = friends.friends_graph_build(spark, odd_dir, vertices_dir=f"{scratch_dir}/v")
    ends = {r.src for r in edges.collect()} | {r.dst for r in edges.collect()}
    assert {r.vertex for r in spark.read.parquet(f"{scratch_dir}/v").collect()} == ends
