"""Delimited lines, sinks and scalar expressions on small made-up rows."""

from pyspark.sql import Row

from tidewater.functions.scalars import ascii_words, space_tokens, utc_time
from tidewater.sources.sinks import read_delimited, write_delimited, write_lines
from tidewater.sources.text import Field, parse_delimited

FIELDS = [Field("id", "bigint"), Field("name"), Field("note", empty_as_null=True), Field("n", "int")]


def test_parse_keeps_good_lines_and_quarantines_the_rest(spark):
    lines = spark.createDataFrame([(v,) for v in [
        "1,ann ,,5",          # trailing space kept, empty note is null
        "+2,bob,x,-3",        # signed numbers
        "3,cy,x",             # short row
        "4,dee,x,5,extra",    # long row
        "5,eve,x,",           # empty number
        "x6,fay,x,1",         # bad number
        "7,gus,x,99999999999",  # beyond 32 bits
        "",                   # empty line
        None,                 # missing line
    ]], "value string")
    rows, quarantine = parse_delimited(lines, FIELDS, ",")
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "ann ", None, 5), (2, "bob", "x", -3)]
    assert quarantine.count() == 7
    assert {r.reason for r in quarantine.collect()} == {"field count", "unreadable field"}


def test_lines_sink_keeps_empty_fields(spark, scratch_dir):
    df = spark.createDataFrame([Row(a=1, b=None, c="x")], "a int, b string, c string")
    write_lines(df, f"{scratch_dir}/lines", sep=" ")
    assert [r.value for r in spark.read.text(f"{scratch_dir}/lines").collect()] == ["1  x"]


def test_delimited_round_trip_with_nulls_and_microseconds(spark, scratch_dir):
    df = spark.sql("SELECT 1L AS id, CAST(NULL AS INT) AS v, TIMESTAMP'2026-01-01 00:00:00.123456' AS t")
    write_delimited(df, f"{scratch_dir}/csv", sep=";")
    back = read_delimited(spark, f"{scratch_dir}/csv", df.schema, sep=";")
    assert back.collect() == df.collect()


def test_time_parse_is_utc_and_strict(spark):
    df = spark.createDataFrame([("2026-01-01 00:00:05",), ("2026-02-30 25:61:00",), ("",)], "t string")
    got = [r.ms for r in df.select(utc_time("t").cast("double").alias("ms")).collect()]
    assert got == [1767225605.0, None, None]


def test_tokenizers(spark):
    # made-up lines with accents, punctuation, tabs and double spaces
    df = spark.createDataFrame([("Café, to be--OR not_2b!",), ("  a\tb  c ",)], "value string")
    words = [r.w for r in df.select(ascii_words("value").alias("w")).collect()]
    assert words == [["caf", "to", "be", "or", "not_2b"], ["a", "b", "c"]]
    spaces = [r.w for r in df.select(space_tokens("value").alias("w")).collect()]
    assert spaces == [["Café,", "to", "be--OR", "not_2b!"], ["a\tb", "c"]]


def test_writers_refuse_an_existing_folder(spark, scratch_dir):
    import pytest
    from pyspark.errors import AnalysisException
    df = spark.createDataFrame([(1,)], "a int")
    write_lines(df, f"{scratch_dir}/once")
    with pytest.raises(AnalysisException):
        write_lines(df, f"{scratch_dir}/once")
    assert [r.value for r in spark.read.text(f"{scratch_dir}/once").collect()] == ["1"]


def test_delimited_text_keeps_spaces_empty_text_and_null(spark, scratch_dir):
    from tidewater.sources.sinks import read_delimited, write_delimited

    rows = [(1, "pen "), (2, " pen"), (3, ""), (4, None), (5, 'a;"b"')]
    df = spark.createDataFrame(rows, "n int, t string")
    write_delimited(df, f"{scratch_dir}/texts", sep=";")
    assert sorted(map(tuple, read_delimited(spark, f"{scratch_dir}/texts", df.schema, sep=";").collect())) == rows


def test_delimited_files_tell_null_from_empty_text(spark, scratch_dir):
    # Made-up texts, among them ones that other tools use for null.
    rows = [(1, None), (2, ""), (3, r"\N"), (4, "null"), (5, " a;b "), (6, '"')]
    table = spark.createDataFrame(rows, "n int, t string")
    write_delimited(table.coalesce(1), f"{scratch_dir}/d", sep=";")
    lines = [r.value for r in spark.read.text(f"{scratch_dir}/d").collect()]
    assert lines[:3] == ["n;t", "1;", '2;""']
    assert sorted(map(tuple, read_delimited(spark, f"{scratch_dir}/d", table.schema, sep=";").collect())) == rows
