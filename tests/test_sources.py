"""Sources and sinks survive an exact round trip, with odd cells (nulls, tabs in quotes, bad numbers)."""

from pyspark.sql import functions as F

from tessera.sources import text


def test_delimited_round_trip(spark, tmp_path):
    rows = [(1, "plain", 2.5), (2, 'has "quotes"', None), (3, None, -1.0), (4, "ünïcode", 0.0)]
    df = spark.createDataFrame(rows, "id int, s string, x double")
    for sep, comp in (("\t", None), (",", "gzip")):
        out = str(tmp_path / f"t{ord(sep)}")
        text.write_delimited(df, out, sep=sep, compression=comp)
        back = text.read_delimited(spark, out, "id int, s string, x double", sep=sep)
        assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_delimited_bad_cells_become_null(spark, tmp_path):
    p = tmp_path / "bad.tsv"
    p.write_text("1\tabc\t2.0\nx\tdef\tnot-a-number\n\\N\t\\N\t3\n")
    got = text.read_delimited(spark, str(p), "id int, s string, x double").collect()
    assert [tuple(r) for r in got] == [(1, "abc", 2.0), (None, "def", None), (None, None, 3.0)]


def test_fixed_width_round_trip(spark, tmp_path):
    layout = [("station", 1, 6, "string"), ("year", 7, 4, "int"), ("temp", 11, 6, "double")]
    df = spark.createDataFrame([("ABC123", 1999, 12.5), ("XY", 2001, None)], "station string, year int, temp double")
    out = str(tmp_path / "fw")
    text.write_fixed_width(df, out, layout, sentinels={"temp": "9999"})
    back = text.read_fixed_width(spark, out, layout, sentinels={"temp": "9999"})
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert back.filter(F.col("temp").isNull()).count() == 1
