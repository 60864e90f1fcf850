"""Write-once intermediate tables: exact round trip, empty results and location."""

from orderloom.session import materialize

DDL = "k string, v bigint, levels array<struct<px:double,sz:double,n:bigint>>"


def test_materialize_round_trips_rows_and_keeps_the_schema_of_empty_results(spark):
    rows = [("a", 1, [(0.5, 2.0, 0)]), ("b", None, None), ("a", 1, [(0.5, 2.0, 0)]), ("c", 3, [])]
    df = spark.createDataFrame(rows, DDL)
    out = materialize(df, "round-trip")
    assert out.schema == df.schema
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    empty = materialize(df.where("false"), "empty")
    assert empty.schema == df.schema and empty.count() == 0
    folder = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert out.inputFiles() and all(folder in f for f in out.inputFiles())
