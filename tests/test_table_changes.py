"""Changes to tables return the next state, and repeating one changes nothing."""
from ledgerflow.sources import tables as T


def test_changes_by_key_and_by_batch(spark):
    def frame(*rows):
        return spark.createDataFrame(list(rows), "k string, v int, batch string")

    def state(df):
        return sorted(tuple(r) for r in df.select("k", "v", "batch").collect())
    old = frame(("a", 1, "x"), ("b", 2, "x"), ("b", 3, "y"))
    new = frame(("b", 9, "y"), ("c", 9, "y"))
    assert state(T.insert_if_absent(old, new, ["k"])) == [("c", 9, "y")]
    merged = T.upsert(old, new, ["k"])
    assert state(merged) == [("a", 1, "x"), ("b", 9, "y"), ("c", 9, "y")]
    assert state(T.upsert(merged, new, ["k"])) == state(merged)
    assert state(T.replace_keys(old, new.select("k"), new.limit(0), ["k"])) == [("a", 1, "x")]
    replaced = T.replace_batch(old, new, "batch", "y")
    assert state(replaced) == [("a", 1, "x"), ("b", 2, "x"), ("b", 9, "y"), ("c", 9, "y")]
    assert state(T.replace_batch(replaced, new, "batch", "y")) == state(replaced)


def test_only_rows_of_repeated_keys_are_moved(spark):
    rows = spark.createDataFrame(
        [("a", "2025-01-01", 1), ("a", "2025-01-02", 2), ("b", "2025-01-01", 3), ("c", "2025-01-01", 4),
         ("c", "2025-01-01", 4), (None, "2025-01-01", 5), (None, "2025-01-03", 6)], "k string, at string, v int")
    newest = T.latest_by_few(rows, "k", ["at"])
    expected = sorted(map(str, T.latest_by(rows, ["k"], ["at"]).collect()))
    assert sorted(map(str, newest.collect())) == expected and len(expected) == 4
    assert sorted(map(str, T.latest_by_few(rows, "k", ["at"], max_repeated=1).collect())) == expected
    plan = newest._jdf.queryExecution().sparkPlan().toString()
    once, repeated = plan.index("LeftAnti"), plan.index("SortAggregate")
    assert once < repeated < plan.index("LeftSemi")  # rows that occur once reach no aggregate


def test_repeated_keys_are_found_by_short_hashes(spark):
    rows = spark.range(1000).selectExpr("concat('K', id % 900) k")
    found = [r[0] for r in T.repeated_keys(rows, "k").collect()]
    assert len(found) == 100 and 0 <= min(found) and max(found) < 1 << 40


def test_tables_are_written_in_a_compact_codec(spark, tmp_path):
    from ledgerflow.sources.store import TableStore

    TableStore(spark, str(tmp_path), fresh=True).write_at("t", spark.range(3))
    assert list(tmp_path.glob("t/*.zstd.parquet"))
