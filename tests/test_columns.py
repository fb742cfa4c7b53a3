from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from ledgerflow.functions.columns import (
    iso_date, mean_half_up, money, period, ratio_half_up, row_ratio_half_up)


def _half_up(n: Decimal, d: Decimal, k: int) -> float:
    with localcontext() as ctx:
        ctx.prec = 80
        return float((n / d).quantize(Decimal(1).scaleb(-k), rounding=ROUND_HALF_UP))


def test_ratio_rounds_half_away_from_zero_on_exact_quotient(spark):
    cases = [("49.99", "100000000.00", 4), ("1.00", "8.00", 2), ("-1.00", "8.00", 2),
             ("1.00", "-8.00", 2), ("2.00", "3.00", 4), ("0.05", "1.00", 1),
             ("-0.05", "1.00", 1), ("999999999.99", "0.01", 4), ("0.00", "5.00", 4)]
    rows = [(Decimal(n), Decimal(d), k) for n, d, k in cases]
    df = spark.createDataFrame(rows, "n decimal(18,2), d decimal(18,2), k int")
    for k in sorted({c[2] for c in cases}):
        got = (df.filter(F.col("k") == k).select("n", "d", ratio_half_up("n", "d", k).alias("r"))
               .collect())
        for r in got:
            assert r["r"] == _half_up(r["n"], r["d"], k), (r, k)


def test_ratio_is_null_for_zero_or_null_denominator(spark):
    df = spark.createDataFrame([(Decimal("5.00"), Decimal("0.00")), (Decimal("5.00"), None),
                                (None, Decimal("2.00"))], "n decimal(18,2), d decimal(18,2)")
    assert [r[0] for r in df.select(ratio_half_up("n", "d", 4)).collect()] == [None, None, None]


def test_iso_date_accepts_only_valid_yyyy_mm_dd(spark):
    texts = ["2024-02-29", "2024-02-30", "2023-13-01", "31/12/1970", "", None, "2024-2-3",
             " 2024-01-01", "2025-09-30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(iso_date("t")).collect()]
    assert [str(g) if g else None for g in got] == [
        "2024-02-29", None, None, None, None, None, None, None, "2025-09-30"]


def test_money_rounds_half_up_from_shortest_decimal(spark):
    df = spark.createDataFrame([(2.675,), (1.005,), (-0.125,), (None,), (1e17,)], "x double")
    got = [r[0] for r in df.select(money("x")).collect()]
    assert got == [Decimal("2.68"), Decimal("1.01"), Decimal("-0.13"), None, None]


def test_mean_half_up_ignores_nulls(spark):
    df = spark.createDataFrame([(0.5,), (0.55,), (None,), (0.6,)], "x double")
    assert df.agg(mean_half_up("x", 3)).collect()[0][0] == 0.55
    empty = spark.createDataFrame([(None,)], "x double")
    assert empty.agg(mean_half_up("x", 3)).collect()[0][0] is None


def test_period_of_date(spark):
    df = spark.createDataFrame([("2024-03-05",), (None,)], "t string")
    assert [r[0] for r in df.select(period(iso_date("t"))).collect()] == ["2024-03", None]


def test_ratio_matches_decimal_arithmetic_on_random_values(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    cents = st.integers(min_value=-(10**13), max_value=10**13)
    rows = []

    @settings(max_examples=300, deadline=None, database=None)
    @given(cents, cents.filter(lambda d: d != 0), st.integers(min_value=0, max_value=6))
    def collect(n, d, k):
        rows.append((Decimal(n).scaleb(-2), Decimal(d).scaleb(-2), k))

    collect()
    # Exact ties: numerators that sit half a unit between two results.
    rows += [(Decimal("0.05"), Decimal("1.00"), 1), (Decimal("-2.50"), Decimal("1.00"), 0),
             (Decimal("1.25"), Decimal("100.00"), 4)]
    df = spark.createDataFrame(rows, "n decimal(18,2), d decimal(18,2), k int")
    by_k = {}
    for k in range(7):
        for r in (df.filter(F.col("k") == k)
                  .select("n", "d", ratio_half_up("n", "d", k).alias("r")).collect()):
            by_k[(r["n"], r["d"], k)] = r["r"]
    for n, d, k in rows:
        assert by_k[(n, d, k)] == _half_up(n, d, k), (n, d, k)


def test_ratio_of_rows_equals_the_exact_one(spark):
    pairs = [(1.0, 3.0), (-2.0, 3.0), (0.00005, 1.0), (-0.00005, 1.0), (1.00005, 1.0), (1.25, 1000.0), (-1e-9, 7.0),
             (0.0, 5.0), (5.0, 0.0), (None, 2.0), (2.0, None), (3e9, 7.0), (0.3, 0.0007), (1e-12, 1e-12),
             (329408.48, 333632.93), (-1.5, -4.0)]
    df = spark.createDataFrame(pairs, "n double, d double")
    for digits in (4, 6):
        rows = df.select(row_ratio_half_up("n", "d", digits), ratio_half_up("n", "d", digits, scale=10)).collect()
        assert [str(r[0]) for r in rows] == [str(r[1]) for r in rows]


def test_dates_are_read_without_a_date_format(spark):
    df = spark.createDataFrame([("2024-02-29\n",), ("0001-01-01",)], "t string").select(iso_date("t").alias("d"))
    assert [str(r[0]) for r in df.collect()] == ["None", "0001-01-01"]
    assert "gettimestamp" not in df._jdf.queryExecution().analyzed().toString().lower()
