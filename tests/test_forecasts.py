"""Development triangle, ultimate losses and plan comparison on rows worked out by hand."""
from datetime import date
from decimal import Decimal as D

from ledgerflow.operators import forecasts as P


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_triangle_accumulates_and_keeps_empty_cells(spark):
    facts = spark.createDataFrame([
        ("Cyber", 2023, date(2022, 12, 31), D("5.00")),   # reported before its accident year
        ("Cyber", 2023, date(2025, 1, 1), D("7.10")),
        ("Cyber", 2023, date(2026, 1, 1), D("100.00")),   # after the valuation year
        ("Cyber", 2023, None, D("100.00")),
        (None, 2025, None, None),
        ("Cyber", 2026, date(2026, 1, 1), D("1.00")),
        ("Cyber", None, date(2024, 1, 1), D("1.00")),
    ], "line_of_business string, accident_year int, report_date date, incurred_amount decimal(18,2)")
    got = rows(P.reported_claims_triangle(facts, 2025), "line_of_business", "development_period")
    assert got == [(None, 2025, 1, 0, D("0.00")), ("Cyber", 2023, 1, 1, D("5.00")),
                   ("Cyber", 2023, 2, 1, D("5.00")), ("Cyber", 2023, 3, 2, D("12.10"))]


def test_projection_takes_the_newest_factor_and_rounds_once(spark):
    actuarial = spark.createDataFrame([
        ("Cyber", 2024, D("10.01"), D("100.00")), ("Cyber", None, D("1.00"), None),
        ("Marine", 2024, D("-10.01"), None)],
        "line_of_business string, accident_year int, incurred_losses decimal(28,2), "
        "earned_premium decimal(28,2)")
    factors = spark.createDataFrame([
        ("F1", "Cyber", 2024, 2, 9.0, 0.9, "2025-01-01T00:00:00"),
        ("F2", "Cyber", 2024, 2, 1.5, 0.6005, "2025-02-01T00:00:00"),
        ("F3", "Marine", 2024, 2, 1.5, None, None),
        ("F4", "Cyber", 2024, 1, 3.0, 0.1, "2025-03-01T00:00:00")],
        "factor_id string, line_of_business string, accident_year long, development_period long, "
        "ldf double, ultimate_loss_ratio double, extract_ts string")
    got = rows(P.ultimate_loss_projection(actuarial, factors, 2025), "line_of_business",
               "accident_year")
    assert got == [
        ("Cyber", None, None, D("1.00"), None, None, None, None, None, None),
        ("Cyber", 2024, 2, D("10.01"), D("100.00"), D("1.5000"), D("0.601"), D("15.02"),
         D("5.01"), D("60.10")),
        ("Marine", 2024, 2, D("-10.01"), None, D("1.5000"), None, D("-15.02"), D("-5.01"), None)]


def test_plan_keeps_both_sides_of_planned_months(spark):
    plan = spark.createDataFrame([
        ("Cyber", "2025-01", "GWP", 100.004), ("Cyber", "2025-01", "GWP", 100.0),
        ("Cyber", "2025-01", "HEADS", 5.0), ("Cyber", "2025-02", "LOSS", None)],
        "line_of_business string, period string, metric string, planned_amount double")
    tb = spark.createDataFrame([
        ("REVENUE", "Cyber", "2025-01", D("150.00")), ("LOSS", "Cyber", "2025-02", D("2.00")),
        ("RESERVE", "Cyber", "2025-02", D("3.00")), ("EXPENSE", None, "2025-02", D("4.00")),
        ("EXPENSE", "Cyber", "2024-12", D("9.00"))],
        "gl_category string, line_of_business string, posting_period string, balance decimal(28,2)")
    got = rows(P.plan_vs_actual(plan, tb), "line_of_business", "period", "metric")
    assert got == [
        (None, "2025-02", "EXPENSE", D("0.00"), D("4.00"), D("4.00"), None),
        ("Cyber", "2025-01", "GWP", D("200.00"), D("150.00"), D("-50.00"), -0.25),
        ("Cyber", "2025-01", "HEADS", D("5.00"), None, None, None),
        ("Cyber", "2025-02", "LOSS", D("0.00"), D("5.00"), D("5.00"), None)]
