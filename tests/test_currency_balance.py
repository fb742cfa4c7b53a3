"""The booked trial balance per currency."""
from decimal import Decimal

from ledgerflow.operators.ledger import currency_trial_balance, trial_balance


def test_currencies_stay_apart_and_add_up_to_the_trial_balance(spark):
    gl = spark.createDataFrame(
        [("4000", "Premium", "REVENUE", "Cyber", None, "2024-01", c, None if a is None else Decimal(a))
         for c, a in (("USD", "1.10"), ("USD", None), ("EUR", "2.20"), ("eur", "3.00"))],
        "account_code string, account_name string, gl_category string, line_of_business string, "
        "region string, posting_period string, currency string, amount decimal(18,2)")
    rows = {r["currency"]: (r["balance"], r["posting_count"]) for r in currency_trial_balance(gl).collect()}
    assert rows == {"USD": (Decimal("1.10"), 2), "EUR": (Decimal("2.20"), 1), "eur": (Decimal("3.00"), 1)}
    total = trial_balance(gl).first()
    assert (total["balance"], total["posting_count"]) == (Decimal("6.30"), 4)
