"""General ledger: posting rules, trial balances, the period calendar and ceded reinsurance.

The ledger is single-entry: revenue and costs are both positive amounts, currencies are
summed together, and "earned" premium is written premium. Each line has two time axes:
``posting_period`` (when it was booked) and ``origin_period`` (the month the event
belongs to). Summing by the first gives the booked view, where closed months never change;
summing by the second gives the restated view.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import mean_half_up, period
from ledgerflow.schemas import BALANCE, GL_DETAIL, MONEY, PERIOD_CONTROL
from ledgerflow.sources.tables import align_to_schema

# Chart of accounts used by the posting rules: code, name, category.
ACCOUNTS = {
    "4000": ("Gross Written Premium", "REVENUE"),
    "5000": ("Losses Paid", "LOSS"),
    "5100": ("Loss Reserves", "RESERVE"),
    "6100": ("Broker Commission", "EXPENSE"),
    "6200": ("Taxes & Fees", "EXPENSE"),
}

#: Lines of these accounts name the fee they come from, all others what they refer to.
FEE_ACCOUNTS = ("6100", "6200")
CLAIM_ACCOUNTS = ("5000", "5100")

ORIGINAL = "ORIGINAL"
PRIOR_PERIOD_ADJ = "PRIOR_PERIOD_ADJ"
LATE_ADJ = "LATE_ADJ"

GL_COLUMNS = (
    "source_line_id", "account_code", "source_ref", "ref_type", "line_of_business", "region",
    "currency", "account_name", "gl_category", "amount", "posting_date", "entry_type",
    "posting_period", "origin_period", "gl_id",
)

TB_KEYS = ("account_code", "account_name", "gl_category", "line_of_business", "region")


def account_name(code):
    """Account name for a code column, as a CASE over the chart of accounts."""
    expr = None
    for acct, (name, _) in ACCOUNTS.items():
        expr = (F.when(code == acct, F.lit(name)) if expr is None
                else expr.when(code == acct, F.lit(name)))
    return expr


def account_category(code):
    expr = None
    for acct, (_, cat) in ACCOUNTS.items():
        expr = (F.when(code == acct, F.lit(cat)) if expr is None
                else expr.when(code == acct, F.lit(cat)))
    return expr


def _line(account: str, amount, posting_date, source_ref, ref_type: str, source_line_id):
    return F.struct(
        source_line_id.alias("source_line_id"), F.lit(account).alias("account_code"),
        source_ref.alias("source_ref"), F.lit(ref_type).alias("ref_type"),
        amount.cast(MONEY).alias("amount"), posting_date.alias("posting_date"),
    )


def post_events(df: DataFrame, lines: list, keep) -> DataFrame:
    """Maps each source row to zero or more posting lines in one scan of ``df``.

    ``lines`` are struct Columns built with the posting rule's account; ``keep`` is a
    predicate on a line struct that decides whether the line is posted.
    """
    return df.select(
        "line_of_business", "region", F.coalesce(F.col("currency"), F.lit("USD")).alias("currency"),
        F.inline(F.filter(F.array(*lines), keep)),
    )


def _dealt_by_month(lines: DataFrame) -> DataFrame:
    """The lines with those of a month together and in order, ready to be written by month.

    They are moved and sorted before the columns that follow from others are added: whole ledger
    lines are much wider and can outgrow the memory of the task that sorts them."""
    account = F.col("account_code")
    return (lines.withColumn("source_line_id", F.when(account.isin(*FEE_ACCOUNTS), F.col("source_line_id")))
            .drop("ref_type").hint("rebalance", "posting_period").sortWithinPartitions("posting_period")
            .withColumns({
                "source_line_id": F.when(account.isin(*FEE_ACCOUNTS), F.col("source_line_id"))
                .otherwise(F.col("source_ref")),
                "ref_type": F.when(account.isin(*CLAIM_ACCOUNTS), F.lit("CLAIM")).otherwise(F.lit("POLICY"))}))


def _finish(lines: DataFrame, entry_type: str, posted_at: datetime | None, by_month: bool) -> DataFrame:
    lines = lines.withColumn("posting_period", period("posting_date"))
    if by_month:
        lines = _dealt_by_month(lines)
    out = lines.select(
        "source_line_id", "account_code", "source_ref", "ref_type", "line_of_business", "region",
        "currency", account_name(F.col("account_code")).alias("account_name"),
        account_category(F.col("account_code")).alias("gl_category"), "amount", "posting_date",
        F.lit(entry_type).alias("entry_type"), "posting_period",
        F.col("posting_period").alias("origin_period"),
        F.concat_ws("-", "ref_type", "source_ref", "account_code", F.lit(entry_type),
                    "posting_period").alias("gl_id"),
        (F.lit(posted_at).cast("timestamp") if posted_at else F.current_timestamp())
        .alias("_posted_at"),
        F.lit(False).alias("_late_arrival"), F.lit(None).cast("date").alias("_booking_date"),
        F.lit(None).cast("string").alias("_batch_id"), F.lit(0).cast("bigint").alias("_batch_seq"),
    )
    return align_to_schema(out, GL_DETAIL)


def gl_detail(fact_pol: DataFrame, fact_fee: DataFrame, fact_clm: DataFrame,
              posted_at: datetime | None = None, by_month: bool = False) -> DataFrame:
    """The base load's ledger lines: premium, commission, taxes and fees, losses, reserves.

    Each fact is scanned once; a fee maps to 6100 or 6200 by type and a claim to up to two
    lines. ``gl_id`` is not unique (several fees share policy and account), so lines carry
    ``source_line_id`` and are never deduplicated on ``gl_id``. With ``by_month``, the lines of a
    month are dealt to few tasks, and those of a very full month to several.
    """
    premium = post_events(
        fact_pol,
        [_line("4000", F.col("gross_written_premium"), F.col("inception_date"),
               F.col("policy_id"), "POLICY", F.col("policy_id"))],
        lambda s: F.coalesce(s["amount"] > 0, F.lit(False)))
    fee_type = F.col("fee_type")
    fees = post_events(
        fact_fee,
        [_line("6100", F.col("amount"), F.col("billed_date"), F.col("policy_id"), "POLICY",
               F.col("fee_id")),
         _line("6200", F.col("amount"), F.col("billed_date"), F.col("policy_id"), "POLICY",
               F.col("fee_id"))],
        lambda s: ((s["account_code"] == "6100") & (fee_type == "BROKER_COMMISSION"))
        | ((s["account_code"] == "6200") & fee_type.isin("TAX", "SURCHARGE", "POLICY_FEE")))
    claims = post_events(
        fact_clm,
        [_line("5000", F.col("paid_amount"), F.col("loss_date"), F.col("claim_id"), "CLAIM",
               F.col("claim_id")),
         _line("5100", F.col("reserve_amount"), F.col("report_date"), F.col("claim_id"), "CLAIM",
               F.col("claim_id"))],
        lambda s: F.coalesce(s["amount"] > 0, F.lit(False)))
    lines = premium.unionByName(fees).unionByName(claims)
    return _finish(lines, ORIGINAL, posted_at, by_month)


def trial_balance(gl: DataFrame, *period: str) -> DataFrame:
    """Balance and line count by account, line, region and period (by default the posting
    month); NULLs form groups."""
    return gl.groupBy(*TB_KEYS, *(period or ("posting_period",))).agg(
        F.sum("amount").cast(BALANCE).alias("balance"),
        F.count(F.lit(1)).alias("posting_count"),
    )


def currency_trial_balance(gl: DataFrame) -> DataFrame:
    """The booked trial balance per currency; amounts of different currencies never add up."""
    return trial_balance(gl, "posting_period", "currency")


def trial_balance_by_origin(gl: DataFrame) -> DataFrame:
    return trial_balance(gl, "origin_period")


def register_periods(calendar: DataFrame, periods: DataFrame) -> DataFrame:
    """Adds unseen months as OPEN; existing rows are kept as they are.

    ``periods`` has one column, ``posting_period``; NULL months are ignored.
    """
    new = (periods.select("posting_period").filter(F.col("posting_period").isNotNull()).distinct()
           .join(calendar.select("posting_period"), "posting_period", "left_anti")
           .select("posting_period", F.lit("OPEN").alias("status"),
                   F.lit(None).cast("timestamp").alias("closed_at"),
                   F.lit(None).cast("string").alias("closed_by")))
    return align_to_schema(calendar, PERIOD_CONTROL).unionByName(new)


class PeriodCloseError(ValueError):
    """Raised when a close would not precede an open booking month."""


def check_close(calendar: DataFrame, through: str, booking_month: str) -> None:
    """Refuses a close unless ``through`` precedes the booking month and that month is OPEN."""
    if not through < booking_month:
        raise PeriodCloseError(f"close through {through} must precede booking month {booking_month}")
    status = (calendar.filter(F.col("posting_period") == booking_month)
              .select("status").limit(1).collect())
    if not status or status[0][0] != "OPEN":
        raise PeriodCloseError(f"booking month {booking_month} is not OPEN")


def close_periods(calendar: DataFrame, through: str, booking_month: str, actor: str,
                  closed_at: datetime, validate: bool = True) -> DataFrame:
    """OPEN months up to ``through`` (text order) become CLOSED; none ever reopens."""
    if validate:
        check_close(calendar, through, booking_month)
    closing = (F.col("status") == "OPEN") & (F.col("posting_period") <= F.lit(through))
    return calendar.select(
        "posting_period",
        F.when(closing, F.lit("CLOSED")).otherwise(F.col("status")).alias("status"),
        F.when(closing, F.lit(closed_at).cast("timestamp")).otherwise(F.col("closed_at"))
        .alias("closed_at"),
        F.when(closing, F.lit(actor)).otherwise(F.col("closed_by")).alias("closed_by"),
    )


def period_status(calendar: DataFrame) -> DataFrame:
    return calendar.groupBy("status").agg(
        F.count(F.lit(1)).alias("periods"),
        F.min("posting_period").alias("first_period"),
        F.max("posting_period").alias("last_period"),
    )


def reinsurance_ceded(treaty: DataFrame) -> DataFrame:
    """Treaties, ceded premium and unweighted mean share by line and treaty type."""
    return treaty.groupBy("line_of_business", "treaty_type").agg(
        F.count(F.lit(1)).alias("treaties"),
        F.sum("ceded_premium").cast(BALANCE).alias("ceded_premium"),
        mean_half_up("ceded_share", 3, scale=10).alias("avg_ceded_share"),
    )


def backfill_ledger(gl: DataFrame) -> DataFrame:
    """Brings a ledger written before late-arrival support to the current layout.

    Added columns get their base-load meaning: ORIGINAL entries, origin month equal to the
    posting month, not late. Present non-NULL values are kept, so it is idempotent.
    """
    from ledgerflow.sources.tables import evolve_and_backfill

    return evolve_and_backfill(gl, {
        "entry_type": F.lit(ORIGINAL),
        "origin_period": F.col("posting_period"),
        "_late_arrival": F.lit(False),
    })
