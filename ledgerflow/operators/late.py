"""Late-arriving claim facts booked as adjusting journals.

A late batch carries new claims and revised versions of known ones. Instead of reposting
history, the ledger's current position per claim, account and origin month is compared
with what the claim now requires, and only the difference is posted. A difference that
belongs to a closed month is booked in the batch's booking month (PRIOR_PERIOD_ADJ), so
closed months never change; one that belongs to an open month lands there (LATE_ADJ).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import period, period_start
from ledgerflow.functions.joins import among, bounded_broadcast
from ledgerflow.operators.conform import claim_columns, dedup_latest
from ledgerflow.operators.ledger import (
    LATE_ADJ,
    PRIOR_PERIOD_ADJ,
    account_category,
    account_name,
    trial_balance_by_origin,
)
from ledgerflow.operators.quality import SUITE, flag_rows
from ledgerflow.schemas import BALANCE, GL_DETAIL, LATE_ARRIVAL_LOG, MONEY
from ledgerflow.sources.tables import align_to_schema, insert_if_absent

LATE_REPORTED = "LATE_REPORTED"
DEVELOPMENT = "DEVELOPMENT"
LOSS_ACCOUNTS = ("5000", "5100")
CALENDAR_ROWS = 100_000


def batch_id_for(booking: date) -> str:
    """``yyyyMMdd_LATE`` for a booking date."""
    return f"{booking:%Y%m%d}_LATE"


def screen_late_claims(batch: DataFrame, clean_policies: DataFrame) -> DataFrame:
    """Dedups, conforms and flags a late batch with the claim rules.

    Exact copies count once, the newest row per claim id wins, and rows without a claim id
    are each kept (and rejected by the not-null rule). The policy reference is checked
    against clean policies; a NULL policy id passes it, as in the base load.
    """
    deduped = dedup_latest(batch, "claim_id", keep_null_keys=True)
    # Only the batch's policy ids matter, so the fact-sized policy table is filtered in place.
    policies = among(clean_policies.select("policy_id"), batch, "policy_id")
    return flag_rows(claim_columns(deduped), SUITE["claim"], {"policy": policies})


def delivery_day(extract_ts: str = "extract_ts") -> Column:
    """The day a late fact was delivered, NULL if its time stamp names none. Months and days may
    have one digit."""
    return F.split_part(F.split_part(F.trim(extract_ts), F.lit("T"), F.lit(1)), F.lit(" "),
                        F.lit(1)).try_cast("date")


def undated_facts(facts: DataFrame) -> DataFrame:
    """Late facts that no batch can take because they lack a delivery date, as quarantine rows."""
    return (facts.filter(delivery_day().isNull())
            .withColumns({"_dq_failed_rules": F.lit("LATE_extract_ts"), "_dq_status": F.lit("FAIL")}))


def superseded_facts(batch: DataFrame, claims: DataFrame) -> DataFrame:
    """Late facts that are older than what is known of their claim: a delivery that was
    overtaken by a later one. They are recorded, but must not replace newer values."""
    known = among(claims.select("claim_id", F.col("extract_ts").alias("_known_ts")), batch, "claim_id")
    # As text where a time stamp cannot be read.
    older = F.coalesce(F.col("extract_ts").try_cast("timestamp") < F.col("_known_ts").try_cast("timestamp"),
                       F.col("extract_ts") < F.col("_known_ts"))
    return (batch.join(known, "claim_id").filter(older)
            .drop("_known_ts").select(*batch.columns))


def classify_late_facts(batch: DataFrame, known_claims: DataFrame) -> DataFrame:
    """LATE_REPORTED for a claim id unseen among clean claims, DEVELOPMENT otherwise."""
    ids = batch.select("claim_id").filter(F.col("claim_id").isNotNull()).distinct()
    # Known ids are looked up for the batch's ids only, then joined back to the batch ids.
    known = (among(known_claims.select("claim_id"), batch, "claim_id").distinct()
             .withColumn("_known", F.lit(True)))
    return ids.join(known, "claim_id", "left").select(
        "claim_id",
        F.when(F.col("_known"), F.lit(DEVELOPMENT)).otherwise(F.lit(LATE_REPORTED))
        .alias("late_type"))


def merge_rows(clean_rows: DataFrame, booking: date) -> DataFrame:
    """A batch's clean claim rows stamped as late arrivals, ready to upsert on claim_id."""
    return clean_rows.withColumns({
        "_late_arrival": F.lit(True),
        "_booking_date": F.lit(booking).cast("date"),
    })


def required_postings(claims: DataFrame) -> DataFrame:
    """Two lines per claim, even at zero: paid in the loss month, reserve in the report month.

    Carries the claim attributes that journals and the log need.
    """
    rows = F.array(
        F.struct(F.lit("5000").alias("account_code"), period("loss_date").alias("origin_period"),
                 F.col("paid_amount").cast(MONEY).alias("required"),
                 F.col("loss_date").alias("required_date")),
        F.struct(F.lit("5100").alias("account_code"), period("report_date").alias("origin_period"),
                 F.col("reserve_amount").cast(MONEY).alias("required"),
                 F.col("report_date").alias("required_date")),
    )
    return claims.select("claim_id", "line_of_business", "region", "currency", "report_lag_days",
                         F.inline(rows))


def claim_lines(gl: DataFrame, claim_keys: DataFrame) -> DataFrame:
    """All ledger lines of the given claims."""
    return among(gl.filter(F.col("ref_type") == "CLAIM"),
                 claim_keys.select(F.col("claim_id").alias("source_ref")), "source_ref").select(*gl.columns)


def condensed_lines(gl: DataFrame) -> DataFrame:
    """One line per claim, account and origin month instead of all that were posted there: their
    sum, with the attributes of the latest. Condensed lines can be condensed again together with
    later ones."""
    latest = ("_batch_seq", "posting_date", "gl_id", "line_of_business", "region", "currency")
    return (gl.filter(F.col("ref_type") == "CLAIM")
            .groupBy("source_ref", "ref_type", "account_code", "origin_period")
            .agg(F.sum("amount").cast(BALANCE).alias("amount"), F.max(F.struct(*latest)).alias("_latest"))
            .select("source_ref", "ref_type", "account_code", "origin_period", "amount", "_latest.*"))


def base_positions(gl: DataFrame) -> DataFrame:
    """``condensed_lines`` of the base load. It posts each claim once to an account, so every line
    is condensed already and stays where it is."""
    return gl.filter(F.col("ref_type") == "CLAIM").select(
        "source_ref", "ref_type", "account_code", "origin_period", F.col("amount").cast(BALANCE).alias("amount"),
        "_batch_seq", "posting_date", "gl_id", "line_of_business", "region", "currency")


def ledger_positions(required: DataFrame, lines: DataFrame) -> DataFrame:
    """What the ledger holds per claim, account and origin month beside what the claim requires;
    either is 0 where it is missing."""
    r = required.alias("r")
    b = lines.alias("b")
    same = ((F.col("r.claim_id") == F.col("b.source_ref"))
            & (F.col("r.account_code") == F.col("b.account_code"))
            & F.col("r.origin_period").eqNullSafe(F.col("b.origin_period")))
    booked, needed = (F.coalesce(F.col(c), F.lit(0)).cast(BALANCE) for c in ("b.amount", "r.required"))
    return r.join(b, same, "full_outer").select(
        F.coalesce("r.claim_id", "b.source_ref").alias("claim_id"),
        F.coalesce("r.account_code", "b.account_code").alias("account_code"),
        F.coalesce("r.origin_period", "b.origin_period").alias("origin_period"),
        booked.alias("booked"), needed.alias("required"), (needed - booked).cast(BALANCE).alias("difference"))


def booked_positions(gl: DataFrame, claim_keys: DataFrame) -> DataFrame:
    """What the ledger holds per claim, loss account and origin month, originals and earlier
    adjustments alike. Reads only claim lines of the affected claims."""
    lines = (gl.filter((F.col("ref_type") == "CLAIM") & F.col("account_code").isin(*LOSS_ACCOUNTS))
             .join(claim_keys.select(F.col("claim_id").alias("source_ref")).distinct(),
                   "source_ref", "left_semi"))
    return lines.groupBy(F.col("source_ref").alias("claim_id"), "account_code", "origin_period").agg(
        F.sum("amount").cast(BALANCE).alias("booked"))


def delta_journals(required: DataFrame, booked: DataFrame) -> DataFrame:
    """Required minus booked per claim, account and origin month; zeros dropped.

    Both sides are kept when unmatched (a missing side counts 0), so a date moved to
    another month reverses the old month and posts the new one. Months are matched
    null-safely, so a claim without a date keeps a single position.
    """
    r = required.alias("r")
    b = booked.alias("b")
    on = ((F.col("r.claim_id") == F.col("b.claim_id"))
          & (F.col("r.account_code") == F.col("b.account_code"))
          & F.col("r.origin_period").eqNullSafe(F.col("b.origin_period")))
    zero = F.lit(0).cast(BALANCE)
    joined = r.join(b, on, "full_outer")
    prev = F.coalesce(F.col("b.booked"), zero).cast(BALANCE)
    now = F.coalesce(F.col("r.required").cast(BALANCE), zero).cast(BALANCE)
    return joined.select(
        F.coalesce("r.claim_id", "b.claim_id").alias("claim_id"),
        F.coalesce("r.account_code", "b.account_code").alias("account_code"),
        F.when(F.col("r.claim_id").isNotNull(), F.col("r.origin_period"))
        .otherwise(F.col("b.origin_period")).alias("origin_period"),
        prev.alias("previously_booked"), now.alias("now_required"),
        (now - prev).cast(BALANCE).alias("adjustment"),
        F.col("r.required_date").alias("required_date"),
        F.col("r.claim_id").isNotNull().alias("_has_required"),
    ).filter(F.col("adjustment") != 0)


def route_journals(deltas: DataFrame, calendar: DataFrame, booking: date) -> DataFrame:
    """CLOSED origin month: PRIOR_PERIOD_ADJ in the booking month on the booking date.
    OPEN or unregistered: LATE_ADJ in the origin month, on the required date or else the
    first of that month."""
    # The calendar has one row per month: bounded by the time span, not the data volume.
    cal = bounded_broadcast(calendar.select(F.col("posting_period").alias("_cal_period"),
                                            F.col("status").alias("_status")), CALENDAR_ROWS)
    booking_lit = F.lit(booking).cast("date")
    closed = F.coalesce(F.col("_status") == "CLOSED", F.lit(False))
    joined = deltas.join(cal, deltas["origin_period"] == cal["_cal_period"], "left")
    return joined.select(
        *[c for c in deltas.columns if not c.startswith("_")],
        F.when(closed, F.lit(PRIOR_PERIOD_ADJ)).otherwise(F.lit(LATE_ADJ)).alias("entry_type"),
        F.when(closed, F.date_format(booking_lit, "yyyy-MM")).otherwise(F.col("origin_period"))
        .alias("posting_period"),
        F.when(closed, booking_lit)
        .otherwise(F.coalesce(F.when(F.col("_has_required"), F.col("required_date")),
                              period_start(F.col("origin_period"))))
        .alias("posting_date"),
    )


def journal_attributes(gl: DataFrame, merged_claims: DataFrame, claim_keys: DataFrame) -> DataFrame:
    """Line, region and currency per affected claim: from its latest booked line, else from
    the merged claim. "Latest" is the greatest (batch, posting date, line id)."""
    keys = claim_keys.select(F.col("claim_id").alias("source_ref")).distinct()
    booked = (gl.filter(F.col("ref_type") == "CLAIM").join(keys, "source_ref", "left_semi")
              .groupBy(F.col("source_ref").alias("claim_id"))
              .agg(F.max(F.struct("_batch_seq", "posting_date", "gl_id", "line_of_business",
                                  "region", "currency")).alias("_b")))
    claims = merged_claims.join(claim_keys.select("claim_id").distinct(), "claim_id", "left_semi")
    joined = claims.select("claim_id", "line_of_business", "region", "currency").alias("c").join(
        booked.alias("b"), "claim_id", "full_outer")
    has_line = F.col("_b").isNotNull()
    return joined.select(
        "claim_id",
        F.when(has_line, F.col("_b.line_of_business")).otherwise(F.col("c.line_of_business"))
        .alias("line_of_business"),
        F.when(has_line, F.col("_b.region")).otherwise(F.col("c.region")).alias("region"),
        F.coalesce(F.when(has_line, F.col("_b.currency")).otherwise(F.col("c.currency")),
                   F.lit("USD")).alias("currency"),
    )


def journal_lines(routed: DataFrame, attributes: DataFrame, batch_id: str, batch_seq: int,
                  booking: date, posted_at: datetime) -> DataFrame:
    """Ledger lines for routed adjustments, with ids that make a repost a no-op."""
    gl_id = F.concat_ws("-", F.lit("CLAIM"), "claim_id", "account_code", "entry_type",
                        "origin_period", "posting_period", F.lit(batch_id))
    out = routed.join(attributes, "claim_id", "left").select(
        F.col("claim_id").alias("source_line_id"), "account_code",
        F.col("claim_id").alias("source_ref"), F.lit("CLAIM").alias("ref_type"),
        "line_of_business", "region", "currency",
        account_name(F.col("account_code")).alias("account_name"),
        account_category(F.col("account_code")).alias("gl_category"),
        F.col("adjustment").cast(MONEY).alias("amount"), "posting_date", "entry_type",
        "origin_period", gl_id.alias("gl_id"),
        F.lit(posted_at).cast("timestamp").alias("_posted_at"),
        F.lit(True).alias("_late_arrival"), F.lit(booking).cast("date").alias("_booking_date"),
        F.lit(batch_id).alias("_batch_id"), F.lit(batch_seq).cast("bigint").alias("_batch_seq"),
        "posting_period",
    )
    return align_to_schema(out, GL_DETAIL)


def new_journal_lines(gl: DataFrame, lines: DataFrame) -> DataFrame:
    """The journal lines whose ``gl_id`` the ledger does not hold yet."""
    existing = claim_lines(gl, lines.select(F.col("source_ref").alias("claim_id")))
    return insert_if_absent(existing, lines, ["gl_id"]).select(*lines.columns)


def late_arrival_log(routed: DataFrame, required_attrs: DataFrame, late_types: DataFrame,
                     batch_id: str, booking: date, logged_at: datetime) -> DataFrame:
    """One audit row per journal: what was booked, what is required, and where it went."""
    attrs = required_attrs.select("claim_id", "line_of_business", "region",
                                  "report_lag_days").distinct()
    out = (routed.join(late_types, "claim_id", "left").join(attrs, "claim_id", "left").select(
        F.lit(batch_id).alias("batch_id"), F.lit(booking).cast("date").alias("booking_date"),
        "claim_id", "late_type", "account_code",
        account_category(F.col("account_code")).alias("gl_category"),
        "line_of_business", "region", "origin_period", "posting_period", "entry_type",
        F.col("previously_booked").cast(MONEY).alias("previously_booked"),
        F.col("now_required").cast(MONEY).alias("now_required"),
        F.col("adjustment").cast(MONEY).alias("adjustment"),
        F.col("report_lag_days").cast("int").alias("report_lag_days"),
        F.lit(logged_at).cast("timestamp").alias("logged_at"),
    ))
    return align_to_schema(out, LATE_ARRIVAL_LOG)


def refresh_balance(before: DataFrame, gl_after: DataFrame, touched: DataFrame,
                    period_col: str) -> DataFrame:
    """Re-aggregates only the touched months; equals a full rebuild over ``gl_after``.

    ``touched`` has one column named ``period_col``. The ledger is partitioned by posting
    month, so for the booked balance the filter reads only the touched folders.
    """
    from ledgerflow.operators.ledger import trial_balance

    # Touched months are few (bounded by the calendar, not the data), so they are listed
    # and applied as a literal filter that prunes ledger partitions at planning time.
    months = [r[0] for r in touched.select(period_col).distinct().collect()]
    col = F.col(period_col)
    named = [m for m in months if m is not None]
    in_touched = col.isin(*named) if named else F.lit(False)
    if None in months:
        in_touched = in_touched | col.isNull()
    in_touched = F.coalesce(in_touched, F.lit(False))
    kept = before.filter(~in_touched)
    lines = gl_after.filter(in_touched)
    return kept.unionByName(trial_balance(lines, period_col).select(*before.columns))


def closed_period_check(before: DataFrame, after: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row comparing the booked trial balance over CLOSED months before and after.

    ``unchanged`` requires equal row multisets in every column (``exceptAll`` both ways).
    """
    closed = (calendar.filter(F.col("status") == "CLOSED")
              .select(F.col("posting_period").alias("_p")))
    b = before.join(closed, before["posting_period"] == closed["_p"], "left_semi")
    a = after.join(closed, after["posting_period"] == closed["_p"], "left_semi")
    diff = b.exceptAll(a).unionByName(a.exceptAll(b))
    return closed.agg(F.count(F.lit(1)).alias("closed_periods")).crossJoin(
        b.agg(F.count(F.lit(1)).alias("rows_before"),
              F.sum("balance").cast("decimal(38,2)").alias("total_before"))
    ).crossJoin(
        a.agg(F.count(F.lit(1)).alias("rows_after"),
              F.sum("balance").cast("decimal(38,2)").alias("total_after"))
    ).crossJoin(
        diff.agg((F.count(F.lit(1)) == 0).alias("unchanged"))
    ).select("closed_periods", "rows_before", "rows_after", "total_before", "total_after",
             "unchanged")


class ClosedPeriodChanged(RuntimeError):
    """Raised when a batch would change a closed month of the booked trial balance."""


def post_journals(gl: DataFrame, routed: DataFrame, attributes: DataFrame, batch_id: str,
                  batch_seq: int, booking: date, posted_at: datetime) -> DataFrame:
    """The ledger lines a batch adds: routed adjustments whose ``gl_id`` is not yet posted."""
    return new_journal_lines(gl, journal_lines(routed, attributes, batch_id, batch_seq, booking,
                                               posted_at))


def refresh_trial_balance(tb: DataFrame, gl_after: DataFrame, journals: DataFrame) -> DataFrame:
    """The booked balance after a batch, re-aggregating only the posting months it touched."""
    return refresh_balance(tb, gl_after, journals.select("posting_period"), "posting_period")


def refresh_origin_balance(tbo: DataFrame, journals: DataFrame) -> DataFrame:
    """The restated balance after a batch. Balances add up, so only the journals are aggregated
    and added to the balance before; the ledger is not read."""
    keys = [c for c in tbo.columns if c not in ("balance", "posting_count")]
    return (tbo.unionByName(trial_balance_by_origin(journals)).groupBy(*keys)
            .agg(F.sum("balance").cast(BALANCE).alias("balance"),
                 F.sum("posting_count").alias("posting_count")).select(*tbo.columns))


def _view_totals(tb: DataFrame, period_col: str) -> DataFrame:
    """Losses (paid + reserves), premium and expenses per month over all lines and regions."""
    def cat(*names):
        return F.coalesce(F.sum(F.when(F.col("gl_category").isin(*names), F.col("balance"))),
                          F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)")
    return tb.groupBy(period_col).agg(cat("LOSS", "RESERVE").alias("losses"),
                                      cat("REVENUE").alias("premium"),
                                      cat("EXPENSE").alias("expenses"))


def _null_safe_left(left: DataFrame, totals: DataFrame, key: str, prefix: str) -> DataFrame:
    """Left join of per-month totals that matches the NULL month too; totals columns are
    renamed with ``prefix``."""
    t = totals.select(F.col(key).alias("_k"), *[F.col(c).alias(f"{prefix}_{c}")
                                                 for c in totals.columns if c != key])
    return left.join(t, left[key].eqNullSafe(t["_k"]), "left").drop("_k")


def booked_impact(tb_before: DataFrame, tb_after: DataFrame, journals: DataFrame) -> DataFrame:
    """Per posting month that received a journal: losses, loss and combined ratio (4 dp)
    before and after the batch; missing amounts count 0, ratios need premium."""
    from ledgerflow.functions.columns import ratio_half_up

    months = journals.select("posting_period").distinct()
    j = _null_safe_left(_null_safe_left(months, _view_totals(tb_before, "posting_period"),
                                        "posting_period", "b"),
                        _view_totals(tb_after, "posting_period"), "posting_period", "a")
    zero = F.lit(0).cast("decimal(38,2)")
    lb, la = F.coalesce("b_losses", zero), F.coalesce("a_losses", zero)
    pb, pa = F.col("b_premium"), F.col("a_premium")
    eb, ea = F.coalesce("b_expenses", zero), F.coalesce("a_expenses", zero)
    return j.select(
        "posting_period", lb.alias("losses_before"), la.alias("losses_after"),
        ratio_half_up(lb, pb, 4).alias("loss_ratio_before"),
        ratio_half_up(la, pa, 4).alias("loss_ratio_after"),
        ratio_half_up(lb + eb, pb, 4).alias("combined_ratio_before"),
        ratio_half_up(la + ea, pa, 4).alias("combined_ratio_after"),
    )


def restatement_impact(tbo_before: DataFrame, tbo_after: DataFrame, journals: DataFrame,
                       k: int = 12) -> DataFrame:
    """The k origin months whose restated losses a batch moved most (ties by month)."""
    from ledgerflow.functions.columns import ratio_half_up

    months = journals.select("origin_period").distinct()
    j = _null_safe_left(_null_safe_left(months, _view_totals(tbo_before, "origin_period"),
                                        "origin_period", "b"),
                        _view_totals(tbo_after, "origin_period"), "origin_period", "a")
    zero = F.lit(0).cast("decimal(38,2)")
    lb, la = F.coalesce("b_losses", zero), F.coalesce("a_losses", zero)
    return (j.select("origin_period", lb.alias("losses_before"), la.alias("losses_after"),
                     ratio_half_up(lb, "b_premium", 4).alias("loss_ratio_before"),
                     ratio_half_up(la, "a_premium", 4).alias("loss_ratio_after"))
            .orderBy(F.abs(F.col("losses_after") - F.col("losses_before")).desc(), "origin_period")
            .limit(k))


def impact_by_batch(tb: DataFrame, tbo: DataFrame, journals: DataFrame) -> DataFrame:
    """What every late batch did to each month it touched: losses, loss ratio and combined ratio
    before and after it, in the booked and the restated view.

    ``tb`` and ``tbo`` are the balances of the base load. Journals are summed per batch and month
    first, so the running totals are over a few rows per month, whatever the ledger's size.
    """
    from pyspark.sql import Window

    from ledgerflow.functions.columns import ratio_half_up

    total = "decimal(38,2)"
    changes = journals.withColumnRenamed("amount", "balance")
    views = []
    for view, balances, month in (("BOOKED", tb, "posting_period"),
                                  ("RESTATED", tbo, "origin_period")):
        def sums(df: DataFrame, *load: str) -> DataFrame:
            def cat(*names: str):
                return F.coalesce(F.sum(F.when(F.col("gl_category").isin(*names), F.col("balance"))),
                                  F.lit(0)).cast(total)
            return df.groupBy(*load, F.col(month).alias("period")).agg(
                cat("LOSS", "RESERVE").alias("losses"), cat("REVENUE").alias("premium"),
                cat("EXPENSE").alias("expenses"))

        base = sums(balances).withColumns({"_batch_seq": F.lit(0).cast("bigint"),
                                           "_batch_id": F.lit(None).cast("string")})
        views.append(base.unionByName(sums(changes, "_batch_seq", "_batch_id"))
                     .withColumn("view", F.lit(view)))
    loads = Window.partitionBy("view", "period").orderBy("_batch_seq")
    after = loads.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = loads.rowsBetween(Window.unboundedPreceding, -1)
    names = ("losses", "premium", "expenses")
    running = views[0].unionByName(views[1]).withColumns({
        f"{name}_{when}": F.coalesce(F.sum(name).over(window), F.lit(0)).cast(total)
        for name in names for when, window in (("before", before), ("after", after))})
    return running.filter(F.col("_batch_seq") > 0).select(
        F.col("_batch_id").alias("batch_id"), "view", "period", "losses_before", "losses_after",
        *[ratio_half_up(f"losses_{when}", f"premium_{when}", 4).alias(f"loss_ratio_{when}")
          for when in ("before", "after")],
        *[ratio_half_up(F.col(f"losses_{when}") + F.col(f"expenses_{when}"), f"premium_{when}", 4)
          .alias(f"combined_ratio_{when}") for when in ("before", "after")])


def journal_summary(routed: DataFrame) -> DataFrame:
    """Lines and adjustment of a batch's journals by entry type and ledger category."""
    return routed.groupBy("entry_type", account_category(F.col("account_code")).alias("gl_category")) \
        .agg(F.count(F.lit(1)).alias("lines"),
             F.sum("adjustment").cast("decimal(38,2)").alias("adjustment"))


def late_batch_summary(log: DataFrame) -> DataFrame:
    """Distinct claims, lines and adjustment per batch, entry type and late type."""
    return log.groupBy("batch_id", "entry_type", "late_type").agg(
        F.count_distinct("claim_id").alias("claims"), F.count(F.lit(1)).alias("lines"),
        F.sum("adjustment").cast("decimal(38,2)").alias("adjustment"))


def ledger_loads(gl: DataFrame) -> DataFrame:
    """One row per load (``_batch_seq``): lines it added and their loss plus reserve total."""
    return gl.groupBy("_batch_seq").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(F.col("gl_category").isin("LOSS", "RESERVE"), F.col("amount"))),
                   F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("loss_reserve"),
        F.max("_batch_id").alias("batch_id"))


def ledger_as_of(gl: DataFrame) -> DataFrame:
    """The ledger's line count and loss plus reserve total as it stood after each load.

    Loads are aggregated first (one row per load), so the running total is a window over
    a handful of rows, never over ledger lines.
    """
    from pyspark.sql import Window

    upto = Window.orderBy("_batch_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ledger_loads(gl).select(
        F.col("_batch_seq").alias("batch_seq"),
        F.sum("lines").over(upto).cast("bigint").alias("lines"),
        F.sum("loss_reserve").over(upto).cast("decimal(38,2)").alias("loss_reserve_total"))


def ledger_history(gl: DataFrame, k: int = 5) -> DataFrame:
    """The k latest loads, newest first, with their kind and lines added."""
    return ledger_loads(gl).select(
        F.col("_batch_seq").alias("batch_seq"), "batch_id",
        F.when(F.col("_batch_seq") == 0, F.lit("BASE_LOAD")).otherwise(F.lit("LATE_BATCH"))
        .alias("kind"),
        F.col("lines").alias("lines_added"),
    ).orderBy(F.col("batch_seq").desc()).limit(k)
