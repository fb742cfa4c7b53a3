"""Reference SQL (DuckDB dialect) for the datasets that have a closed-form definition.

Each constant is one SELECT over views named after the raw entities (``party``,
``policy``, ...). The SQL is an independent statement of what a query returns, used by
the tests to check the Spark implementation; late-batch state, which is built batch by
batch, is checked by properties instead. Shared pieces (conforming, clean tables) are
composed from the fragments below so every constant is self-contained.
"""

from __future__ import annotations


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")


def _money(c: str) -> str:
    return f"TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(18,2))"


def _units(c: str, scale: int) -> str:
    return f"CAST(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,{scale})) * {10 ** scale} AS HUGEINT)"


def _ratio(n: str, d: str, k: int, scale: int = 2) -> str:
    """n / d rounded half away from zero to k places, by integer arithmetic."""
    nn, dd = _units(n, scale), _units(d, scale)
    unit = f"CAST(1 AS DECIMAL({k + 1},{k}))" if k == 0 else f"CAST('{10 ** -k:.{k}f}' AS DECIMAL({k + 1},{k}))"
    return (f"(CASE WHEN ({n}) IS NULL OR ({d}) IS NULL OR {dd} = 0 THEN NULL ELSE "
            f"CAST(CAST(CAST(CAST((CASE WHEN ({nn} < 0) <> ({dd} < 0) THEN -1 ELSE 1 END) * "
            f"((2 * abs({nn}) * {10 ** k} + abs({dd})) // (2 * abs({dd}))) AS DECIMAL(38,0)) "
            f"* {unit} AS DECIMAL(38,{k})) AS VARCHAR) AS DOUBLE) END)")


def _mean(c: str, k: int, scale: int = 10) -> str:
    total = f"SUM(CAST(CAST({c} AS VARCHAR) AS DECIMAL(28,{scale})))"
    return _ratio(total, f"COUNT({c})", k, scale)


def _plain(c: str) -> str:
    """Text without regard to case and spacing."""
    return f"nullif(lower(trim(regexp_replace({c}, '\\s+', ' ', 'g'))), '')"


def _latest(table: str, key: str) -> str:
    return (f"SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY extract_ts DESC) = 1")


CONFORMED = {
    "party": f"""SELECT party_id, party_type, party_kind, trim(legal_name) AS legal_name, tax_id,
        email, phone, {_date('date_of_birth')} AS date_of_birth, address_line, city, country,
        postal_code, upper(trim(kyc_status)) AS kyc_status,
        upper(trim(kyc_risk_rating)) AS kyc_risk_rating, sanctions_checked, pep_flag, region,
        source_system, extract_ts,
        (tax_id IS NOT NULL AND upper(trim(kyc_status)) <> 'REVIEW') AS _dq_kyc_ok
        FROM ({_latest('party', 'party_id')})""",
    "producer": f"""SELECT producer_id, producer_name, producer_type,
        TRY_CAST(CAST(commission_rate AS VARCHAR) AS DECIMAL(6,3)) AS commission_rate, country,
        source_system, extract_ts FROM ({_latest('producer', 'producer_id')})""",
    "quote": f"""SELECT quote_id, party_id, producer_id, line_of_business, region, industry_sector,
        {_money('sum_insured')} AS sum_insured, requested_limit, deductible, risk_score,
        tech_price, {_money('premium_quoted')} AS premium_quoted, upper(quote_status) AS quote_status,
        {_date('quote_date')} AS quote_date, underwriter, currency, source_system, extract_ts,
        (risk_score BETWEEN 1 AND 100) AS _dq_ok FROM ({_latest('quote', 'quote_id')})""",
    "policy": f"""SELECT policy_id, quote_id, party_id, producer_id, line_of_business, region,
        {_date('inception_date')} AS inception_date, {_date('expiry_date')} AS expiry_date,
        sum_insured, policy_limit, deductible,
        {_money('gross_written_premium')} AS gross_written_premium,
        {_money('net_premium')} AS net_premium, currency, upper(policy_status) AS policy_status,
        source_system, extract_ts, ({_money('gross_written_premium')} > 0) AS _dq_ok
        FROM ({_latest('policy', 'policy_id')})""",
    "policy_fee": f"""SELECT fee_id, policy_id, fee_type, {_money('amount')} AS amount, currency,
        {_date('billed_date')} AS billed_date, paid_flag, source_system, extract_ts
        FROM ({_latest('policy_fee', 'fee_id')})""",
    "billing_transaction": f"""SELECT txn_id, policy_id, txn_type, {_money('amount')} AS amount,
        currency, {_date('txn_date')} AS txn_date, status, source_system, extract_ts
        FROM ({_latest('billing_transaction', 'txn_id')})""",
    "claim": f"""SELECT claim_id, policy_id, party_id, line_of_business, region,
        {_date('loss_date')} AS loss_date, {_date('report_date')} AS report_date,
        upper(claim_status) AS claim_status, cause_of_loss,
        {_money('incurred_amount')} AS incurred_amount, {_money('paid_amount')} AS paid_amount,
        {_money('reserve_amount')} AS reserve_amount, currency, fraud_score, fraud_flag,
        litigation_flag,
        CAST(date_diff('day', {_date('loss_date')}, {_date('report_date')}) AS INTEGER)
            AS report_lag_days, source_system, extract_ts
        FROM ({_latest('claim', 'claim_id')})""",
    "fnol": f"""SELECT fnol_id, claim_id, policy_id, {_date('notified_date')} AS notified_date,
        channel, description, catastrophe_flag, source_system, extract_ts
        FROM ({_latest('fnol', 'fnol_id')})""",
    "reinsurance_contract": f"""SELECT treaty_id, reinsurer_party_id, treaty_type,
        line_of_business, ceded_share, attachment_point, treaty_limit,
        {_money('ceded_premium')} AS ceded_premium, {_date('inception_date')} AS inception_date,
        source_system, extract_ts FROM ({_latest('reinsurance_contract', 'treaty_id')})""",
    "headcount": f"""SELECT employee_id, department, region, fte, {_money('annual_cost')} AS annual_cost,
        cost_center, source_system, extract_ts FROM ({_latest('headcount', 'employee_id')})""",
    "plan_forecast": f"""SELECT plan_id, cost_center, line_of_business, period, metric,
        {_money('planned_amount')} AS planned_amount, source_system, extract_ts
        FROM ({_latest('plan_forecast', 'plan_id')})""",
}

# Rows that fail no HIGH rule, parents before children.
CLEAN_CTES = f"""
c_party AS ({CONFORMED['party']}),
c_producer AS ({CONFORMED['producer']}),
c_quote AS ({CONFORMED['quote']}),
c_policy AS ({CONFORMED['policy']}),
c_fee AS ({CONFORMED['policy_fee']}),
c_billing AS ({CONFORMED['billing_transaction']}),
c_claim AS ({CONFORMED['claim']}),
c_fnol AS ({CONFORMED['fnol']}),
c_treaty AS ({CONFORMED['reinsurance_contract']}),
c_headcount AS ({CONFORMED['headcount']}),
c_plan AS ({CONFORMED['plan_forecast']}),
party_ok AS (SELECT * FROM c_party WHERE party_id IS NOT NULL AND tax_id IS NOT NULL),
producer_ok AS (SELECT * FROM c_producer WHERE producer_id IS NOT NULL
    AND coalesce(CAST(commission_rate AS DOUBLE) BETWEEN 0 AND 1, false)),
quote_ok AS (SELECT * FROM c_quote WHERE quote_id IS NOT NULL AND party_id IS NOT NULL
    AND coalesce(CAST(premium_quoted AS DOUBLE) >= 0, false)),
policy_ok AS (SELECT * FROM c_policy WHERE policy_id IS NOT NULL AND party_id IS NOT NULL
    AND coalesce(CAST(gross_written_premium AS DOUBLE) >= 0.01, false)),
fee_ok AS (SELECT * FROM c_fee WHERE fee_id IS NOT NULL),
billing_ok AS (SELECT * FROM c_billing WHERE txn_id IS NOT NULL AND policy_id IS NOT NULL),
claim_ok AS (SELECT * FROM c_claim WHERE claim_id IS NOT NULL
    AND (policy_id IS NULL OR policy_id IN (SELECT policy_id FROM policy_ok))
    AND coalesce(CAST(incurred_amount AS DOUBLE) >= 0, false)),
fnol_ok AS (SELECT * FROM c_fnol WHERE fnol_id IS NOT NULL
    AND (claim_id IS NULL OR claim_id IN (SELECT claim_id FROM claim_ok))),
treaty_ok AS (SELECT * FROM c_treaty WHERE treaty_id IS NOT NULL
    AND coalesce(ceded_share BETWEEN 0 AND 1, false)),
fact_policy AS (
    SELECT p.policy_id, p.party_id, p.producer_id, p.line_of_business, p.region,
        p.inception_date, p.gross_written_premium, p.net_premium, p.currency, p.policy_status,
        pa.legal_name AS insured_name, pr.producer_name, pr.producer_type,
        p.policy_status = 'INFORCE' AS is_inforce, CAST(year(p.inception_date) AS INTEGER) AS policy_year
    FROM policy_ok p LEFT JOIN party_ok pa USING (party_id) LEFT JOIN producer_ok pr USING (producer_id)),
first_notice AS (
    SELECT claim_id, channel, catastrophe_flag, notified_date FROM fnol_ok WHERE claim_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id
        ORDER BY notified_date IS NULL, notified_date, fnol_id) = 1),
fact_claim AS (
    SELECT c.claim_id, c.policy_id, c.party_id, c.line_of_business, c.region, c.loss_date,
        c.report_date, c.claim_status, c.cause_of_loss, c.incurred_amount, c.paid_amount,
        c.reserve_amount, c.currency, c.fraud_score, c.fraud_flag, c.litigation_flag,
        c.report_lag_days, n.channel, n.catastrophe_flag, n.notified_date,
        pa.legal_name AS insured_name, pa.kyc_risk_rating,
        c.claim_status IN ('OPEN', 'REOPENED') AS is_open,
        CAST(year(c.loss_date) AS INTEGER) AS accident_year,
        CASE WHEN c.incurred_amount >= 10000000 THEN 'SEVERE'
             WHEN c.incurred_amount >= 1000000 THEN 'LARGE' ELSE 'ATTRITIONAL' END AS severity_band
    FROM claim_ok c LEFT JOIN first_notice n USING (claim_id) LEFT JOIN party_ok pa USING (party_id)),
triage AS (
    SELECT *, CASE WHEN fraud_score >= 0.75 THEN 'P1' WHEN fraud_score >= 0.55 THEN 'P2'
        ELSE 'P3' END AS triage_priority
    FROM fact_claim WHERE coalesce(fraud_flag, false) OR coalesce(litigation_flag, false)
        OR coalesce(report_lag_days > 60, false)),
fact_fee AS (
    SELECT f.fee_id, f.policy_id, f.fee_type, f.amount, f.currency, f.billed_date, f.paid_flag,
        p.line_of_business, p.region
    FROM fee_ok f LEFT JOIN (SELECT policy_id, line_of_business, region FROM fact_policy) p
        USING (policy_id)),
gl AS (
    SELECT policy_id AS source_line_id, '4000' AS account_code, policy_id AS source_ref,
        'POLICY' AS ref_type, line_of_business, region, coalesce(currency, 'USD') AS currency,
        'Gross Written Premium' AS account_name, 'REVENUE' AS gl_category,
        gross_written_premium AS amount, inception_date AS posting_date
    FROM fact_policy WHERE gross_written_premium > 0
    UNION ALL
    SELECT fee_id, CASE WHEN fee_type = 'BROKER_COMMISSION' THEN '6100' ELSE '6200' END, policy_id,
        'POLICY', line_of_business, region, coalesce(currency, 'USD'),
        CASE WHEN fee_type = 'BROKER_COMMISSION' THEN 'Broker Commission' ELSE 'Taxes & Fees' END,
        'EXPENSE', amount, billed_date
    FROM fact_fee WHERE fee_type IN ('BROKER_COMMISSION', 'TAX', 'SURCHARGE', 'POLICY_FEE')
    UNION ALL
    SELECT claim_id, '5000', claim_id, 'CLAIM', line_of_business, region,
        coalesce(currency, 'USD'), 'Losses Paid', 'LOSS', paid_amount, loss_date
    FROM fact_claim WHERE paid_amount > 0
    UNION ALL
    SELECT claim_id, '5100', claim_id, 'CLAIM', line_of_business, region,
        coalesce(currency, 'USD'), 'Loss Reserves', 'RESERVE', reserve_amount, report_date
    FROM fact_claim WHERE reserve_amount > 0),
gl_detail AS (
    SELECT *, 'ORIGINAL' AS entry_type, strftime(posting_date, '%Y-%m') AS posting_period,
        strftime(posting_date, '%Y-%m') AS origin_period
    FROM gl)
"""


def _with(select: str, extra_ctes: str = "") -> str:
    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {CLEAN_CTES}{extra}\n{select}"


CONFORMED_PARTY_SQL = CONFORMED["party"]
CONFORMED_PRODUCER_SQL = CONFORMED["producer"]
CONFORMED_QUOTE_SQL = CONFORMED["quote"]
CONFORMED_POLICY_SQL = CONFORMED["policy"]
CONFORMED_POLICY_FEE_SQL = CONFORMED["policy_fee"]
CONFORMED_BILLING_SQL = CONFORMED["billing_transaction"]
CONFORMED_CLAIM_SQL = CONFORMED["claim"]
CONFORMED_FNOL_SQL = CONFORMED["fnol"]
CONFORMED_REINSURANCE_SQL = CONFORMED["reinsurance_contract"]
CONFORMED_HEADCOUNT_SQL = CONFORMED["headcount"]
CONFORMED_PLAN_SQL = CONFORMED["plan_forecast"]

CLAIM_RULE_FLAGS_SQL = _with("""
SELECT claim_id, policy_id,
    concat_ws(',',
        CASE WHEN claim_id IS NULL THEN 'NN_claim_id' END,
        CASE WHEN policy_id IS NOT NULL AND policy_id NOT IN (SELECT policy_id FROM policy_ok)
             THEN 'CR003' END,
        CASE WHEN NOT coalesce(CAST(incurred_amount AS DOUBLE) >= 0, false) THEN 'DQ_claim_incurred' END,
        CASE WHEN NOT coalesce(CAST(paid_amount AS DOUBLE) >= 0, false) THEN 'DQ_claim_paid' END,
        CASE WHEN NOT coalesce(CAST(reserve_amount AS DOUBLE) >= 0, false) THEN 'DQ_claim_reserve' END
    ) AS _dq_failed_rules,
    CASE WHEN claim_id IS NULL
        OR (policy_id IS NOT NULL AND policy_id NOT IN (SELECT policy_id FROM policy_ok))
        OR NOT coalesce(CAST(incurred_amount AS DOUBLE) >= 0, false)
    THEN 'FAIL' ELSE 'PASS' END AS _dq_status
FROM c_claim""")

PRODUCER_DIMENSION_SQL = _with("""
SELECT producer_id, producer_name, producer_type, commission_rate, country FROM producer_ok""")

KYC_PROFILE_SQL = _with("""
SELECT party_id, legal_name, tax_id, kyc_status, kyc_risk_rating, sanctions_checked, pep_flag,
    country, region, (kyc_status = 'REVIEW' OR pep_flag OR NOT sanctions_checked) AS kyc_review_required
FROM party_ok""")

PARTY_DIMENSION_SQL = _with("""
SELECT party_id, party_type, party_kind, legal_name, tax_id, email, phone, date_of_birth,
    address_line, city, country, postal_code, region, kyc_status, kyc_risk_rating,
    kyc_risk_rating = 'HIGH' AS is_high_risk, source_system AS mastered_from
FROM party_ok""")

MASKED_PARTY_DIMENSION_SQL = _with("""
SELECT party_id, legal_name,
    '****' || coalesce(right(tax_id, 2), '') AS tax_id,
    '****' || coalesce(right(email, 2), '') AS email,
    '****' || coalesce(right(phone, 2), '') AS phone,
    CAST(NULL AS DATE) AS date_of_birth, region, kyc_status, kyc_risk_rating,
    kyc_risk_rating = 'HIGH' AS is_high_risk, source_system AS mastered_from
FROM party_ok""")

MASKED_KYC_PROFILE_SQL = _with("""
SELECT party_id, legal_name, 'RESTRICTED' AS tax_id, kyc_status, kyc_risk_rating, pep_flag,
    sanctions_checked, (kyc_status = 'REVIEW' OR pep_flag OR NOT sanctions_checked) AS kyc_review_required
FROM party_ok""")

QUOTE_FACT_SQL = _with(f"""
SELECT q.quote_id, q.party_id, q.line_of_business, q.region, q.risk_score, q.premium_quoted,
    q.quote_status, pa.legal_name AS insured_name, pa.kyc_risk_rating,
    q.quote_status = 'BOUND' AS is_bound,
    {_ratio('q.premium_quoted', 'q.requested_limit', 6, 10)} AS rate_on_line,
    {_ratio('q.premium_quoted', 'q.tech_price', 4, 10)} AS price_adequacy
FROM quote_ok q LEFT JOIN party_ok pa USING (party_id)""")

RISK_APPETITE_SQL = _with(f"""
SELECT line_of_business, region, COUNT(*) AS quotes, COUNT(*) FILTER (WHERE is_bound) AS bound,
    {_mean('risk_score', 1, 0)} AS avg_risk_score,
    {_mean('price_adequacy', 3, 4)} AS avg_price_adequacy,
    CAST(SUM(CASE WHEN is_bound THEN premium_quoted END) AS DECIMAL(28,2)) AS bound_premium,
    {_ratio('COUNT(*) FILTER (WHERE is_bound)', 'COUNT(*)', 3, 0)} AS hit_ratio
FROM fq GROUP BY ALL""", f"""fq AS (
    SELECT q.line_of_business, q.region, q.risk_score, q.premium_quoted,
        coalesce(q.quote_status = 'BOUND', false) AS is_bound,
        {_ratio('q.premium_quoted', 'q.tech_price', 4, 10)} AS price_adequacy
    FROM quote_ok q)""")

POLICY_FACT_SQL = _with("SELECT * FROM fact_policy")

FEE_FACT_SQL = _with("SELECT * FROM fact_fee")

COLLECTED_PREMIUM_SQL = _with("""
SELECT policy_id, CAST(SUM(amount) AS DECIMAL(28,2)) AS collected_premium
FROM billing_ok WHERE status = 'SETTLED' AND txn_type IN ('PREMIUM', 'INSTALLMENT')
GROUP BY policy_id""")

PREMIUM_SUMMARY_SQL = _with("""
SELECT line_of_business, region, policy_year, COUNT(*) AS policies,
    COUNT(*) FILTER (WHERE coalesce(is_inforce, false)) AS inforce_policies,
    CAST(SUM(gross_written_premium) AS DECIMAL(28,2)) AS gwp,
    CAST(SUM(net_premium) AS DECIMAL(28,2)) AS net_premium,
    CAST(SUM(coalesce(collected_premium, 0)) AS DECIMAL(28,2)) AS collected_premium
FROM fact_policy LEFT JOIN collected USING (policy_id) GROUP BY ALL""", """collected AS (
    SELECT policy_id, SUM(amount) AS collected_premium FROM billing_ok
    WHERE status = 'SETTLED' AND txn_type IN ('PREMIUM', 'INSTALLMENT') GROUP BY policy_id)""")

POLICY_REPORT_SQL = _with(f"""
SELECT line_of_business, region, policy_year, COUNT(*) AS policies,
    COUNT(*) FILTER (WHERE coalesce(is_inforce, false)) AS inforce_policies,
    CAST(SUM(gross_written_premium) AS DECIMAL(28,2)) AS gwp,
    CAST(SUM(net_premium) AS DECIMAL(28,2)) AS net_premium,
    {_ratio('SUM(net_premium)', 'SUM(gross_written_premium)', 4)} AS retention_ratio
FROM fact_policy GROUP BY ALL""")

CLAIM_FACT_SQL = _with("SELECT * FROM fact_claim")

FRAUD_TRIAGE_SQL = _with("""
SELECT claim_id, policy_id, insured_name, line_of_business, region, incurred_amount, paid_amount,
    reserve_amount, fraud_score, fraud_flag, litigation_flag, report_lag_days, cause_of_loss,
    kyc_risk_rating, triage_priority
FROM triage""")

CLAIMS_SPOKE_SQL = _with("""
SELECT claim_id, policy_id, line_of_business, region, claim_status, incurred_amount, fraud_score,
    fraud_flag, litigation_flag, report_lag_days, triage_priority
FROM triage""")

LEDGER_DETAIL_SQL = _with("""
SELECT source_line_id, account_code, source_ref, ref_type, line_of_business, region, currency,
    account_name, gl_category, amount, posting_date, entry_type, posting_period, origin_period,
    concat_ws('-', ref_type, source_ref, account_code, entry_type, posting_period) AS gl_id
FROM gl_detail""")

BOOKED_TRIAL_BALANCE_SQL = _with("""
SELECT account_code, account_name, gl_category, line_of_business, region, posting_period,
    CAST(SUM(amount) AS DECIMAL(28,2)) AS balance, COUNT(*) AS posting_count
FROM gl_detail GROUP BY ALL""")

CEDED_REINSURANCE_SQL = _with(f"""
SELECT line_of_business, treaty_type, COUNT(*) AS treaties,
    CAST(SUM(ceded_premium) AS DECIMAL(28,2)) AS ceded_premium,
    {_mean('ceded_share', 3)} AS avg_ceded_share
FROM treaty_ok GROUP BY ALL""")

CLAIM_REVIEW_SAMPLE_SQL = _with("""
SELECT claim_id, CAST(row_number() OVER (ORDER BY md5('42' || claim_id), claim_id) AS INTEGER)
    AS sample_rank
FROM claim_ok ORDER BY md5('42' || claim_id), claim_id LIMIT 200""")

CLAIM_HISTORY_SQL = f"""
WITH versions AS (
    SELECT DISTINCT * FROM (SELECT * FROM claim UNION ALL SELECT * FROM late_claim)
    WHERE claim_id IS NOT NULL),
extracts AS (
    SELECT claim_id, extract_ts, COUNT(*) AS copies,
        lead(extract_ts) OVER (PARTITION BY claim_id ORDER BY extract_ts NULLS FIRST) AS valid_to
    FROM versions GROUP BY claim_id, extract_ts)
SELECT v.claim_id, v.extract_ts AS valid_from, e.valid_to, e.copies > 1 AS is_conflicting,
    policy_id, party_id, line_of_business, region, {_date('loss_date')} AS loss_date,
    {_date('report_date')} AS report_date, upper(claim_status) AS claim_status, cause_of_loss,
    {_money('incurred_amount')} AS incurred_amount, {_money('paid_amount')} AS paid_amount,
    {_money('reserve_amount')} AS reserve_amount, currency, fraud_score, fraud_flag,
    litigation_flag, source_system
FROM versions v JOIN extracts e
    ON v.claim_id = e.claim_id AND v.extract_ts IS NOT DISTINCT FROM e.extract_ts"""

# Earned per day of cover: what a month earns is what its end has earned and its start had not.
EARNED_PREMIUM_SQL = _with("""
SELECT line_of_business, region, period, CAST(SUM(written) AS DECIMAL(38,2)) AS written_premium,
    CAST(SUM(earned) AS DECIMAL(38,2)) AS earned_premium,
    CAST(SUM(SUM(written) - SUM(earned)) OVER (PARTITION BY line_of_business, region
        ORDER BY period NULLS FIRST) AS DECIMAL(38,2)) AS unearned_premium
FROM (SELECT line_of_business, region, strftime(month, '%Y-%m') AS period,
          CASE WHEN month = date_trunc('month', starts) THEN premium ELSE 0 END AS written,
          CAST((cents * 2 * least(days, date_diff('day', starts, CAST(month + INTERVAL 1 MONTH AS DATE)))
                + days) // (2 * days)
               - (cents * 2 * greatest(0, date_diff('day', starts, month)) + days) // (2 * days)
               AS DECIMAL(30,2)) / 100 AS earned
      FROM months
      UNION ALL
      SELECT line_of_business, region, NULL, gross_written_premium, gross_written_premium
      FROM policy_ok WHERE inception_date IS NULL)
GROUP BY line_of_business, region, period""", """cover AS (
    SELECT line_of_business, region, inception_date AS starts, gross_written_premium AS premium,
        CAST(gross_written_premium * 100 AS HUGEINT) AS cents,
        CASE WHEN expiry_date > inception_date THEN date_diff('day', inception_date, expiry_date)
             ELSE 1 END AS days
    FROM policy_ok WHERE inception_date IS NOT NULL),
months AS (
    SELECT *, CAST(unnest(generate_series(date_trunc('month', starts),
        CAST(starts + CAST(days - 1 AS INTEGER) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM cover)""")

PARTY_MATCHES_SQL = f"""WITH RECURSIVE {CLEAN_CTES},
plain AS (
    SELECT party_id, {_plain('legal_name')} AS name, {_plain('tax_id')} AS tax,
        {_plain('phone')} AS phone, date_of_birth,
        CASE WHEN regexp_matches(email, '^[^@\\s]+@[^@\\s]+\\.[^@\\s]+$') THEN lower(email) END AS email
    FROM party_ok),
shared AS (
    SELECT party_id, 'tax' AS kind, NULL AS name, tax AS value FROM plain
    UNION ALL SELECT party_id, 'email', name, email FROM plain WHERE name IS NOT NULL
    UNION ALL SELECT party_id, 'phone', name, phone FROM plain WHERE name IS NOT NULL
    UNION ALL SELECT party_id, 'birth', name, CAST(date_of_birth AS VARCHAR) FROM plain
        WHERE name IS NOT NULL),
pairs AS (
    SELECT DISTINCT a.party_id AS party_id, b.party_id AS other FROM shared a JOIN shared b
        ON a.kind = b.kind AND a.name IS NOT DISTINCT FROM b.name AND a.value = b.value),
reach AS (
    SELECT party_id, party_id AS other FROM party_ok
    UNION SELECT r.party_id, p.other FROM reach r JOIN pairs p ON r.other = p.party_id)
SELECT r.party_id, min(r.other) AS master_party_id, COUNT(*) AS group_size,
    coalesce(bool_or(k.kyc_status = 'REVIEW' OR k.pep_flag OR NOT k.sanctions_checked), false)
        AS group_review_required
FROM reach r JOIN party_ok k ON r.other = k.party_id GROUP BY r.party_id"""

REJECTION_CASCADE_SQL = _with("""
SELECT 'CR003' AS rule_id, 'claim' AS entity, COUNT(*) AS failed,
    COUNT(*) FILTER (WHERE policy_id IN (SELECT policy_id FROM c_policy WHERE policy_id IS NOT NULL)) AS parent_quarantined,
    COUNT(*) FILTER (WHERE policy_id NOT IN (SELECT policy_id FROM c_policy WHERE policy_id IS NOT NULL)) AS parent_missing
FROM c_claim WHERE policy_id IS NOT NULL AND policy_id NOT IN (SELECT policy_id FROM policy_ok)
UNION ALL
SELECT 'DQ_fnol_claim_ref', 'fnol', COUNT(*),
    COUNT(*) FILTER (WHERE claim_id IN (SELECT claim_id FROM c_claim WHERE claim_id IS NOT NULL)),
    COUNT(*) FILTER (WHERE claim_id NOT IN (SELECT claim_id FROM c_claim WHERE claim_id IS NOT NULL))
FROM c_fnol WHERE claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM claim_ok)""")

def _rng(c: str, lo: float | None, hi: float | None) -> str:
    cond = [f"CAST({c} AS DOUBLE) >= {lo}" if lo is not None else None,
            f"CAST({c} AS DOUBLE) <= {hi}" if hi is not None else None]
    return "NOT coalesce(" + " AND ".join(x for x in cond if x) + ", false)"


_EMAIL = r"'^[^@\s]+@[^@\s]+\.[^@\s]+$'"

# The rule suite restated as failure predicates over the conformed CTEs, in suite order:
# (entity, conformed CTE, key, [(rule id, type, column, severity, fails when)]).
RULES_SQL = [
    ("party", "c_party", "party_id", [
        ("NN_party_id", "NOT_NULL", "party_id", "HIGH", "party_id IS NULL"),
        ("CR002", "NOT_NULL", "tax_id", "HIGH", "tax_id IS NULL"),
        ("DQ_party_kyc_status", "IN_SET", "kyc_status", "MEDIUM",
         "NOT coalesce(kyc_status IN ('CLEARED', 'PENDING', 'REVIEW'), false)"),
        ("CR004", "REGEX", "email", "MEDIUM", f"NOT coalesce(regexp_matches(email, {_EMAIL}), false)"),
    ]),
    ("producer", "c_producer", "producer_id", [
        ("NN_producer_id", "NOT_NULL", "producer_id", "HIGH", "producer_id IS NULL"),
        ("DQ_producer_commission", "RANGE", "commission_rate", "HIGH", _rng("commission_rate", 0, 1)),
    ]),
    ("quote", "c_quote", "quote_id", [
        ("NN_quote_id", "NOT_NULL", "quote_id", "HIGH", "quote_id IS NULL"),
        ("NN_party_id", "NOT_NULL", "party_id", "HIGH", "party_id IS NULL"),
        ("CR005", "RANGE", "risk_score", "MEDIUM", _rng("risk_score", 1, 100)),
        ("DQ_quote_premium", "RANGE", "premium_quoted", "HIGH", _rng("premium_quoted", 0, None)),
    ]),
    ("policy", "c_policy", "policy_id", [
        ("NN_policy_id", "NOT_NULL", "policy_id", "HIGH", "policy_id IS NULL"),
        ("NN_party_id", "NOT_NULL", "party_id", "HIGH", "party_id IS NULL"),
        ("CR001", "RANGE", "gross_written_premium", "HIGH", _rng("gross_written_premium", 0.01, None)),
        ("DQ_policy_status", "IN_SET", "policy_status", "MEDIUM",
         "NOT coalesce(policy_status IN ('INFORCE', 'EXPIRED', 'RENEWED', 'CANCELLED'), false)"),
    ]),
    ("policy_fee", "c_fee", "fee_id", [
        ("NN_fee_id", "NOT_NULL", "fee_id", "HIGH", "fee_id IS NULL"),
        ("DQ_fee_amount", "RANGE", "amount", "MEDIUM", _rng("amount", 0, None)),
    ]),
    ("billing_transaction", "c_billing", "txn_id", [
        ("NN_txn_id", "NOT_NULL", "txn_id", "HIGH", "txn_id IS NULL"),
        ("NN_policy_id", "NOT_NULL", "policy_id", "HIGH", "policy_id IS NULL"),
    ]),
    ("claim", "c_claim", "claim_id", [
        ("NN_claim_id", "NOT_NULL", "claim_id", "HIGH", "claim_id IS NULL"),
        ("CR003", "REFERENTIAL", "policy_id", "HIGH",
         "policy_id IS NOT NULL AND policy_id NOT IN (SELECT policy_id FROM policy_ok)"),
        ("DQ_claim_incurred", "RANGE", "incurred_amount", "HIGH", _rng("incurred_amount", 0, None)),
        ("DQ_claim_paid", "RANGE", "paid_amount", "MEDIUM", _rng("paid_amount", 0, None)),
        ("DQ_claim_reserve", "RANGE", "reserve_amount", "MEDIUM", _rng("reserve_amount", 0, None)),
    ]),
    ("fnol", "c_fnol", "fnol_id", [
        ("NN_fnol_id", "NOT_NULL", "fnol_id", "HIGH", "fnol_id IS NULL"),
        ("DQ_fnol_claim_ref", "REFERENTIAL", "claim_id", "HIGH",
         "claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM claim_ok)"),
    ]),
    ("reinsurance_contract", "c_treaty", "treaty_id", [
        ("NN_treaty_id", "NOT_NULL", "treaty_id", "HIGH", "treaty_id IS NULL"),
        ("DQ_reins_ceded_share", "RANGE", "ceded_share", "HIGH", _rng("ceded_share", 0, 1)),
    ]),
    ("headcount", "c_headcount", "employee_id", [
        ("NN_employee_id", "NOT_NULL", "employee_id", "HIGH", "employee_id IS NULL"),
        ("DQ_headcount_fte", "RANGE", "fte", "MEDIUM", _rng("fte", 0, 1)),
    ]),
    ("plan_forecast", "c_plan", "plan_id", [
        ("NN_plan_id", "NOT_NULL", "plan_id", "HIGH", "plan_id IS NULL"),
    ]),
]

RULE_METRICS_SQL = _with(
    "SELECT entity, rule_id, rule_type, column_name, severity, rows_evaluated, rows_failed, "
    f"coalesce({_ratio('rows_failed', 'rows_evaluated', 6, 0)}, 0.0) AS fail_rate, "
    "rows_failed = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
        f"SELECT '{entity}' AS entity, '{rid}' AS rule_id, '{rtype}' AS rule_type, "
        f"'{col}' AS column_name, '{sev}' AS severity, COUNT(*) AS rows_evaluated, "
        f"COUNT(*) FILTER (WHERE {fails}) AS rows_failed FROM {cte}"
        for entity, cte, _, rules in RULES_SQL for rid, rtype, col, sev, fails in rules)
    + "\n)")

QUARANTINED_RECORDS_SQL = _with("\nUNION ALL\n".join(
    f"SELECT '{entity}' AS entity, {key} AS record_key, concat_ws(',', "
    + ", ".join(f"CASE WHEN {fails} THEN '{rid}' END" for rid, _, _, _, fails in rules)
    + f") AS _dq_failed_rules FROM {cte} WHERE "
    + " OR ".join(f"({fails})" for _, _, _, sev, fails in rules if sev == "HIGH")
    for entity, cte, key, rules in RULES_SQL))

# The first booking month is the month of the earliest late-claim booking date.
_FIRST_BOOKING_MONTH = ("(SELECT strftime(min(CAST(substr(extract_ts, 1, 10) AS DATE)), '%Y-%m') "
                        "FROM late_claim)")

REGISTERED_PERIODS_SQL = _with(f"""
SELECT posting_period, 'OPEN' AS status, CAST(NULL AS TIMESTAMP) AS closed_at,
    CAST(NULL AS VARCHAR) AS closed_by
FROM (SELECT posting_period FROM gl_detail WHERE posting_period IS NOT NULL
      UNION SELECT {_FIRST_BOOKING_MONTH})""")

PERIOD_STATUS_SQL = _with("""
SELECT CASE WHEN posting_period <= (SELECT through FROM cut) THEN 'CLOSED' ELSE 'OPEN' END
    AS status, COUNT(*) AS periods, min(posting_period) AS first_period,
    max(posting_period) AS last_period
FROM months GROUP BY 1""", f"""months AS (
    SELECT posting_period FROM gl_detail WHERE posting_period IS NOT NULL
    UNION SELECT {_FIRST_BOOKING_MONTH}),
cut AS (SELECT strftime(CAST({_FIRST_BOOKING_MONTH} || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
        AS through)""")

BACKFILLED_LEDGER_SQL = _with("""
SELECT source_line_id, account_code, amount, posting_period, 'ORIGINAL' AS entry_type,
    posting_period AS origin_period, false AS _late_arrival
FROM gl_detail""")

REFERENCE_SQL: dict[str, str] = {
    "register_periods": REGISTERED_PERIODS_SQL,
    "period_status": PERIOD_STATUS_SQL,
    "ledger_schema_backfill": BACKFILLED_LEDGER_SQL,
    "organized_conform_and_quality": RULE_METRICS_SQL,
    "quarantine_rows": QUARANTINED_RECORDS_SQL,
    "conform_party": CONFORMED_PARTY_SQL,
    "conform_producer": CONFORMED_PRODUCER_SQL,
    "conform_quote": CONFORMED_QUOTE_SQL,
    "conform_policy": CONFORMED_POLICY_SQL,
    "conform_policy_fee": CONFORMED_POLICY_FEE_SQL,
    "conform_billing": CONFORMED_BILLING_SQL,
    "conform_claim": CONFORMED_CLAIM_SQL,
    "conform_fnol": CONFORMED_FNOL_SQL,
    "conform_reinsurance": CONFORMED_REINSURANCE_SQL,
    "conform_headcount": CONFORMED_HEADCOUNT_SQL,
    "conform_plan": CONFORMED_PLAN_SQL,
    "quality_flags_claim": CLAIM_RULE_FLAGS_SQL,
    "dim_producer": PRODUCER_DIMENSION_SQL,
    "kyc_profile": KYC_PROFILE_SQL,
    "hub_master_data": PARTY_DIMENSION_SQL,
    "governance_masking": MASKED_PARTY_DIMENSION_SQL,
    "masked_kyc_profile": MASKED_KYC_PROFILE_SQL,
    "fact_quote": QUOTE_FACT_SQL,
    "underwriting_spoke": RISK_APPETITE_SQL,
    "fact_policy": POLICY_FACT_SQL,
    "fact_policy_fee": FEE_FACT_SQL,
    "collected_premium": COLLECTED_PREMIUM_SQL,
    "policy_spoke": PREMIUM_SUMMARY_SQL,
    "policy_report": POLICY_REPORT_SQL,
    "fact_claim": CLAIM_FACT_SQL,
    "fraud_triage": FRAUD_TRIAGE_SQL,
    "claims_spoke": CLAIMS_SPOKE_SQL,
    "gl_detail": LEDGER_DETAIL_SQL,
    "trial_balance": BOOKED_TRIAL_BALANCE_SQL,
    "ledger_posting": BOOKED_TRIAL_BALANCE_SQL,
    "reinsurance_ceded": CEDED_REINSURANCE_SQL,
    "sample_rows": CLAIM_REVIEW_SAMPLE_SQL,
    "rejection_cascade": REJECTION_CASCADE_SQL,
    "claim_history": CLAIM_HISTORY_SQL,
    "earned_premium": EARNED_PREMIUM_SQL,
    "party_matching": PARTY_MATCHES_SQL,
}
