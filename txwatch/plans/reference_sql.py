"""Reference SQL (DuckDB dialect) stating what the deterministic queries return.

The tests run these statements with DuckDB over the same Parquet tables,
registered as views under their table names, and compare the results with
the Spark jobs. They are written for clarity, not speed: windows over whole
customer histories, exact quantiles and plain joins.
"""

from __future__ import annotations

NAMES = "names AS (SELECT customer_id, min(customer_name) AS customer_name FROM customer_master GROUP BY customer_id)"


def _profiles(where: str = "") -> str:
    """CTEs ending in ``prof``: risk profiles with ml_score 50.0 over ``src``."""
    return f"""
WITH src AS (SELECT * FROM txn_ledger {where}),
lim AS (SELECT CASE WHEN max(amount) >= 10000 THEN 10000.0 ELSE 0.95 * max(amount) END AS l FROM src),
ordered AS (
  SELECT *, lag(transaction_type) OVER w AS prev_type, lag(timestamp) OVER w AS prev_ts,
         lag(transaction_id) OVER w AS prev_id
  FROM src WINDOW w AS (PARTITION BY customer_id ORDER BY timestamp, transaction_id, received_at)
),
flags AS (
  SELECT o.*,
    CASE WHEN transaction_type = 'Withdrawal' AND prev_type IN ('Wire', 'Deposit')
              AND prev_ts >= timestamp - INTERVAL 2 HOUR THEN 1 ELSE 0 END AS ev,
    CASE WHEN amount BETWEEN 0.9 * l AND 0.999 * l THEN 1 ELSE 0 END AS band
  FROM ordered o, lim
),
feat AS (
  SELECT customer_id,
    count(transaction_id)::BIGINT AS total_tx_count,
    coalesce(sum(amount::DECIMAL(28, 8)), 0)::DOUBLE AS total_tx_volume,
    sum(amount::DECIMAL(28, 8))::DOUBLE / count(amount) AS avg_amount,
    coalesce(stddev_samp(amount), 0) AS std_amount,
    max(amount) AS max_amount,
    sum(band)::BIGINT AS structuring_count,
    sum(band)::DOUBLE / count(*) AS structuring_ratio,
    sum(ev)::BIGINT AS rapid_cashout_count,
    count(*) FILTER (WHERE country_code IN ('KY', 'PA', 'AE'))::BIGINT AS high_risk_country_tx_count,
    coalesce(sum(amount::DECIMAL(28, 8)) FILTER (WHERE country_code IN ('KY', 'PA', 'AE')), 0)::DOUBLE
      AS high_risk_country_volume,
    count(DISTINCT destination_account)::BIGINT AS distinct_destination_accounts
  FROM flags GROUP BY customer_id
),
p85 AS (SELECT quantile_cont(total_tx_volume, 0.85) AS v FROM feat),
rules AS (
  SELECT f.*, 50.0::DOUBLE AS ml_score,
    structuring_count >= 3 AS rule_structuring,
    rapid_cashout_count >= 1 AS rule_velocity,
    (total_tx_volume >= p85.v AND structuring_count >= 1) AS rule_high_volume,
    high_risk_country_volume > 0 AS rule_high_risk_country,
    (distinct_destination_accounts >= 8 AND total_tx_count >= 10) AS rule_smurfing_fan_in
  FROM feat f, p85
),
hits AS (
  SELECT *, (rule_structuring::INT + rule_velocity::INT + rule_high_volume::INT
             + rule_high_risk_country::INT + rule_smurfing_fan_in::INT) AS rule_hits_count
  FROM rules
),
comp AS (
  SELECT *, (greatest(0, least(1000, floor((4 * round(ml_score * 10) + 600 * rule_hits_count
      + 300 * least(structuring_count, 5) + 500 * least(high_risk_country_tx_count, 3) + 5) / 10))) / 10.0)::DOUBLE
      AS composite_risk_score
  FROM hits
),
q AS (SELECT quantile_cont(composite_risk_score, 0.40) AS p40, quantile_cont(composite_risk_score, 0.75) AS p75 FROM comp),
tiered AS (
  SELECT c.*, CASE WHEN composite_risk_score >= p75 OR rule_hits_count >= 2 THEN 'HIGH'
                   WHEN composite_risk_score > p40 OR structuring_count >= 1 OR rule_high_risk_country THEN 'MEDIUM'
                   ELSE 'LOW' END AS risk_level
  FROM comp c, q
),
prof AS (
  SELECT *, CASE risk_level WHEN 'HIGH' THEN 'REPORT (File FinCEN SAR)'
                            WHEN 'MEDIUM' THEN 'REVIEW (Enhanced Due Diligence)'
                            ELSE 'MONITOR (Routine Check)' END AS recommended_action
  FROM tiered
),
{NAMES}"""


TRAILING_30 = "WHERE timestamp >= (SELECT max(timestamp) FROM txn_ledger) - INTERVAL 30 DAY"
TRAILING_1 = "WHERE timestamp >= (SELECT max(timestamp) FROM txn_ledger) - INTERVAL 1 DAY"

FEATURE_LIST = """customer_id, total_tx_count, total_tx_volume, avg_amount, std_amount, max_amount, structuring_count,
  structuring_ratio, rapid_cashout_count, high_risk_country_tx_count, high_risk_country_volume,
  distinct_destination_accounts"""

PROFILE_LIST = FEATURE_LIST + """, ml_score, rule_structuring, rule_velocity, rule_high_volume,
  rule_high_risk_country, rule_smurfing_fan_in, rule_hits_count, composite_risk_score, risk_level, recommended_action"""

CUSTOMER_FEATURES = _profiles() + f"\nSELECT {FEATURE_LIST} FROM feat"

RISK_PROFILES = _profiles() + f"\nSELECT {PROFILE_LIST} FROM prof"

WINDOWED_RISK_PROFILES = _profiles(TRAILING_30) + f"\nSELECT {PROFILE_LIST} FROM prof"

CUSTOMER_AMOUNT_STATS = _profiles() + """
SELECT customer_id, total_tx_count, total_tx_volume, avg_amount, std_amount, max_amount FROM feat"""

STRUCTURING_FEATURES = _profiles() + "\nSELECT customer_id, structuring_count, structuring_ratio FROM feat"

RAPID_CASHOUT_COUNTS = _profiles() + "\nSELECT customer_id, rapid_cashout_count FROM feat"

HIGH_RISK_EXPOSURE = _profiles() + "\nSELECT customer_id, high_risk_country_tx_count, high_risk_country_volume FROM feat"

DISTINCT_COUNTERPARTIES = _profiles() + "\nSELECT customer_id, distinct_destination_accounts FROM feat"

STRUCTURING_BAND = _profiles() + """
SELECT transaction_id, customer_id, timestamp, amount, transaction_type, channel, destination_account, country_code,
  is_laundering, received_at, 0.9 * l AS band_lower, 0.999 * l AS band_upper
FROM src, lim WHERE amount BETWEEN 0.9 * l AND 0.999 * l"""

RAPID_CASHOUT_EVENTS = _profiles() + """
SELECT transaction_id, customer_id, timestamp, prev_id AS prev_transaction_id, prev_type,
  (epoch_us(timestamp) - epoch_us(prev_ts)) / 60000000.0 AS minutes_since_prev
FROM flags WHERE ev = 1"""

CUSTOMER_LABELS = """
SELECT customer_id, max(CASE WHEN is_laundering = 1 THEN 1 ELSE 0 END)::INT AS label
FROM txn_ledger WHERE is_laundering IS NOT NULL GROUP BY customer_id"""

ALIGN_LABELS = _profiles() + """,
labels AS (SELECT customer_id, max(CASE WHEN is_laundering = 1 THEN 1 ELSE 0 END)::INT AS label
           FROM txn_ledger WHERE is_laundering IS NOT NULL GROUP BY customer_id)
SELECT f.customer_id, total_tx_count, total_tx_volume, structuring_count, rapid_cashout_count,
  high_risk_country_tx_count, coalesce(label, 0)::INT AS label
FROM feat f LEFT JOIN labels USING (customer_id)"""

RULE_FLAGS = _profiles() + """
SELECT customer_id, rule_structuring, rule_velocity, rule_high_volume, rule_high_risk_country,
  rule_smurfing_fan_in, rule_hits_count FROM prof"""

COMPOSITE_RISK_SCORE = _profiles() + "\nSELECT customer_id, ml_score, rule_hits_count, composite_risk_score FROM prof"

CLASSIFY_RISK = _profiles() + "\nSELECT customer_id, composite_risk_score, risk_level, recommended_action FROM prof"

POPULATION_THRESHOLDS = _profiles() + """
SELECT quantile_cont(total_tx_volume, 0.85) AS volume_p85, quantile_cont(total_tx_volume, 0.95) AS volume_p95,
  (SELECT p40 FROM q) AS composite_p40, (SELECT p75 FROM q) AS composite_p75,
  (SELECT quantile_cont(amount, 0.95) FROM txn_ledger WHERE amount IS NOT NULL) AS amount_p95
FROM feat"""


def _subjects(where: str, pred: str, order: str, extra: str, fallback: bool) -> str:
    """Named, ranked subject list over ``prof`` with an optional top-10 fallback."""
    if fallback:
        pick = f""",
m AS (SELECT *, false AS is_fallback FROM prof WHERE {pred}),
pick AS (
  SELECT * FROM m
  UNION ALL
  SELECT * FROM (SELECT *, true AS is_fallback FROM prof WHERE NOT EXISTS (SELECT 1 FROM m)
                 ORDER BY composite_risk_score DESC, customer_id LIMIT 10)
)"""
        fb = ", p.is_fallback"
    else:
        pick = f",\npick AS (SELECT * FROM prof WHERE {pred})"
        fb = ""
    return (
        _profiles(where)
        + pick
        + f"""
SELECT p.customer_id, n.customer_name, p.composite_risk_score, p.risk_level,
  (row_number() OVER (ORDER BY {order}))::INT AS rank{extra}{fb}
FROM pick p LEFT JOIN names n USING (customer_id)"""
    )


BY_COMPOSITE = "p.composite_risk_score DESC, p.customer_id"
BY_VOLUME = "p.total_tx_volume DESC, p.customer_id"

STRUCTURING_SEARCH = _subjects(TRAILING_30, "structuring_count > 0", BY_COMPOSITE, ", p.structuring_count", True)
VELOCITY_SEARCH = _subjects(TRAILING_30, "rapid_cashout_count > 0", BY_COMPOSITE, ", p.rapid_cashout_count", True)
RISK_LEVEL_FILTER = _subjects("", "risk_level = 'HIGH'", BY_COMPOSITE, "", False)
SUSPICIOUS_SUBJECTS = _subjects("", "risk_level IN ('HIGH', 'MEDIUM')", BY_COMPOSITE, "", False)
SCORE_RANGE_FILTER = _subjects("", "true", BY_COMPOSITE, "", False)
JURISDICTION_SEARCH = _subjects(
    TRAILING_30,
    "high_risk_country_tx_count > 0",
    "p.high_risk_country_volume DESC, p.customer_id",
    ", p.high_risk_country_tx_count, p.high_risk_country_volume",
    False,
)
FREQUENT_TRANSACTORS = _subjects(
    "",
    "structuring_count >= 5 OR (total_tx_count >= 5 AND avg_amount < 0.99 * (SELECT max(amount) FROM txn_ledger))",
    BY_VOLUME,
    ", p.total_tx_volume, p.total_tx_count, p.structuring_count",
    False,
)
ESCALATION_QUEUE = _subjects("", "risk_level = 'HIGH'", BY_COMPOSITE, ", p.recommended_action, 'FILE_SAR' AS decision", False)

DAILY_MONITORING = (
    _subjects(TRAILING_1, "risk_level IN ('HIGH', 'MEDIUM')", BY_COMPOSITE, "", True).replace(
        "FROM pick p LEFT JOIN names n USING (customer_id)",
        """, t.high_count, t.medium_count, t.low_count, s.slice_rows, s.slice_volume
FROM pick p LEFT JOIN names n USING (customer_id),
  (SELECT count(*) FILTER (WHERE risk_level = 'HIGH')::BIGINT AS high_count,
          count(*) FILTER (WHERE risk_level = 'MEDIUM')::BIGINT AS medium_count,
          count(*) FILTER (WHERE risk_level = 'LOW')::BIGINT AS low_count FROM prof) t,
  (SELECT count(*)::BIGINT AS slice_rows, coalesce(sum(amount::DECIMAL(28, 8)), 0)::DOUBLE AS slice_volume FROM src) s""",
    )
)

LARGE_AMOUNT_SEARCH = _profiles(TRAILING_30) + """,
thr AS (SELECT quantile_cont(amount, 0.95) AS v FROM src WHERE amount IS NOT NULL),
large AS (SELECT customer_id, count(*)::BIGINT AS large_count, sum(amount::DECIMAL(28, 8))::DOUBLE AS large_volume
          FROM src, thr WHERE amount >= thr.v GROUP BY customer_id)
SELECT p.customer_id, n.customer_name, p.composite_risk_score, p.risk_level,
  (row_number() OVER (ORDER BY p.total_tx_volume DESC, p.customer_id))::INT AS rank,
  p.total_tx_volume, large_count, large_volume
FROM prof p JOIN large USING (customer_id) LEFT JOIN names n USING (customer_id)"""

COUNTRY_SEARCH = _profiles(TRAILING_30) + """,
matched AS (SELECT customer_id, count(*)::BIGINT AS country_count,
                coalesce(sum(amount::DECIMAL(28, 8)), 0)::DOUBLE AS country_volume
         FROM src WHERE country_code = 'AE' GROUP BY customer_id)
SELECT p.customer_id, n.customer_name, p.composite_risk_score, p.risk_level,
  (row_number() OVER (ORDER BY p.high_risk_country_volume DESC, p.customer_id))::INT AS rank,
  country_count, country_volume, p.high_risk_country_volume
FROM prof p JOIN matched USING (customer_id) LEFT JOIN names n USING (customer_id)"""

TRANSACTION_TYPE_SEARCH = _profiles() + """,
matched AS (SELECT customer_id, count(*)::BIGINT AS type_count,
                coalesce(sum(amount::DECIMAL(28, 8)), 0)::DOUBLE AS type_volume
         FROM txn_ledger WHERE lower(transaction_type) = 'wire' GROUP BY customer_id),
tot AS (SELECT sum(type_count)::BIGINT AS all_count, coalesce(sum(type_volume::DECIMAL(28, 8)), 0)::DOUBLE AS all_volume,
               count(*)::BIGINT AS all_customers FROM matched)
SELECT p.customer_id, n.customer_name, p.composite_risk_score, p.risk_level,
  (row_number() OVER (ORDER BY p.total_tx_volume DESC, p.customer_id))::INT AS rank,
  p.total_tx_volume, type_count, type_volume, all_count, all_volume, all_customers
FROM prof p JOIN matched USING (customer_id) LEFT JOIN names n USING (customer_id), tot"""

REPEATED_BELOW_THRESHOLD = _profiles() + """,
below AS (SELECT customer_id, count(*)::BIGINT AS below_count FROM txn_ledger WHERE amount < 10000
          GROUP BY customer_id HAVING count(*) >= 5)
SELECT p.customer_id, n.customer_name, p.composite_risk_score, p.risk_level,
  (row_number() OVER (ORDER BY p.total_tx_volume DESC, p.customer_id))::INT AS rank,
  p.total_tx_volume, below_count
FROM prof p JOIN below USING (customer_id) LEFT JOIN names n USING (customer_id)"""

CASH_ACTIVITY_SEARCH = _profiles(TRAILING_30) + """,
cash AS (SELECT customer_id, count(*)::BIGINT AS cash_count, coalesce(sum(amount::DECIMAL(28, 8)), 0)::DOUBLE AS cash_volume
         FROM src WHERE lower(transaction_type) LIKE '%cash%' GROUP BY customer_id),
j AS (SELECT p.*, coalesce(cash_count, 0)::BIGINT AS cash_count, coalesce(cash_volume, 0)::DOUBLE AS cash_volume
      FROM prof p LEFT JOIN cash USING (customer_id)),
m AS (SELECT *, false AS is_fallback FROM j WHERE cash_count > 0 OR structuring_count > 0 OR rapid_cashout_count > 0),
pick AS (SELECT * FROM m UNION ALL
         SELECT * FROM (SELECT *, true AS is_fallback FROM j WHERE NOT EXISTS (SELECT 1 FROM m)
                        ORDER BY composite_risk_score DESC, customer_id LIMIT 10))
SELECT p.customer_id, n.customer_name, p.composite_risk_score, p.risk_level,
  (row_number() OVER (ORDER BY p.structuring_count DESC, p.composite_risk_score DESC, p.customer_id))::INT AS rank,
  p.structuring_count, p.cash_count, p.cash_volume, p.is_fallback
FROM pick p LEFT JOIN names n USING (customer_id)"""

RISK_POPULATION_SUMMARY = _profiles() + """,
tiers AS (SELECT * FROM (VALUES ('HIGH', 0), ('MEDIUM', 1), ('LOW', 2)) t(risk_level, o)),
c AS (SELECT risk_level, count(*) AS n FROM prof GROUP BY risk_level),
tot AS (SELECT count(*) AS total FROM prof)
SELECT t.risk_level, coalesce(n, 0)::BIGINT AS count,
  CASE WHEN total > 0 THEN round(coalesce(n, 0) * 100.0 / total, 1) ELSE 0 END::DOUBLE AS percent
FROM tiers t LEFT JOIN c USING (risk_level), tot ORDER BY o"""

TOP_RISK_SUBJECTS = _profiles() + """
SELECT (row_number() OVER (ORDER BY composite_risk_score DESC, customer_id))::INT AS rank, p.customer_id,
  n.customer_name, composite_risk_score, risk_level
FROM prof p LEFT JOIN names n USING (customer_id)
ORDER BY composite_risk_score DESC, customer_id LIMIT 10"""

LOWEST_RISK_SUBJECTS = _profiles() + """
SELECT (row_number() OVER (ORDER BY composite_risk_score, customer_id))::INT AS rank, p.customer_id,
  n.customer_name, composite_risk_score, risk_level
FROM prof p LEFT JOIN names n USING (customer_id)
ORDER BY composite_risk_score, customer_id LIMIT 10"""

FLAGGED_OR_TOP_K = _profiles() + """,
m AS (SELECT customer_id, composite_risk_score, false AS is_fallback FROM prof WHERE structuring_count > 0),
pick AS (SELECT * FROM m UNION ALL
         SELECT * FROM (SELECT customer_id, composite_risk_score, true AS is_fallback FROM prof
                        WHERE NOT EXISTS (SELECT 1 FROM m) ORDER BY composite_risk_score DESC, customer_id LIMIT 10))
SELECT customer_id, composite_risk_score,
  (row_number() OVER (ORDER BY composite_risk_score DESC, customer_id))::INT AS rank, is_fallback FROM pick"""

CUSTOMERS_WITH_ACTIVITY = _profiles() + """,
matched AS (SELECT customer_id, count(*)::BIGINT AS match_count, coalesce(sum(amount::DECIMAL(28, 8)), 0)::DOUBLE AS match_volume
         FROM txn_ledger WHERE lower(transaction_type) = 'wire' GROUP BY customer_id)
SELECT customer_id, match_count, match_volume, composite_risk_score, risk_level FROM prof JOIN matched USING (customer_id)"""

ENRICH_PROFILES = _profiles() + """
SELECT p.customer_id, composite_risk_score, risk_level, c.customer_name, c.risk_rating, c.account_opened_date,
  c.kyc_status, c.occupation, c.country
FROM prof p LEFT JOIN customer_master c USING (customer_id)"""

SYNC_RISK_RATING = _profiles() + """
SELECT c.customer_id, c.customer_name, coalesce(p.risk_level, upper(trim(c.risk_rating))) AS risk_rating,
  c.account_opened_date, c.kyc_status, c.occupation, c.country
FROM customer_master c LEFT JOIN prof p USING (customer_id)"""

LEDGER_SUMMARY = """
SELECT count(*)::BIGINT AS total_transactions,
  round(sum(amount::DECIMAL(28, 8)), 2)::DOUBLE AS total_volume,
  round((sum(amount::DECIMAL(28, 8))::DOUBLE / count(amount))::DECIMAL(28, 8), 2)::DOUBLE AS average_amount,
  round(max(amount)::DECIMAL(28, 8), 2)::DOUBLE AS max_amount,
  round(min(amount)::DECIMAL(28, 8), 2)::DOUBLE AS min_amount,
  count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM txn_ledger"""

LEDGER_DISTRIBUTIONS = _profiles() + """,
synced AS (SELECT coalesce(p.risk_level, upper(trim(c.risk_rating))) AS risk_rating
           FROM customer_master c LEFT JOIN prof p USING (customer_id))
SELECT 'transaction_type' AS dimension, transaction_type AS value, count(*)::BIGINT AS count
FROM txn_ledger WHERE transaction_type IS NOT NULL GROUP BY transaction_type
UNION ALL
SELECT 'channel', channel, count(*)::BIGINT FROM txn_ledger WHERE channel IS NOT NULL GROUP BY channel
UNION ALL
SELECT 'risk_rating', risk_rating, count(*)::BIGINT FROM synced WHERE risk_rating IS NOT NULL GROUP BY risk_rating"""

TOP_JURISDICTIONS = """
SELECT country_code, round(coalesce(sum(amount::DECIMAL(28, 8)), 0), 2)::DOUBLE AS volume,
  (row_number() OVER (ORDER BY coalesce(sum(amount::DECIMAL(28, 8)), 0) DESC, country_code))::INT AS rank
FROM txn_ledger WHERE country_code IS NOT NULL GROUP BY country_code
ORDER BY rank LIMIT 8"""

TOP_VOLUME_CUSTOMERS = """
SELECT customer_id, coalesce(sum(amount::DECIMAL(28, 8)), 0)::DOUBLE AS total, count(*)::BIGINT AS tx_count,
  (row_number() OVER (ORDER BY coalesce(sum(amount::DECIMAL(28, 8)), 0) DESC, customer_id))::INT AS rank
FROM txn_ledger GROUP BY customer_id ORDER BY rank LIMIT 5"""

_PATTERN = """CASE WHEN amount BETWEEN 9000 AND 9990 THEN 1
       WHEN country_code IN ('KY', 'PA', 'AE') THEN 2
       WHEN lower(transaction_type) LIKE '%cash%' OR lower(transaction_type) IN ('withdrawal', 'deposit') THEN 3
       WHEN amount >= 50000 THEN 4 ELSE 5 END"""

_LABEL = """CASE pattern_code WHEN 1 THEN 'CTR Structuring Band Evasion'
       WHEN 2 THEN 'FATF High-Risk Offshore (' || country_code || ')'
       WHEN 3 THEN 'Rapid Cash Movement / Velocity'
       WHEN 4 THEN 'High-Value Transfer Spike' ELSE 'Anomalous Transaction Baseline' END"""

TAG_TRANSACTION_PATTERN = f"""
SELECT transaction_id, customer_id, timestamp, amount, transaction_type, channel, destination_account, country_code,
  is_laundering, received_at, {_LABEL} AS aml_pattern, pattern_code
FROM (SELECT *, ({_PATTERN})::INT AS pattern_code FROM txn_ledger)"""

_ANNOTATED = f""",
tagged AS (SELECT *, {_LABEL} AS aml_pattern FROM (SELECT *, ({_PATTERN})::INT AS pattern_code FROM txn_ledger)),
annotated AS (
  SELECT t.transaction_id, t.customer_id, t.timestamp, t.amount, t.transaction_type, t.country_code, t.received_at,
    p.risk_level, p.composite_risk_score, p.recommended_action AS suggested_action,
    coalesce(n.customer_name, t.customer_id) AS customer_name, t.aml_pattern
  FROM tagged t JOIN prof p USING (customer_id) LEFT JOIN names n USING (customer_id)
  WHERE p.risk_level IN ('HIGH', 'MEDIUM')
)"""

ANNOTATE_TRANSACTIONS = _profiles() + _ANNOTATED + """
SELECT transaction_id, customer_id, timestamp, amount, transaction_type, country_code, risk_level,
  composite_risk_score, suggested_action, customer_name, aml_pattern FROM annotated"""

TOP_SUSPICIOUS_TRANSACTIONS = _profiles() + _ANNOTATED + """
SELECT (row_number() OVER (ORDER BY composite_risk_score DESC, amount DESC NULLS LAST, transaction_id, received_at))::INT
    AS rank, transaction_id, customer_id, amount, composite_risk_score, risk_level, aml_pattern
FROM annotated ORDER BY rank LIMIT 20"""

SANITIZE_RECORDS = """
SELECT coalesce(transaction_id, '') AS transaction_id, coalesce(customer_id, '') AS customer_id, timestamp,
  coalesce(CASE WHEN isnan(amount) OR isinf(amount) THEN NULL ELSE amount END, 0.0) AS amount,
  coalesce(transaction_type, '') AS transaction_type, coalesce(channel, '') AS channel,
  coalesce(destination_account, '') AS destination_account, coalesce(country_code, '') AS country_code,
  coalesce(is_laundering, 0) AS is_laundering, received_at
FROM txn_ledger"""

WINDOW_TRAILING_DAYS = "SELECT * FROM txn_ledger " + TRAILING_30

WINDOW_DATE_RANGE = "SELECT * FROM txn_ledger"

THRESHOLD_STRESS_TEST = _profiles() + """,
per AS (SELECT customer_id, count(*) FILTER (WHERE amount BETWEEN 8500 AND 9999) AS n FROM txn_ledger GROUP BY customer_id),
b AS (SELECT count(*) FILTER (WHERE structuring_count >= 3)::BIGINT AS baseline FROM feat),
nw AS (SELECT count(*) FILTER (WHERE n >= 3)::BIGINT AS new FROM per)
SELECT 8500.0::DOUBLE AS lower_bound, 9999.0::DOUBLE AS upper_bound, baseline AS baseline_flagged_customers,
  new AS new_flagged_customers, (new - baseline)::BIGINT AS customer_count_delta
FROM b, nw"""

THRESHOLD_SWEEP = _profiles() + """,
sc AS (SELECT scenario_id, lower_bound, coalesce(upper_bound, 9999.0) AS upper_bound FROM stress_scenarios),
per AS (
  SELECT sc.scenario_id, t.customer_id, count(*) AS n
  FROM sc JOIN txn_ledger t ON t.amount BETWEEN sc.lower_bound AND sc.upper_bound
  GROUP BY sc.scenario_id, t.customer_id
),
nw AS (SELECT scenario_id, count(*) FILTER (WHERE n >= 3)::BIGINT AS new FROM per GROUP BY scenario_id),
b AS (SELECT count(*) FILTER (WHERE structuring_count >= 3)::BIGINT AS baseline FROM feat)
SELECT sc.scenario_id, sc.lower_bound, sc.upper_bound, baseline AS baseline_flagged_customers,
  coalesce(new, 0)::BIGINT AS new_flagged_customers, (coalesce(new, 0) - baseline)::BIGINT AS customer_count_delta
FROM sc LEFT JOIN nw USING (scenario_id), b"""


def statements() -> dict[str, str]:
    """Query name to reference SQL, for every query this module states."""
    return {
        name.lower(): value
        for name, value in globals().items()
        if name.isupper() and isinstance(value, str) and value.lstrip().upper().startswith(("WITH", "SELECT"))
    }


def all_queries() -> dict[str, str]:
    """Reference SQL for the queries whose every column it states."""
    return {k: v for k, v in statements().items() if k not in PARTIAL}

DEDUPE_LEDGER_VERSIONS = """
SELECT transaction_id, customer_id, timestamp, amount, transaction_type, channel, destination_account, country_code,
  is_laundering, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) AS rn FROM txn_ledger)
WHERE rn = 1"""

CUSTOMER_DAILY_ACTIVITY = f"""
WITH cur AS ({DEDUPE_LEDGER_VERSIONS}),
per_type AS (
  SELECT customer_id, timestamp::DATE AS day, lower(trim(transaction_type)) AS transaction_type,
    count(*)::BIGINT AS tx_count, coalesce(sum(amount::DECIMAL(28, 8)), 0) AS volume
  FROM cur GROUP BY ALL
)
SELECT customer_id, day, transaction_type, tx_count, volume::DOUBLE AS tx_volume,
  (sum(tx_count) OVER d)::BIGINT AS day_count, (sum(volume) OVER d)::DOUBLE AS day_volume
FROM per_type WINDOW d AS (PARTITION BY customer_id, day)"""

BEHAVIOR_SHIFT = f"""
WITH cur AS ({DEDUPE_LEDGER_VERSIONS}),
edge AS (SELECT max(timestamp) - INTERVAL 720 HOUR AS start FROM cur),
sums AS (
  SELECT customer_id,
    count(*) FILTER (WHERE timestamp >= start)::BIGINT AS recent_count,
    count(*) FILTER (WHERE timestamp < start)::BIGINT AS baseline_count,
    round(coalesce(sum(amount::DECIMAL(28, 8)) FILTER (WHERE timestamp >= start), 0), 2)::DOUBLE AS recent_volume,
    round(coalesce(sum(amount::DECIMAL(28, 8)) FILTER (WHERE timestamp < start), 0), 2)::DOUBLE AS baseline_volume
  FROM cur, edge WHERE timestamp >= start - INTERVAL 2160 HOUR GROUP BY customer_id
),
changes AS (
  SELECT *, CASE WHEN baseline_volume > 0
    THEN (recent_volume * 90 - baseline_volume * 30) * 100 / (baseline_volume * 30) END AS change_pct
  FROM sums
)
SELECT *, coalesce(change_pct > 200, recent_volume > 0) AS is_shifted FROM changes"""

DERIVE_CUSTOMERS = """
SELECT DISTINCT customer_id, 'Customer_' || regexp_replace(customer_id, '^CUST-', '') AS customer_name,
  NULL::VARCHAR AS risk_rating, NULL::DATE AS account_opened_date, NULL::VARCHAR AS kyc_status,
  NULL::VARCHAR AS occupation, NULL::VARCHAR AS country
FROM txn_ledger WHERE customer_id IS NOT NULL"""

_UPLOAD_PARSED = r"""
parsed AS (
  SELECT upload_file, line_no, transaction_type,
    CASE WHEN trim(transaction_id) IS NULL OR trim(transaction_id) = ''
         THEN 'UPL-' || upload_file || ':' || line_no::VARCHAR ELSE trim(transaction_id) END AS transaction_id,
    trim(customer_id) AS customer_id,
    CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$')
         THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_matches(trim(amount), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN try_cast(trim(amount) AS DOUBLE) END AS amt
  FROM ledger_upload
),
good AS (
  SELECT transaction_id, customer_id, ts AS timestamp, amt AS amount, transaction_type, NULL::VARCHAR AS channel,
    'ACC-EXTERNAL' AS destination_account, NULL::VARCHAR AS country_code, NULL::INT AS is_laundering,
    upload_file, line_no
  FROM parsed WHERE customer_id IS NOT NULL AND customer_id <> '' AND ts IS NOT NULL AND amt IS NOT NULL
)"""

CONFORM_LEDGER_UPLOAD = "WITH " + _UPLOAD_PARSED.strip() + "\nSELECT * FROM good"

MERGE_UPLOAD_INTO_LEDGER = "WITH " + _UPLOAD_PARSED.strip() + """,
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) AS rn
                       FROM txn_ledger) WHERE rn = 1),
up AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY upload_file DESC, line_no DESC) AS rn
                      FROM good) WHERE rn = 1)
SELECT coalesce(c.transaction_id, u.transaction_id) AS transaction_id,
  CASE WHEN u.transaction_id IS NOT NULL THEN u.customer_id ELSE c.customer_id END AS customer_id,
  CASE WHEN u.transaction_id IS NOT NULL THEN u.timestamp ELSE c.timestamp END AS timestamp,
  CASE WHEN u.transaction_id IS NOT NULL THEN u.amount ELSE c.amount END AS amount,
  CASE WHEN u.transaction_id IS NOT NULL THEN u.transaction_type ELSE c.transaction_type END AS transaction_type,
  CASE WHEN c.transaction_id IS NOT NULL THEN c.channel ELSE u.channel END AS channel,
  CASE WHEN c.transaction_id IS NOT NULL THEN c.destination_account ELSE u.destination_account END AS destination_account,
  CASE WHEN c.transaction_id IS NOT NULL THEN c.country_code ELSE u.country_code END AS country_code,
  CASE WHEN c.transaction_id IS NOT NULL THEN c.is_laundering ELSE u.is_laundering END AS is_laundering,
  CASE WHEN c.transaction_id IS NOT NULL AND u.transaction_id IS NULL THEN c.received_at END AS received_at,
  CASE WHEN c.transaction_id IS NOT NULL AND u.transaction_id IS NOT NULL THEN 'updated'
       WHEN c.transaction_id IS NOT NULL THEN 'ledger' ELSE 'inserted' END AS origin
FROM cur c FULL OUTER JOIN up u ON trim(c.transaction_id) = u.transaction_id"""

SAMPLE_KEEP_POSITIVES = "SELECT timestamp, from_account, amount_paid, is_laundering FROM bank_wire_feed"

SAMPLE_ROWS = 'SELECT step, type, amount, "nameOrig", "nameDest", "isFraud" FROM mobile_money_feed'

UPLOAD_FILE_REPORT = "WITH " + _UPLOAD_PARSED.strip() + """
SELECT upload_file,
  count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id <> '' AND ts IS NOT NULL AND amt IS NOT NULL)::BIGINT
    AS parsed_rows,
  count(*) FILTER (WHERE NOT (customer_id IS NOT NULL AND customer_id <> '' AND ts IS NOT NULL AND amt IS NOT NULL))::BIGINT
    AS rejected_rows
FROM parsed GROUP BY upload_file"""

RISK_REASONS = _profiles() + """,
r AS (
  SELECT customer_id, 1 AS o, 'structuring' AS reason FROM prof WHERE structuring_count > 0
  UNION ALL SELECT customer_id, 2, 'rapid_cashout' FROM prof WHERE rapid_cashout_count > 0
  UNION ALL SELECT customer_id, 3, 'high_risk_country' FROM prof WHERE high_risk_country_tx_count > 0
  UNION ALL SELECT customer_id, 4, 'model_anomaly' FROM prof WHERE ml_score > 50
),
allr AS (
  SELECT customer_id, o, reason FROM r
  UNION ALL SELECT customer_id, 1, 'baseline' FROM prof WHERE customer_id NOT IN (SELECT customer_id FROM r)
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY o))::INT AS reason_no, reason FROM allr"""

_MASTER_FIRST = """
master AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                   ORDER BY customer_name, risk_rating, account_opened_date, kyc_status, occupation, country) AS mrn
                 FROM customer_master) WHERE mrn = 1
)"""

_REQUESTS_EXACT_PADDED = r"""
cands AS (SELECT DISTINCT customer_id FROM customer_master WHERE customer_id IS NOT NULL),
req AS (
  SELECT request_id, requested_id, purpose,
    coalesce(nullif(regexp_extract(trim(requested_id), '^(?i:CUST)[-_ ]?([0-9]+)$', 1), ''),
             nullif(regexp_extract(trim(requested_id), '^([0-9]+)$', 1), '')) AS digits
  FROM id_requests
),
resolved AS (
  SELECT r.request_id, r.purpose,
    coalesce(e.customer_id, p.customer_id) AS resolved_id
  FROM req r
  LEFT JOIN cands e ON e.customer_id = r.requested_id AND trim(r.requested_id) <> ''
  LEFT JOIN cands p ON p.customer_id = 'CUST-' || CASE WHEN length(r.digits) >= 4 THEN r.digits ELSE lpad(r.digits, 4, '0') END
)"""

SUBJECT_VERDICTS = _profiles() + "," + _MASTER_FIRST + "," + _REQUESTS_EXACT_PADDED + """
SELECT r.request_id, r.resolved_id IS NOT NULL AS found, r.resolved_id AS customer_id, m.customer_name, m.occupation,
  m.country, p.risk_level, p.composite_risk_score, p.structuring_count, p.recommended_action
FROM resolved r LEFT JOIN master m ON m.customer_id = r.resolved_id LEFT JOIN prof p ON p.customer_id = r.resolved_id"""

SUBJECT_DOSSIER = _profiles() + "," + _MASTER_FIRST + "," + _REQUESTS_EXACT_PADDED + """,
hist AS (
  SELECT customer_id, transaction_id, timestamp, amount, transaction_type,
    (row_number() OVER (PARTITION BY customer_id ORDER BY timestamp DESC, transaction_id DESC, received_at DESC))::INT
      AS history_rank
  FROM txn_ledger WHERE customer_id IN (SELECT resolved_id FROM resolved)
)
SELECT r.request_id, r.resolved_id IS NOT NULL AS found, r.resolved_id AS customer_id, m.customer_name, m.kyc_status,
  p.risk_level, p.composite_risk_score, h.history_rank, h.transaction_id, h.timestamp, h.amount, h.transaction_type
FROM resolved r LEFT JOIN master m ON m.customer_id = r.resolved_id LEFT JOIN prof p ON p.customer_id = r.resolved_id
LEFT JOIN hist h ON h.customer_id = r.resolved_id"""

INVESTIGATION_REPORT = _profiles() + "," + _REQUESTS_EXACT_PADDED + """,
ev AS (SELECT customer_id, count(*) AS n FROM txn_ledger
       WHERE timestamp >= (SELECT max(timestamp) FROM txn_ledger) - INTERVAL 30 DAY GROUP BY customer_id)
SELECT r.request_id, r.resolved_id IS NOT NULL AS found, r.resolved_id AS customer_id, p.risk_level,
  p.composite_risk_score, p.total_tx_count,
  CASE WHEN r.resolved_id IS NOT NULL THEN coalesce(ev.n, 0) END::BIGINT AS evidence_count
FROM resolved r LEFT JOIN prof p ON p.customer_id = r.resolved_id LEFT JOIN ev ON ev.customer_id = r.resolved_id
WHERE r.purpose = 'report'"""

SAR_NARRATIVES = _profiles() + "," + _MASTER_FIRST + """
SELECT p.customer_id, coalesce(m.customer_name, 'unknown') AS customer_name, risk_level, composite_risk_score,
  structuring_count, rapid_cashout_count, high_risk_country_volume, total_tx_volume
FROM prof p LEFT JOIN master m USING (customer_id) WHERE risk_level = 'HIGH'"""

PORTFOLIO_REPORT = _profiles(TRAILING_30) + """,
full_prof AS (""" + _profiles().replace("WITH src AS", "SELECT * FROM (WITH src AS", 1) + """
  SELECT customer_id, composite_risk_score FROM prof)),
high AS (SELECT customer_id, composite_risk_score FROM prof WHERE risk_level = 'HIGH')
SELECT h.customer_id, (row_number() OVER (ORDER BY h.composite_risk_score DESC, h.customer_id))::INT AS rank,
  h.composite_risk_score, (SELECT count(*) FROM high)::BIGINT AS high_count, f.composite_risk_score AS full_composite
FROM high h LEFT JOIN full_prof f USING (customer_id)"""

# Statements that leave out a free-text column of their query; tests compare
# the columns they do state.
PARTIAL = {"threshold_stress_test", "subject_verdicts", "investigation_report", "sar_narratives", "portfolio_report",
           "risk_reasons"}

LEDGER_EDA = _profiles() + """,
synced AS (SELECT coalesce(p.risk_level, upper(trim(c.risk_rating))) AS risk_rating
           FROM customer_master c LEFT JOIN prof p USING (customer_id)),
vol AS (SELECT country_code, coalesce(sum(amount::DECIMAL(28, 8)), 0) AS v FROM txn_ledger
        WHERE country_code IS NOT NULL GROUP BY country_code),
cust AS (SELECT customer_id, coalesce(sum(amount::DECIMAL(28, 8)), 0) AS v, count(*) AS n FROM txn_ledger
         GROUP BY customer_id)
SELECT 'summary' AS section, 'total_transactions' AS item, count(*)::BIGINT AS count, NULL::DOUBLE AS amount
FROM txn_ledger
UNION ALL SELECT 'summary', 'total_volume', NULL, round(sum(amount::DECIMAL(28, 8)), 2)::DOUBLE FROM txn_ledger
UNION ALL SELECT 'summary', 'average_amount', NULL,
  round((sum(amount::DECIMAL(28, 8))::DOUBLE / count(amount))::DECIMAL(28, 8), 2)::DOUBLE FROM txn_ledger
UNION ALL SELECT 'summary', 'max_amount', NULL, round(max(amount)::DECIMAL(28, 8), 2)::DOUBLE FROM txn_ledger
UNION ALL SELECT 'summary', 'min_amount', NULL, round(min(amount)::DECIMAL(28, 8), 2)::DOUBLE FROM txn_ledger
UNION ALL SELECT 'summary', 'unique_customers', count(DISTINCT customer_id)::BIGINT, NULL FROM txn_ledger
UNION ALL SELECT 'transaction_type', transaction_type, count(*)::BIGINT, NULL FROM txn_ledger
  WHERE transaction_type IS NOT NULL GROUP BY transaction_type
UNION ALL SELECT 'channel', channel, count(*)::BIGINT, NULL FROM txn_ledger WHERE channel IS NOT NULL GROUP BY channel
UNION ALL SELECT 'risk_rating', risk_rating, count(*)::BIGINT, NULL FROM synced WHERE risk_rating IS NOT NULL
  GROUP BY risk_rating
UNION ALL SELECT * FROM (SELECT 'jurisdiction', country_code, NULL::BIGINT, round(v, 2)::DOUBLE FROM vol
  ORDER BY v DESC, country_code LIMIT 8)
UNION ALL SELECT * FROM (SELECT 'top_customer', customer_id, n::BIGINT, v::DOUBLE FROM cust
  ORDER BY v DESC, customer_id LIMIT 5)"""

STRUCTURING_EVIDENCE = _profiles(TRAILING_30) + f""",
m AS (SELECT customer_id FROM prof WHERE structuring_count > 0),
listed AS (SELECT customer_id FROM m
           UNION ALL SELECT customer_id FROM (SELECT customer_id FROM prof WHERE NOT EXISTS (SELECT 1 FROM m)
                                              ORDER BY composite_risk_score DESC, customer_id LIMIT 10)),
tagged AS (SELECT *, {_LABEL} AS aml_pattern FROM (SELECT *, ({_PATTERN})::INT AS pattern_code FROM src)),
ev AS (
  SELECT t.transaction_id, t.customer_id, t.amount, t.received_at, p.composite_risk_score, p.risk_level, t.aml_pattern
  FROM tagged t JOIN prof p USING (customer_id) WHERE t.customer_id IN (SELECT customer_id FROM listed)
)
SELECT (row_number() OVER (ORDER BY composite_risk_score DESC, amount DESC NULLS LAST, transaction_id, received_at))::INT
    AS rank, transaction_id, customer_id, amount, composite_risk_score, risk_level, aml_pattern
FROM ev ORDER BY rank LIMIT 20"""

NORMALIZE_PAYSIM = """
SELECT "nameOrig" AS customer_id, TIMESTAMP '2026-06-01 00:00:00' + step * INTERVAL 1 HOUR AS timestamp,
  amount, type AS transaction_type, NULL::VARCHAR AS channel, "nameDest" AS destination_account,
  NULL::VARCHAR AS country_code, "isFraud"::INT AS is_laundering
FROM mobile_money_feed"""

NORMALIZE_IBM = r"""
SELECT from_account AS customer_id,
  CASE WHEN regexp_matches(timestamp, '^\d{4}/\d{2}/\d{2} \d{2}:\d{2}$')
       THEN try_strptime(timestamp, '%Y/%m/%d %H:%M') END AS timestamp,
  coalesce(CASE WHEN regexp_matches(trim(amount_paid), '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                THEN try_cast(trim(amount_paid) AS DOUBLE) END, 0.0) AS amount,
  payment_format AS transaction_type, NULL::VARCHAR AS channel, to_account AS destination_account,
  NULL::VARCHAR AS country_code, is_laundering::INT AS is_laundering
FROM bank_wire_feed"""

PARTIAL = PARTIAL | {"normalize_paysim", "normalize_ibm"}

UNION_SOURCES = (
    """
SELECT customer_id, timestamp, amount, transaction_type, channel, destination_account, country_code, is_laundering,
  'ledger' AS source
FROM txn_ledger
UNION ALL
SELECT *, 'mobile' FROM ("""
    + NORMALIZE_PAYSIM
    + """)
UNION ALL
SELECT *, 'wire' FROM ("""
    + NORMALIZE_IBM
    + ")"
)

PARTIAL = PARTIAL | {"union_sources"}

INGEST_FOREIGN_FEEDS = (
    "SELECT *, 'mobile' AS source FROM (" + NORMALIZE_PAYSIM + ")\nUNION ALL\nSELECT *, 'wire' FROM (" + NORMALIZE_IBM + ")"
)

PARTIAL = PARTIAL | {"ingest_foreign_feeds"}

CURRENCY_REPORTS = f"""
WITH cur AS ({DEDUPE_LEDGER_VERSIONS}),
cash AS (
  SELECT upper(trim(customer_id)) AS customer_id, timestamp::DATE AS day, amount,
    CASE WHEN lower(trim(transaction_type)) IN ('deposit', 'cash deposit') THEN 'in' ELSE 'out' END AS direction
  FROM cur
  WHERE lower(trim(transaction_type)) IN ('deposit', 'cash deposit', 'withdrawal', 'cash withdrawal') AND amount > 0 AND isfinite(amount)
),
master AS (SELECT upper(trim(customer_id)) AS customer_id, min(customer_name) AS customer_name FROM customer_master GROUP BY 1)
SELECT c.customer_id, day, direction, customer_name, count(*)::BIGINT AS tx_count,
  round(sum(amount::DECIMAL(28, 8)), 2)::DOUBLE AS cash_total, max(amount) AS largest_amount, max(amount) <= 10000 AS is_split
FROM cash c LEFT JOIN master USING (customer_id)
GROUP BY ALL HAVING round(sum(amount::DECIMAL(28, 8)), 2) > 10000"""

PEER_GROUP_OUTLIERS = f"""
WITH cur AS ({DEDUPE_LEDGER_VERSIONS}),
volume AS (
  SELECT customer_id, round(coalesce(sum(amount::DECIMAL(28, 8)), 0), 2)::DOUBLE AS total_volume FROM cur GROUP BY customer_id
),
job AS (
  SELECT customer_id, occupation FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name, occupation NULLS LAST) AS rn FROM customer_master)
  WHERE rn = 1
),
member AS (
  SELECT customer_id, total_volume, coalesce(nullif(lower(trim(occupation)), ''), 'unknown') AS peer_group
  FROM volume LEFT JOIN job USING (customer_id)
),
peer AS (
  SELECT peer_group, count(*)::BIGINT AS peer_count, quantile_cont(total_volume, 0.5) AS peer_median,
    quantile_cont(total_volume, 0.95) AS peer_p95
  FROM member GROUP BY peer_group
)
SELECT customer_id, peer_group, total_volume, peer_count, peer_median, peer_p95,
  CASE WHEN peer_median > 0 THEN total_volume / peer_median END AS times_median, total_volume > peer_p95 AS is_outlier
FROM member JOIN peer USING (peer_group)"""

TRACE_LAUNDERED_FUNDS = r"""
WITH RECURSIVE paid AS (
  SELECT row_number() OVER () AS id, from_account, to_account, is_laundering = 1 AS labelled,
    try_strptime(timestamp, '%Y/%m/%d %H:%M') AS sent_at
  FROM bank_wire_feed
  WHERE to_account IS NOT NULL AND regexp_matches(timestamp, '^\d{4}/\d{2}/\d{2} \d{2}:\d{2}$')
    AND try_strptime(timestamp, '%Y/%m/%d %H:%M') IS NOT NULL
),
tainted AS (
  SELECT id, to_account, sent_at, 0 AS step FROM paid WHERE labelled
  UNION
  SELECT p.id, p.to_account, p.sent_at, t.step + 1
  FROM tainted t JOIN paid p ON p.from_account = t.to_account AND p.sent_at > t.sent_at AND NOT p.labelled
),
least AS (SELECT id, to_account, sent_at, min(step) AS step FROM tainted GROUP BY ALL)
SELECT to_account AS account, min(step)::INT AS hops, min(sent_at) AS first_exposed_at, count(*)::BIGINT AS tainted_received
FROM least GROUP BY to_account"""

DETECTION_BACKTEST = _profiles() + f""",
labels AS ({CUSTOMER_LABELS}),
sc AS (SELECT scenario_id, lower_bound, coalesce(upper_bound, 9999.0) AS upper_bound FROM stress_scenarios),
flagged AS (
  SELECT * FROM (SELECT customer_id, unnest([
    {{'detector': 'rule_structuring', 'hit': rule_structuring}}, {{'detector': 'rule_velocity', 'hit': rule_velocity}},
    {{'detector': 'rule_high_volume', 'hit': rule_high_volume}}, {{'detector': 'rule_high_risk_country', 'hit': rule_high_risk_country}},
    {{'detector': 'rule_smurfing_fan_in', 'hit': rule_smurfing_fan_in}}, {{'detector': 'HIGH', 'hit': risk_level = 'HIGH'}},
    {{'detector': 'HIGH_OR_MEDIUM', 'hit': risk_level <> 'LOW'}}], recursive := true) FROM prof)
  UNION ALL
  SELECT t.customer_id, 'scenario:' || scenario_id, true
  FROM sc JOIN txn_ledger t ON t.amount BETWEEN sc.lower_bound AND sc.upper_bound
  GROUP BY scenario_id, t.customer_id HAVING count(*) >= 3
),
detectors AS (SELECT DISTINCT detector FROM flagged UNION SELECT 'scenario:' || scenario_id FROM sc),
found AS (
  SELECT detector, count(*) FILTER (WHERE hit AND label = 1) AS tp, count(*) FILTER (WHERE hit AND label = 0) AS fp
  FROM detectors LEFT JOIN flagged USING (detector) LEFT JOIN labels USING (customer_id) GROUP BY detector
),
p AS (SELECT count(*) AS n FROM labels WHERE label = 1)
SELECT detector, tp::BIGINT AS true_positives, fp::BIGINT AS false_positives, (n - tp)::BIGINT AS missed,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END::DOUBLE AS precision, CASE WHEN n > 0 THEN tp / n ELSE 0 END::DOUBLE AS recall
FROM found, p"""
