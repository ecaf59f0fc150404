"""DuckDB SQL stating what the jobs return, over the feeds registered as views
named ``branch_feed``, ``agent_feed``, ``customer_feed``, ``policy_feed``,
``policy_agent_feed`` and ``claim_feed``.

The statements are independent restatements of the jobs' rules in plain SQL,
used by the tests to check the Spark plans. Timestamps are compared as UTC
wall-clock values; the run time of stamped jobs is ``2025-07-01 00:00:00``.
"""

from __future__ import annotations

RUN_TS = "TIMESTAMP '2025-07-01 00:00:00'"

SILVER_CTES = r"""
cust_t AS (
  SELECT *,
    TRY_CAST(regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS BIGINT) AS _id,
    COALESCE(try_strptime(registration_date, '%Y-%m-%d %H:%M:%S'), try_strptime(registration_date, '%Y-%m-%d')) AS _reg,
    COALESCE(try_strptime(date_of_birth, '%Y-%m-%d %H:%M:%S'), try_strptime(date_of_birth, '%Y-%m-%d')) AS _dob
  FROM customer_feed
),
cust_acc AS (
  SELECT * FROM cust_t
  WHERE _id IS NOT NULL AND gender IN ('Male', 'Female') AND _reg IS NOT NULL AND _dob IS NOT NULL AND _reg > _dob
),
silver_customer AS (
  SELECT _id AS customer_id, first_name, last_name, email, phone, country, city,
         _reg AS registration_date, _dob AS date_of_birth, gender, load_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY load_date DESC NULLS LAST,
      first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
      country DESC NULLS LAST, city DESC NULLS LAST, registration_date DESC NULLS LAST,
      date_of_birth DESC NULLS LAST, gender DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM cust_acc
  ) WHERE rn = 1
),
pol_acc AS (
  SELECT p.* FROM policy_feed p
  WHERE p.policy_id IS NOT NULL AND p.customer_id IS NOT NULL
    AND p.customer_id IN (SELECT customer_id FROM silver_customer)
    AND p.premium > 0
    AND TRY_CAST(trim(p.coverage_amount) AS DECIMAL(38, 9)) > 0
    AND p.end_date > p.start_date
),
silver_policy AS (
  SELECT policy_id, policy_type, customer_id, start_date, end_date, premium, coverage_amount, load_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY load_date DESC NULLS LAST,
      policy_type DESC NULLS LAST, customer_id DESC NULLS LAST, start_date DESC NULLS LAST,
      end_date DESC NULLS LAST, premium DESC NULLS LAST, coverage_amount DESC NULLS LAST) AS rn
    FROM pol_acc
  ) WHERE rn = 1
),
claim_acc AS (
  SELECT c.* FROM claim_feed c
  WHERE c.claim_id IS NOT NULL AND c.policy_id IS NOT NULL AND c.claim_status IS NOT NULL
    AND c.claim_amount IS NOT NULL AND c.LastUpdatedTimeStamp IS NOT NULL AND c.claim_amount > 0
    AND c.policy_id IN (SELECT policy_id FROM policy_feed WHERE policy_id IS NOT NULL)
),
silver_claim AS (
  SELECT claim_id, policy_id, CAST(date_of_claim AT TIME ZONE 'UTC' AS DATE) AS date_of_claim,
         CAST(claim_amount AS DOUBLE) AS claim_amount, claim_status, LastUpdatedTimeStamp, load_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY LastUpdatedTimeStamp DESC NULLS LAST,
      load_date DESC NULLS LAST, claim_status DESC NULLS LAST, claim_amount DESC NULLS LAST,
      policy_id DESC NULLS LAST, date_of_claim DESC NULLS LAST) AS rn
    FROM claim_acc
  ) WHERE rn = 1
)
"""

GOLD_CLAIM_ANALYSIS_SQL = f"""
WITH {SILVER_CTES}
SELECT p.policy_type,
       avg(c.claim_amount) AS avg_claim_amount,
       max(c.claim_amount) AS max_claim_amount,
       min(c.claim_amount) AS min_claim_amount,
       count(DISTINCT c.claim_id) AS total_claims,
       {RUN_TS} AS updated_timestamp
FROM silver_claim c JOIN silver_policy p ON c.policy_id = p.policy_id
WHERE p.policy_type IS NOT NULL
GROUP BY p.policy_type
"""

GOLD_CLAIMS_BY_TYPE_STATUS_SQL = f"""
WITH {SILVER_CTES}
SELECT p.policy_type, c.claim_status,
       count(c.claim_id) AS total_claim,
       CAST(sum(c.claim_amount) AS DOUBLE) AS total_claim_amount,
       {RUN_TS} AS updated_timestamp
FROM silver_claim c JOIN silver_policy p ON c.policy_id = p.policy_id
WHERE p.policy_type IS NOT NULL
GROUP BY p.policy_type, c.claim_status
"""

GOLD_PREMIUM_BY_TYPE_MONTH_SQL = f"""
WITH {SILVER_CTES}
SELECT policy_type, strftime(start_date AT TIME ZONE 'UTC', '%Y-%m') AS sale_month,
       CAST(sum(premium) AS BIGINT) AS total_premium, {RUN_TS} AS updated_timestamp
FROM silver_policy
GROUP BY ALL
"""

GOLD_SALES_BY_TYPE_MONTH_SQL = f"""
WITH {SILVER_CTES}
SELECT p.policy_type, CAST(month(c.date_of_claim) AS INTEGER) AS sale_month, count(*) AS total_sales
FROM silver_claim c JOIN silver_policy p ON c.policy_id = p.policy_id
WHERE c.date_of_claim IS NOT NULL
GROUP BY ALL
ORDER BY p.policy_type ASC NULLS FIRST, sale_month ASC
"""

GOLD_TYPES_WITH_UNCLAIMED_POLICIES_SQL = f"""
WITH {SILVER_CTES}
SELECT DISTINCT p.policy_type, CAST(NULL AS INTEGER) AS sale_month, CAST(0 AS BIGINT) AS total_sales
FROM silver_policy p
WHERE NOT EXISTS (SELECT 1 FROM silver_claim c WHERE c.policy_id = p.policy_id)
"""

SILVER_CLAIM_UPSERT_SQL = f"""
WITH {SILVER_CTES}
SELECT claim_id, policy_id, date_of_claim, claim_amount, claim_status,
       LastUpdatedTimeStamp AT TIME ZONE 'UTC' AS LastUpdatedTimeStamp, {RUN_TS} AS merge_timestamp
FROM silver_claim
"""

SILVER_POLICY_UPSERT_SQL = f"""
WITH {SILVER_CTES}
SELECT policy_id, policy_type, customer_id, start_date AT TIME ZONE 'UTC' AS start_date,
       end_date AT TIME ZONE 'UTC' AS end_date, premium, coverage_amount, {RUN_TS} AS merge_timestamp
FROM silver_policy
"""

SILVER_CUSTOMER_UPSERT_SQL = f"""
WITH {SILVER_CTES}
SELECT customer_id, first_name, last_name, email, phone, country, city, registration_date,
       date_of_birth, gender, {RUN_TS} AS merge_timestamp
FROM silver_customer
"""

SILVER_BRANCH_UPSERT_SQL = f"""
SELECT branch_id, branch_country, branch_city, {RUN_TS} AS merge_timestamp
FROM (
  SELECT branch_id, upper(trim(branch_country)) AS branch_country, branch_city,
         row_number() OVER (PARTITION BY branch_id ORDER BY load_date DESC NULLS LAST,
           upper(trim(branch_country)) DESC NULLS LAST, branch_city DESC NULLS LAST) AS rn
  FROM branch_feed WHERE branch_id IS NOT NULL
) WHERE rn = 1
"""

# ----------------------------------------------------------------- agents
AGENT_CTES = r"""
agent_acc AS (
  SELECT a.agent_id, a.agent_name, COALESCE(NULLIF(a.agent_email, ''), 'test@gmail.com') AS agent_email,
         a.agent_phone, a.branch_id, a.create_timestamp AT TIME ZONE 'UTC' AS create_timestamp, a.load_date
  FROM agent_feed a
  WHERE a.agent_id IS NOT NULL AND length(a.agent_phone) = 10
    AND a.branch_id IN (SELECT branch_id FROM branch_feed WHERE branch_id IS NOT NULL)
),
agent_snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY agent_id, load_date ORDER BY agent_name DESC NULLS LAST,
      agent_email DESC NULLS LAST, agent_phone DESC NULLS LAST, branch_id DESC NULLS LAST,
      create_timestamp DESC NULLS LAST) AS rn
    FROM agent_acc
  ) WHERE rn = 1
),
last_day AS (SELECT max(load_date) AS d FROM agent_feed),
agent_seq AS (
  SELECT *, lag(agent_name) OVER w AS p_name, lag(agent_email) OVER w AS p_email,
         lag(agent_phone) OVER w AS p_phone, lag(branch_id) OVER w AS p_branch,
         row_number() OVER w AS k
  FROM agent_snap WHERE load_date < (SELECT d FROM last_day)
  WINDOW w AS (PARTITION BY agent_id ORDER BY load_date)
),
agent_open AS (
  SELECT * FROM agent_seq
  WHERE k = 1 OR agent_name IS DISTINCT FROM p_name OR agent_email IS DISTINCT FROM p_email
     OR agent_phone IS DISTINCT FROM p_phone OR branch_id IS DISTINCT FROM p_branch
),
t AS (
  SELECT agent_id, agent_name, agent_email, agent_phone, branch_id, create_timestamp,
         CASE WHEN lead(load_date) OVER w2 IS NULL THEN 1 ELSE 0 END AS flag,
         CAST(COALESCE(lead(load_date) OVER w2, load_date) AS TIMESTAMP) AS merge_timestamp
  FROM agent_open WINDOW w2 AS (PARTITION BY agent_id ORDER BY load_date)
),
s AS (
  SELECT agent_id, agent_name, agent_email, agent_phone, branch_id, create_timestamp
  FROM agent_acc WHERE load_date = (SELECT d FROM last_day)
)
"""

SILVER_AGENT_HISTORY_SQL = (
    "WITH "
    + AGENT_CTES.replace("WHERE load_date < (SELECT d FROM last_day)", "WHERE TRUE")
    + "SELECT agent_id, agent_name, agent_email, agent_phone, branch_id, create_timestamp, flag, merge_timestamp FROM t"
)

_DIFF = """(s.agent_name <> t.agent_name OR s.agent_email <> t.agent_email OR s.agent_phone <> t.agent_phone)"""
_DIFF_NULL_SAFE = """(s.agent_name IS DISTINCT FROM t.agent_name OR s.agent_email IS DISTINCT FROM t.agent_email
  OR s.agent_phone IS DISTINCT FROM t.agent_phone)"""

AGENT_CHANGED_PAIRS_SQL = f"""
WITH {AGENT_CTES}
SELECT s.agent_id, s.branch_id, s.agent_name AS source_name, t.agent_name AS target_name,
       s.agent_email AS source_email, t.agent_email AS target_email,
       s.agent_phone AS source_phone, t.agent_phone AS target_phone
FROM s JOIN t ON s.agent_id = t.agent_id AND s.branch_id = t.branch_id AND {_DIFF}
"""

AGENT_CHANGED_TARGETS_SQL = f"""
WITH {AGENT_CTES}
SELECT t.* FROM t
WHERE EXISTS (SELECT 1 FROM s WHERE s.agent_id = t.agent_id AND s.branch_id = t.branch_id AND {_DIFF})
"""

AGENT_EXPIRE_WHERE_EXISTS_SQL = f"""
WITH {AGENT_CTES}
SELECT t.agent_id, t.agent_name, t.agent_email, t.agent_phone, t.branch_id, t.create_timestamp,
  CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.agent_id = t.agent_id AND s.branch_id = t.branch_id AND {_DIFF})
       THEN 0 ELSE t.flag END AS flag,
  CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.agent_id = t.agent_id AND s.branch_id = t.branch_id AND {_DIFF})
       THEN {RUN_TS} ELSE t.merge_timestamp END AS merge_timestamp
FROM t
"""

AGENT_NEW_OR_CHANGED_SQL = f"""
WITH {AGENT_CTES}
SELECT s.* FROM s LEFT JOIN t ON s.agent_id = t.agent_id AND s.branch_id = t.branch_id
WHERE t.agent_id IS NULL OR {_DIFF}
"""

AGENT_HISTORY_THREE_STEP_SQL = f"""
WITH {AGENT_CTES},
t1 AS (
  SELECT * FROM t
  UNION ALL
  SELECT s.*, 1 AS flag, CAST(CAST({RUN_TS} AS DATE) AS TIMESTAMP) AS merge_timestamp
  FROM s WHERE s.branch_id NOT IN (SELECT branch_id FROM t WHERE branch_id IS NOT NULL)
),
t2 AS (
  SELECT t.agent_id, t.agent_name, t.agent_email, t.agent_phone, t.branch_id, t.create_timestamp,
    CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.agent_id = t.agent_id AND s.branch_id = t.branch_id AND {_DIFF})
         THEN 0 ELSE t.flag END AS flag,
    CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.agent_id = t.agent_id AND s.branch_id = t.branch_id AND {_DIFF})
         THEN {RUN_TS} ELSE t.merge_timestamp END AS merge_timestamp
  FROM t1 AS t
)
SELECT * FROM t2
UNION ALL
SELECT s.*, 1 AS flag, {RUN_TS} AS merge_timestamp
FROM s LEFT JOIN t2 AS t ON s.agent_id = t.agent_id AND s.branch_id = t.branch_id
WHERE t.agent_id IS NULL OR {_DIFF}
"""

AGENT_MERGE_LATEST_PER_BRANCH_SQL = f"""
WITH {AGENT_CTES},
cut AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY create_timestamp DESC NULLS LAST, agent_id DESC) AS rn
    FROM s
  ) WHERE rn = 1
)
SELECT t.agent_id, t.agent_name, t.agent_email, t.agent_phone, t.branch_id, t.create_timestamp,
  CASE WHEN c.branch_id IS NOT NULL AND ({_DIFF.replace('s.', 'c.')} OR c.agent_id <> t.agent_id) THEN 0 ELSE t.flag END AS flag,
  CASE WHEN c.branch_id IS NOT NULL THEN {RUN_TS} ELSE t.merge_timestamp END AS merge_timestamp
FROM t LEFT JOIN cut c ON c.branch_id = t.branch_id
UNION ALL
SELECT c.*, 1 AS flag, {RUN_TS} AS merge_timestamp FROM cut c
WHERE c.branch_id NOT IN (SELECT branch_id FROM t WHERE branch_id IS NOT NULL)
"""

AGENT_HISTORY_AS_OF_SQL = """
WITH """ + AGENT_CTES + """
SELECT agent_id, agent_name, agent_email, agent_phone, branch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY load_date DESC) AS r
  FROM agent_snap WHERE load_date <= DATE '2024-10-31'
) WHERE r = 1
"""

AGENTS_NAME_PREFIX_SQL = """
SELECT agent_id, agent_name, agent_email, agent_phone, branch_id,
       create_timestamp AT TIME ZONE 'UTC' AS create_timestamp, load_date
FROM agent_feed WHERE starts_with(agent_name, 'Test')
"""

FIRST_AGENTS_SORTED_SQL = """
SELECT agent_id, agent_name, agent_email, agent_phone, branch_id,
       create_timestamp AT TIME ZONE 'UTC' AS create_timestamp, load_date
FROM agent_feed
ORDER BY agent_id ASC NULLS FIRST, load_date ASC NULLS FIRST, agent_name ASC NULLS FIRST,
         agent_email ASC NULLS FIRST, agent_phone ASC NULLS FIRST, branch_id ASC NULLS FIRST,
         create_timestamp ASC NULLS FIRST
LIMIT 10
"""

EMAIL_NULL_OR_EMPTY_DEFAULT_SQL = """
SELECT agent_id, agent_name, COALESCE(NULLIF(agent_email, ''), 'test@gmail.com') AS agent_email, agent_phone,
       branch_id, create_timestamp AT TIME ZONE 'UTC' AS create_timestamp, load_date
FROM agent_feed
"""

# ----------------------------------------------------------------- analytics
CLAIM_SETTLEMENT_LAG_SQL = f"""
WITH {SILVER_CTES},
per_claim AS (
  SELECT claim_id, min(LastUpdatedTimeStamp) AS first_seen,
         min(CASE WHEN claim_status IN ('Approved', 'Rejected') THEN LastUpdatedTimeStamp END) AS decided_at
  FROM claim_acc GROUP BY claim_id
)
SELECT p.policy_type, count(*) AS decided_claims,
       avg((epoch_us(q.decided_at) - epoch_us(q.first_seen)) / 86400000000.0) AS avg_lag_days,
       max((epoch_us(q.decided_at) - epoch_us(q.first_seen)) / 86400000000.0) AS max_lag_days
FROM per_claim q JOIN silver_claim c ON c.claim_id = q.claim_id
JOIN silver_policy p ON p.policy_id = c.policy_id
WHERE q.decided_at IS NOT NULL AND p.policy_type IS NOT NULL
GROUP BY p.policy_type
"""

CLAIM_STATUS_TRANSITIONS_SQL = f"""
WITH {SILVER_CTES},
v AS (SELECT DISTINCT claim_id, LastUpdatedTimeStamp, claim_status, claim_amount, policy_id, date_of_claim FROM claim_acc),
o AS (
  SELECT claim_status AS to_status,
         lag(claim_status) OVER (PARTITION BY claim_id ORDER BY LastUpdatedTimeStamp, claim_status, claim_amount) AS from_status,
         row_number() OVER (PARTITION BY claim_id ORDER BY LastUpdatedTimeStamp, claim_status, claim_amount) AS k
  FROM v
)
SELECT from_status, to_status, count(*) AS transitions FROM o WHERE k > 1 GROUP BY ALL
"""

CUSTOMER_CLAIM_FREQUENCY_SQL = f"""
WITH {SILVER_CTES}
SELECT cu.customer_id,
       (SELECT count(*) FROM silver_policy p WHERE p.customer_id = cu.customer_id) AS policies,
       (SELECT count(*) FROM silver_claim c JOIN silver_policy p ON c.policy_id = p.policy_id
         WHERE p.customer_id = cu.customer_id) AS claims,
       (SELECT COALESCE(sum(c.claim_amount), 0.0) FROM silver_claim c JOIN silver_policy p ON c.policy_id = p.policy_id
         WHERE p.customer_id = cu.customer_id) AS claimed_amount
FROM silver_customer cu
"""

POLICY_EXPOSURE_BY_MONTH_SQL = f"""
WITH {SILVER_CTES},
months AS (
  SELECT CAST(m AS TIMESTAMP) AS m0, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS m1
  FROM generate_series(DATE '2016-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS g(m)
)
SELECT strftime(months.m0, '%Y-%m') AS month, p.policy_type, count(*) AS in_force, CAST(sum(p.premium) AS BIGINT) AS in_force_premium
FROM silver_policy p JOIN months
  ON (p.start_date AT TIME ZONE 'UTC') < months.m1 AND (p.end_date AT TIME ZONE 'UTC') > months.m0
WHERE p.policy_type IS NOT NULL
GROUP BY ALL
"""

_PREMIUM_BY_AGENT_CTES = f"""
{SILVER_CTES},
{AGENT_CTES.replace("WHERE load_date < (SELECT d FROM last_day)", "WHERE TRUE")},
link AS (
  SELECT policy_id, agent_id FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY assigned_at DESC NULLS LAST, agent_id DESC) AS r
    FROM policy_agent_feed WHERE agent_id IS NOT NULL
  ) WHERE r = 1
),
credited AS (
  SELECT a.branch_id, a.agent_id, p.policy_id, p.premium
  FROM silver_policy p JOIN link l ON l.policy_id = p.policy_id
  JOIN t a ON a.agent_id = l.agent_id AND a.flag = 1
),
per_agent AS (
  SELECT branch_id, agent_id, CAST(sum(premium) AS BIGINT) AS total_premium FROM credited GROUP BY ALL
)
"""

GOLD_PREMIUM_BY_AGENT_BRANCH_SQL = f"WITH {_PREMIUM_BY_AGENT_CTES} SELECT * FROM per_agent"

GOLD_SALES_BY_AGENT_BRANCH_SQL = f"""
WITH {_PREMIUM_BY_AGENT_CTES}
SELECT branch_id, agent_id, count(DISTINCT policy_id) AS total_sales FROM credited GROUP BY ALL
"""

AGENT_TOP_BY_PREMIUM_SQL = f"""
WITH {_PREMIUM_BY_AGENT_CTES}
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY branch_id ORDER BY total_premium DESC) AS INTEGER) AS premium_rank FROM per_agent
) WHERE premium_rank <= 3
"""

BRANCH_RANK_BY_PREMIUM_SQL = f"""
WITH {_PREMIUM_BY_AGENT_CTES},
sb AS (
  SELECT branch_id, branch_country, branch_city FROM (
    SELECT branch_id, upper(trim(branch_country)) AS branch_country, branch_city,
           row_number() OVER (PARTITION BY branch_id ORDER BY load_date DESC NULLS LAST,
             upper(trim(branch_country)) DESC NULLS LAST, branch_city DESC NULLS LAST) AS rn
    FROM branch_feed WHERE branch_id IS NOT NULL
  ) WHERE rn = 1
),
per_branch AS (SELECT branch_id, CAST(sum(total_premium) AS BIGINT) AS total_premium FROM per_agent GROUP BY 1)
SELECT b.branch_id, sb.branch_country, sb.branch_city, b.total_premium,
       CAST(rank() OVER (ORDER BY b.total_premium DESC) AS INTEGER) AS branch_rank
FROM per_branch b LEFT JOIN sb ON sb.branch_id = b.branch_id
"""

TOP_POLICIES_BY_CLAIMS_SQL = f"""
WITH {SILVER_CTES},
per AS (SELECT policy_id, count(*) AS claim_count, sum(claim_amount) AS total_claim_amount FROM silver_claim GROUP BY 1),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY claim_count DESC) AS INTEGER) AS claim_rank FROM per)
SELECT r.policy_id, p.policy_type, r.claim_count, r.total_claim_amount, r.claim_rank
FROM ranked r LEFT JOIN silver_policy p ON p.policy_id = r.policy_id
WHERE r.claim_rank <= 20
"""

CLAIM_STATUS_AT_DATE_SQL = """
WITH acc AS (
  SELECT c.* FROM claim_feed c
  WHERE c.load_date <= DATE '2024-06-30'
    AND c.claim_id IS NOT NULL AND c.policy_id IS NOT NULL AND c.claim_status IS NOT NULL
    AND c.claim_amount IS NOT NULL AND c.LastUpdatedTimeStamp IS NOT NULL AND c.claim_amount > 0
    AND c.policy_id IN (SELECT policy_id FROM policy_feed WHERE policy_id IS NOT NULL AND load_date <= DATE '2024-06-30')
)
SELECT claim_id, policy_id, claim_amount, claim_status, LastUpdatedTimeStamp AT TIME ZONE 'UTC' AS LastUpdatedTimeStamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY LastUpdatedTimeStamp DESC NULLS LAST,
    load_date DESC NULLS LAST, claim_status DESC NULLS LAST, claim_amount DESC NULLS LAST,
    policy_id DESC NULLS LAST, date_of_claim DESC NULLS LAST) AS rn
  FROM acc
) WHERE rn = 1
"""

POLICY_CUSTOMER_ORPHANS_SQL = f"""
WITH {SILVER_CTES},
pairs AS (SELECT DISTINCT policy_id, customer_id FROM policy_feed WHERE policy_id IS NOT NULL AND customer_id IS NOT NULL)
SELECT policy_id, customer_id,
  CASE WHEN customer_id IN (SELECT _id FROM cust_t WHERE _id IS NOT NULL) THEN 'customer_rejected' ELSE 'customer_missing' END AS reason
FROM pairs WHERE customer_id NOT IN (SELECT customer_id FROM silver_customer)
"""

CLAIM_POLICY_PERIOD_CHECK_SQL = f"""
WITH {SILVER_CTES}
SELECT c.claim_id, c.policy_id, c.date_of_claim,
       CAST(p.start_date AT TIME ZONE 'UTC' AS DATE) AS start_date, CAST(p.end_date AT TIME ZONE 'UTC' AS DATE) AS end_date
FROM silver_claim c JOIN silver_policy p ON p.policy_id = c.policy_id
WHERE c.date_of_claim IS NOT NULL
  AND (c.date_of_claim < CAST(p.start_date AT TIME ZONE 'UTC' AS DATE) OR c.date_of_claim > CAST(p.end_date AT TIME ZONE 'UTC' AS DATE))
"""

LOSS_RATIO_BY_TYPE_YEAR_SQL = f"""
WITH {SILVER_CTES},
appr AS (SELECT policy_id, sum(claim_amount) AS amt FROM silver_claim WHERE claim_status = 'Approved' GROUP BY 1),
g AS (
  SELECT p.policy_type, CAST(year(p.start_date AT TIME ZONE 'UTC') AS INTEGER) AS start_year,
         CAST(sum(p.premium) AS BIGINT) AS written_premium, CAST(COALESCE(sum(a.amt), 0) AS DOUBLE) AS approved_amount
  FROM silver_policy p LEFT JOIN appr a ON a.policy_id = p.policy_id
  WHERE p.policy_type IS NOT NULL GROUP BY 1, 2
)
SELECT *, approved_amount / written_premium AS loss_ratio FROM g
"""

PREMIUM_BY_COUNTRY_SQL = f"""
WITH {SILVER_CTES}
SELECT c.country, count(*) AS policies, count(DISTINCT p.customer_id) AS customers, CAST(sum(p.premium) AS BIGINT) AS total_premium
FROM silver_policy p JOIN silver_customer c ON c.customer_id = p.customer_id
GROUP BY 1
"""

_CLAIM_COLS_UTC = """claim_id, policy_id, date_of_claim AT TIME ZONE 'UTC' AS date_of_claim, claim_amount, claim_status,
       LastUpdatedTimeStamp AT TIME ZONE 'UTC' AS LastUpdatedTimeStamp, load_date"""

CLAIM_LATEST_VERSION_SQL = f"""
SELECT {_CLAIM_COLS_UTC} FROM (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY LastUpdatedTimeStamp DESC NULLS LAST,
    load_date DESC NULLS LAST, claim_status DESC NULLS LAST, claim_amount DESC NULLS LAST,
    policy_id DESC NULLS LAST, date_of_claim DESC NULLS LAST) AS rn
  FROM claim_feed WHERE claim_id IS NOT NULL AND LastUpdatedTimeStamp IS NOT NULL
) WHERE rn = 1
"""

FEED_EXACT_DEDUP_SQL = f"SELECT DISTINCT {_CLAIM_COLS_UTC} FROM claim_feed"

CLAIM_DATE_TEXT_SQL = """
SELECT claim_id, LastUpdatedTimeStamp AT TIME ZONE 'UTC' AS LastUpdatedTimeStamp, load_date,
       CAST(date_of_claim AT TIME ZONE 'UTC' AS DATE) AS claim_date,
       strftime(CAST(date_of_claim AT TIME ZONE 'UTC' AS DATE), '%m-%d-%Y') AS date_text
FROM claim_feed
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'branch_feed' AS table_name, count(*) AS row_count FROM branch_feed
UNION ALL SELECT 'agent_feed', count(*) FROM agent_feed
UNION ALL SELECT 'customer_feed', count(*) FROM customer_feed
UNION ALL SELECT 'policy_feed', count(*) FROM policy_feed
UNION ALL SELECT 'policy_agent_feed', count(*) FROM policy_agent_feed
UNION ALL SELECT 'claim_feed', count(*) FROM claim_feed
"""

QUALITY_REJECT_REPORT_SQL = f"""
WITH {SILVER_CTES},
rules(entity, rule, k) AS (VALUES
  ('branch', 'id_missing', 1),
  ('agent', 'id_missing', 1), ('agent', 'branch_unknown', 2), ('agent', 'phone_length', 3),
  ('customer', 'id_invalid', 1), ('customer', 'gender_invalid', 2), ('customer', 'date_invalid', 3),
  ('customer', 'registration_not_after_birth', 4),
  ('policy', 'id_missing', 1), ('policy', 'customer_unknown', 2), ('policy', 'premium_not_positive', 3),
  ('policy', 'coverage_not_positive', 4), ('policy', 'end_not_after_start', 5),
  ('claim', 'required_missing', 1), ('claim', 'amount_not_positive', 2), ('claim', 'policy_unknown', 3)
),
tagged AS (
  SELECT 'branch' AS entity, CASE WHEN branch_id IS NULL THEN 'id_missing' END AS reason FROM branch_feed
  UNION ALL
  SELECT 'agent', CASE WHEN agent_id IS NULL THEN 'id_missing'
    WHEN branch_id IS NULL OR branch_id NOT IN (SELECT branch_id FROM branch_feed WHERE branch_id IS NOT NULL) THEN 'branch_unknown'
    WHEN length(agent_phone) = 10 THEN NULL ELSE 'phone_length' END FROM agent_feed
  UNION ALL
  SELECT 'customer', CASE WHEN _id IS NULL THEN 'id_invalid'
    WHEN gender IS NULL OR gender NOT IN ('Male', 'Female') THEN 'gender_invalid'
    WHEN _reg IS NULL OR _dob IS NULL THEN 'date_invalid'
    WHEN _reg > _dob THEN NULL ELSE 'registration_not_after_birth' END FROM cust_t
  UNION ALL
  SELECT 'policy', CASE WHEN policy_id IS NULL OR customer_id IS NULL THEN 'id_missing'
    WHEN customer_id NOT IN (SELECT customer_id FROM silver_customer) THEN 'customer_unknown'
    WHEN COALESCE(premium > 0, FALSE) = FALSE THEN 'premium_not_positive'
    WHEN COALESCE(TRY_CAST(trim(coverage_amount) AS DECIMAL(38, 9)) > 0, FALSE) = FALSE THEN 'coverage_not_positive'
    WHEN COALESCE(end_date > start_date, FALSE) = FALSE THEN 'end_not_after_start' END FROM policy_feed
  UNION ALL
  SELECT 'claim', CASE WHEN claim_id IS NULL OR policy_id IS NULL OR claim_status IS NULL OR claim_amount IS NULL
      OR LastUpdatedTimeStamp IS NULL THEN 'required_missing'
    WHEN claim_amount <= 0 THEN 'amount_not_positive'
    WHEN policy_id NOT IN (SELECT policy_id FROM policy_feed WHERE policy_id IS NOT NULL) THEN 'policy_unknown' END FROM claim_feed
),
totals AS (SELECT entity, count(*) AS input_rows FROM tagged GROUP BY 1),
rej AS (SELECT entity, reason, count(*) AS n FROM tagged WHERE reason IS NOT NULL GROUP BY ALL)
SELECT r.entity, r.rule, COALESCE(rej.n, 0) AS rejected_rows, COALESCE(t.input_rows, 0) AS input_rows
FROM rules r LEFT JOIN rej ON rej.entity = r.entity AND rej.reason = r.rule LEFT JOIN totals t ON t.entity = r.entity
"""

CLAIM_QUARANTINE_SQL = f"""
SELECT {_CLAIM_COLS_UTC}, reason FROM (
  SELECT *, CASE WHEN claim_id IS NULL OR policy_id IS NULL OR claim_status IS NULL OR claim_amount IS NULL
      OR LastUpdatedTimeStamp IS NULL THEN 'required_missing'
    WHEN claim_amount <= 0 THEN 'amount_not_positive'
    WHEN policy_id NOT IN (SELECT policy_id FROM policy_feed WHERE policy_id IS NOT NULL) THEN 'policy_unknown' END AS reason
  FROM claim_feed
) WHERE reason IS NOT NULL
"""

# ----------------------------------------------------------------- bronze
_CUSTOMER_TEXT = ("customer_id, first_name, last_name, email, phone, country, city, "
                  "registration_date, date_of_birth, gender")
_CUSTOMER_TEXT_NULLED = ", ".join(f"NULLIF({c}, '') AS {c}" for c in _CUSTOMER_TEXT.split(", "))

BRONZE_BRANCH_LOAD_SQL = "SELECT branch_id, branch_country, branch_city, load_date, 'False' AS Flag FROM branch_feed"

BRONZE_AGENT_LOAD_SQL = """
SELECT agent_id, agent_name, agent_email, agent_phone, branch_id,
       create_timestamp AT TIME ZONE 'UTC' AS create_timestamp, load_date
FROM agent_feed WHERE load_date = (SELECT max(load_date) FROM agent_feed)
"""

BRONZE_CLAIM_LOAD_SQL = f"SELECT {_CLAIM_COLS_UTC}, 'False' AS Merge_Flag FROM claim_feed"

LANDING_DAY_REPLAY_SQL = BRONZE_CLAIM_LOAD_SQL

LANDING_DAY_ARCHIVE_SQL = f"SELECT {_CLAIM_COLS_UTC}, load_date AS process_date FROM claim_feed"

BRONZE_ACKNOWLEDGE_SQL = f"SELECT {_CLAIM_COLS_UTC}, 'True' AS Merge_Flag FROM claim_feed"

CLAIM_FLAG_TABLE_AS_SELECT_SQL = BRONZE_ACKNOWLEDGE_SQL

CLAIM_DELETE_PENDING_SQL = f"""
SELECT {_CLAIM_COLS_UTC}, 'False' AS Merge_Flag FROM claim_feed
WHERE NOT COALESCE(claim_status = 'Pending', FALSE)
"""

SCHEMA_EVOLUTION_APPEND_SQL = """
SELECT branch_id, branch_country, branch_city, load_date,
       CASE WHEN load_date = (SELECT min(load_date) FROM branch_feed) THEN NULL ELSE 'False' END AS Flag
FROM branch_feed
"""

BRONZE_CUSTOMER_LOAD_SQL = f"""
SELECT {_CUSTOMER_TEXT_NULLED}, load_date, 'False' AS Flag
FROM customer_feed WHERE load_date = (SELECT max(load_date) FROM customer_feed)
"""

CUSTOMER_OVERWRITE_SCHEMA_SQL = BRONZE_CUSTOMER_LOAD_SQL.replace(_CUSTOMER_TEXT_NULLED, _CUSTOMER_TEXT)

BRONZE_POLICY_LOAD_SQL = """
SELECT policy_id, policy_type, customer_id, start_date AT TIME ZONE 'UTC' AS start_date,
       end_date AT TIME ZONE 'UTC' AS end_date, premium, coverage_amount, load_date, 'False' AS Merge_Flag
FROM policy_feed WHERE load_date = (SELECT max(load_date) FROM policy_feed)
"""

CUSTOMER_TYPED_READ_SQL = r"""
SELECT TRY_CAST(regexp_replace(NULLIF(customer_id, ''), '^\s+|\s+$', '', 'g') AS BIGINT) AS customer_id,
       first_name, last_name, email,
       phone, country, city,
       COALESCE(try_strptime(registration_date, '%Y-%m-%d %H:%M:%S'), try_strptime(registration_date, '%Y-%m-%d'))
         AS registration_date,
       COALESCE(try_strptime(date_of_birth, '%Y-%m-%d %H:%M:%S'), try_strptime(date_of_birth, '%Y-%m-%d'))
         AS date_of_birth,
       gender, load_date
FROM customer_feed
"""

# ----------------------------------------------------------------- streams
CLAIM_STREAM_UPSERT_SQL = f"""
WITH {SILVER_CTES}
SELECT claim_id, policy_id, date_of_claim, claim_amount, claim_status,
       LastUpdatedTimeStamp AT TIME ZONE 'UTC' AS LastUpdatedTimeStamp
FROM silver_claim
"""

POLICY_STREAM_UPSERT_SQL = f"""
WITH {SILVER_CTES}
SELECT policy_id, policy_type, customer_id, start_date AT TIME ZONE 'UTC' AS start_date,
       end_date AT TIME ZONE 'UTC' AS end_date, premium, coverage_amount
FROM silver_policy
"""

CLAIM_STREAM_DEDUP_SQL = """
SELECT claim_id, policy_id, date_of_claim AT TIME ZONE 'UTC' AS date_of_claim, claim_amount, claim_status,
       LastUpdatedTimeStamp AT TIME ZONE 'UTC' AS LastUpdatedTimeStamp, min(load_date) AS first_load_date
FROM claim_feed WHERE claim_id IS NOT NULL AND LastUpdatedTimeStamp IS NOT NULL
GROUP BY ALL
"""

_WATERMARKED = """
per_day AS (SELECT load_date, max(LastUpdatedTimeStamp AT TIME ZONE 'UTC') AS day_max FROM claim_feed GROUP BY 1),
marks AS (
  SELECT load_date,
         max(day_max) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 DAY AS wm
  FROM per_day
),
r AS (
  SELECT c.load_date, c.claim_status, c.LastUpdatedTimeStamp AT TIME ZONE 'UTC' AS ev, m.wm,
         date_trunc('month', c.LastUpdatedTimeStamp AT TIME ZONE 'UTC') + INTERVAL 1 MONTH AS month_end
  FROM claim_feed c JOIN marks m ON m.load_date = c.load_date
  WHERE c.LastUpdatedTimeStamp IS NOT NULL
)
"""

CLAIM_STREAM_MONTHLY_COUNTS_SQL = f"""
WITH {_WATERMARKED}
SELECT strftime(ev, '%Y-%m') AS event_month, claim_status, count(*) AS versions
FROM r WHERE NOT COALESCE(month_end <= wm, FALSE) GROUP BY ALL
"""

CLAIM_STREAM_LATE_ROWS_SQL = f"""
WITH {_WATERMARKED}
SELECT load_date, count(*) AS late_rows,
       CAST(max(floor((epoch_us(wm) - epoch_us(ev)) / 86400000000)) AS INTEGER) AS max_lag_days
FROM r WHERE COALESCE(month_end <= wm, FALSE) GROUP BY 1
"""

# ----------------------------------------------------------------- daily run
DAILY_MEDALLION_RUN_SQL = """
WITH pol_first AS (
  SELECT policy_id, min(load_date) AS first_day FROM policy_feed WHERE policy_id IS NOT NULL GROUP BY 1
),
acc AS (
  SELECT c.* FROM claim_feed c JOIN pol_first p ON p.policy_id = c.policy_id AND p.first_day <= c.load_date
  WHERE c.claim_id IS NOT NULL AND c.claim_status IS NOT NULL AND c.claim_amount IS NOT NULL
    AND c.LastUpdatedTimeStamp IS NOT NULL AND c.claim_amount > 0
)
SELECT claim_id, policy_id, CAST(date_of_claim AT TIME ZONE 'UTC' AS DATE) AS date_of_claim,
       CAST(claim_amount AS DOUBLE) AS claim_amount, claim_status,
       LastUpdatedTimeStamp AT TIME ZONE 'UTC' AS LastUpdatedTimeStamp, CAST(load_date AS TIMESTAMP) AS merge_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY LastUpdatedTimeStamp DESC NULLS LAST,
    load_date DESC NULLS LAST, claim_status DESC NULLS LAST, claim_amount DESC NULLS LAST,
    policy_id DESC NULLS LAST, date_of_claim DESC NULLS LAST) AS rn
  FROM acc
) WHERE rn = 1
"""

# ----------------------------------------------------------------- identity
CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {SILVER_CTES},
k AS (
  SELECT customer_id, 'e:' || lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS key
  FROM silver_customer WHERE NULLIF(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') IS NOT NULL
  UNION
  SELECT customer_id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g')
  FROM silver_customer WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
),
anchor AS (SELECT key, min(customer_id) AS a FROM k GROUP BY key),
e0 AS (SELECT k.customer_id AS src, anchor.a AS dst FROM k JOIN anchor USING (key) WHERE k.customer_id <> anchor.a),
e AS (SELECT src, dst FROM e0 UNION SELECT dst, src FROM e0),
reach(node, other) AS (
  SELECT customer_id, customer_id FROM silver_customer
  UNION
  SELECT r.node, e.dst FROM reach r JOIN e ON e.src = r.other
),
comp AS (SELECT node, min(other) AS cluster_id FROM reach GROUP BY node),
sz AS (SELECT cluster_id, count(*) AS cluster_size FROM comp GROUP BY 1)
SELECT c.node AS customer_id, c.cluster_id, s.cluster_size
FROM comp c JOIN sz s USING (cluster_id) WHERE s.cluster_size >= 2
"""

# ----------------------------------------------------------------- added reports
CLAIM_REOPEN_RATE_SQL = f"""
WITH {SILVER_CTES},
v AS (SELECT DISTINCT claim_id, LastUpdatedTimeStamp, claim_status, claim_amount FROM claim_acc),
o AS (
  SELECT *, max(CASE WHEN claim_status IN ('Approved', 'Rejected') THEN 1 ELSE 0 END) OVER (
      PARTITION BY claim_id ORDER BY LastUpdatedTimeStamp, claim_status, claim_amount
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM v
),
per_claim AS (
  SELECT claim_id,
         min(CASE WHEN claim_status IN ('Approved', 'Rejected') THEN LastUpdatedTimeStamp END) AS first_decision,
         max(CASE WHEN claim_status = 'Pending' AND seen = 1 THEN 1 ELSE 0 END) AS reopened
  FROM o GROUP BY 1
)
SELECT p.policy_type, CAST(year(q.first_decision AT TIME ZONE 'UTC') AS INTEGER) AS decision_year,
       count(*) AS decided_claims, CAST(sum(q.reopened) AS BIGINT) AS reopened_claims,
       sum(q.reopened) / count(*) AS reopen_rate
FROM per_claim q JOIN silver_claim c ON c.claim_id = q.claim_id JOIN silver_policy p ON p.policy_id = c.policy_id
WHERE q.first_decision IS NOT NULL AND p.policy_type IS NOT NULL
GROUP BY 1, 2
"""

AGENT_DETAIL_CHANGES_SQL = (
    "WITH "
    + AGENT_CTES.replace("WHERE load_date < (SELECT d FROM last_day)", "WHERE TRUE")
    + "SELECT CAST(merge_timestamp AS DATE) AS change_day, branch_id, count(*) AS changed_agents "
    + "FROM t WHERE flag = 0 GROUP BY 1, 2"
)
