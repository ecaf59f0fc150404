"""DuckDB SQL stating what the jobs over time, the quarantine and the erasure return.

Like ``duckdb_sql``, over the feeds registered as views. The statements go day by
day, month by month or quarter by quarter where the jobs sum up changes.
"""

from __future__ import annotations

from strata.jobs.duckdb_sql import SILVER_CTES

PREMIUM_EARNED_BY_MONTH_SQL = f"""
WITH {SILVER_CTES},
cover AS (
  SELECT policy_type, premium, start_date AT TIME ZONE 'UTC' AS a, end_date AT TIME ZONE 'UTC' AS b FROM silver_policy
),
months AS (
  SELECT policy_type, premium, a, b, unnest(range(date_trunc('month', a), b, INTERVAL 1 MONTH)) AS m FROM cover
)
SELECT strftime(m, '%Y-%m') AS month, policy_type,
       sum(premium / 365.0 * epoch(least(b, m + INTERVAL 1 MONTH) - greatest(a, m)) / 86400.0) AS earned_premium
FROM months GROUP BY ALL
"""

CLAIM_BACKLOG_BY_DAY_SQL = f"""
WITH {SILVER_CTES},
known AS (
  SELECT c.*, greatest(c.load_date, l.landed) AS known_on,
         row(c.LastUpdatedTimeStamp, c.load_date, c.claim_status, c.claim_amount, c.policy_id, coalesce(c.date_of_claim, TIMESTAMPTZ '0001-01-01 00:00:00+00')) AS place
  FROM claim_acc c JOIN (SELECT policy_id, min(load_date) AS landed FROM policy_feed GROUP BY 1) l ON c.policy_id = l.policy_id
),
per_day AS (
  SELECT DISTINCT claim_id, known_on,
         max(place) OVER (PARTITION BY claim_id ORDER BY known_on RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS newest
  FROM known
),
states AS (
  SELECT k.claim_id, k.claim_status, k.policy_id, d.known_on, lead(d.known_on) OVER (PARTITION BY d.claim_id ORDER BY d.known_on) AS until
  FROM per_day d JOIN (SELECT DISTINCT claim_id, claim_status, policy_id, place FROM known) k ON k.claim_id = d.claim_id AND k.place = d.newest
)
SELECT t.load_date, p.policy_type, count(*) AS open_claims
FROM (SELECT DISTINCT load_date FROM claim_feed) t
JOIN states s ON s.known_on <= t.load_date AND coalesce(s.until, DATE '9999-12-31') > t.load_date
JOIN silver_policy p ON p.policy_id = s.policy_id
WHERE s.claim_status = 'Pending' AND p.policy_type IS NOT NULL
GROUP BY ALL
"""

# Quarters are counted from year 0; 8099 is the last quarter of 2024.
CLAIM_RESERVE_ESTIMATE_SQL = f"""
WITH {SILVER_CTES},
typed AS (
  SELECT c.claim_id, p.policy_type, year(c.date_of_claim) * 4 + quarter(c.date_of_claim) - 1 AS a
  FROM silver_claim c JOIN silver_policy p ON p.policy_id = c.policy_id
  WHERE p.policy_type IS NOT NULL AND c.date_of_claim IS NOT NULL
),
ends AS (SELECT *, unnest(range(0, 8099 - a + 1)) AS d FROM typed WHERE a <= 8099),
picked AS (
  SELECT e.policy_type, e.a, e.d, v.claim_status, v.claim_amount,
         row_number() OVER (PARTITION BY e.claim_id, e.d ORDER BY v.LastUpdatedTimeStamp DESC NULLS LAST, v.load_date DESC NULLS LAST,
           v.claim_status DESC NULLS LAST, v.claim_amount DESC NULLS LAST) AS rn
  FROM ends e LEFT JOIN claim_acc v ON v.claim_id = e.claim_id
    AND year(v.LastUpdatedTimeStamp) * 4 + quarter(v.LastUpdatedTimeStamp) - 1 <= e.a + e.d
),
cells AS (
  SELECT policy_type, a, d, CAST(sum(CASE WHEN claim_status IS NULL OR claim_status = 'Rejected' THEN 0 ELSE claim_amount END) AS DOUBLE) AS c
  FROM picked WHERE rn = 1 GROUP BY ALL
),
factors AS (
  SELECT x.policy_type, x.d, CASE WHEN sum(x.c) = 0 THEN 1 ELSE sum(y.c) / sum(x.c) END AS f
  FROM cells x JOIN cells y ON y.policy_type = x.policy_type AND y.a = x.a AND y.d = x.d + 1 GROUP BY ALL
)
SELECT c.policy_type, printf('%04d-Q%d', c.a // 4, c.a % 4 + 1) AS accident_quarter, c.c AS incurred,
       c.c * coalesce(product(f.f), 1) AS ultimate, c.c * coalesce(product(f.f), 1) - c.c AS reserve
FROM cells c LEFT JOIN factors f ON f.policy_type = c.policy_type AND f.d >= c.d
WHERE c.a + c.d = 8099
GROUP BY c.policy_type, c.a, c.c
"""

CLAIM_QUARANTINE_RETRY_SQL = """
SELECT c.claim_id, c.policy_id, c.date_of_claim AT TIME ZONE 'UTC' AS date_of_claim, c.claim_amount, c.claim_status,
       c.LastUpdatedTimeStamp AT TIME ZONE 'UTC' AS LastUpdatedTimeStamp, c.load_date,
       (SELECT min(p.load_date) FROM policy_feed p WHERE p.policy_id = c.policy_id) AS released_on
FROM claim_feed c
WHERE c.claim_id IS NOT NULL AND c.policy_id IS NOT NULL AND c.claim_status IS NOT NULL AND c.claim_amount > 0
  AND c.LastUpdatedTimeStamp IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM policy_feed p WHERE p.policy_id = c.policy_id AND p.load_date <= c.load_date)
"""

CUSTOMER_DATA_ERASURE_SQL = f"""
WITH {SILVER_CTES},
marked AS (
  SELECT *, registration_date < TIMESTAMP '2019-11-28' AND customer_id NOT IN (
    SELECT customer_id FROM policy_feed
    WHERE customer_id IS NOT NULL AND (end_date IS NULL OR end_date >= TIMESTAMPTZ '2019-11-28 00:00:00+00')) AS erased
  FROM silver_customer
)
SELECT customer_id, CASE WHEN NOT erased THEN first_name END AS first_name, CASE WHEN NOT erased THEN last_name END AS last_name,
       CASE WHEN NOT erased THEN email END AS email, CASE WHEN NOT erased THEN phone END AS phone, country, city, registration_date,
       CASE WHEN NOT erased THEN date_of_birth END AS date_of_birth, gender, erased
FROM marked
"""

CLAIM_PAYOUTS_WITHIN_LIMIT_SQL = f"""
WITH {SILVER_CTES},
due AS (
  SELECT c.claim_id, c.policy_id, c.claim_amount, CAST(trim(p.coverage_amount) AS DECIMAL(38, 9)) AS cover,
         sum(CAST(c.claim_amount AS DECIMAL(19, 0))) OVER (PARTITION BY c.policy_id ORDER BY c.LastUpdatedTimeStamp, c.claim_id) AS total
  FROM silver_claim c JOIN silver_policy p ON p.policy_id = c.policy_id
  WHERE c.claim_status = 'Approved'
)
SELECT claim_id, policy_id, claim_amount,
       CAST(greatest(0, least(claim_amount, cover - (total - claim_amount))) AS DOUBLE) AS paid_amount,
       CAST(greatest(0, cover - total) AS DOUBLE) AS remaining_limit
FROM due
"""

# A period starts where no other policy of the customer reaches, and lasts to the first end that no other policy spans.
CUSTOMER_COVER_PERIODS_SQL = f"""
WITH {SILVER_CTES},
cover AS (SELECT policy_id, customer_id AS c, start_date AT TIME ZONE 'UTC' AS a, end_date AT TIME ZONE 'UTC' AS b FROM silver_policy),
starts AS (SELECT DISTINCT c, a FROM cover x WHERE NOT EXISTS (SELECT 1 FROM cover y WHERE y.c = x.c AND y.a < x.a AND y.b >= x.a)),
ends AS (SELECT DISTINCT c, b FROM cover x WHERE NOT EXISTS (SELECT 1 FROM cover y WHERE y.c = x.c AND y.a <= x.b AND y.b > x.b)),
periods AS (SELECT s.c, s.a, min(e.b) AS b FROM starts s JOIN ends e ON e.c = s.c AND e.b > s.a GROUP BY ALL)
SELECT p.c AS customer_id, p.a AS covered_from, p.b AS covered_to,
       (SELECT count(*) FROM cover x WHERE x.c = p.c AND x.a >= p.a AND x.b <= p.b) AS policies,
       (SELECT min(n.a) FROM periods n WHERE n.c = p.c AND n.a > p.a) AS returned_at
FROM periods p
"""

CLAIM_CHANGE_FEED_SQL = """
WITH landed AS (SELECT policy_id, min(load_date) AS day FROM policy_feed WHERE policy_id IS NOT NULL GROUP BY 1),
known AS (
  SELECT c.*, greatest(c.load_date, l.day) AS known_on
  FROM claim_feed c JOIN landed l USING (policy_id)
  WHERE c.claim_id IS NOT NULL AND c.claim_status IS NOT NULL AND c.claim_amount > 0 AND c.LastUpdatedTimeStamp IS NOT NULL
),
states AS (
  SELECT d.known_on, v.*, row_number() OVER (PARTITION BY d.claim_id, d.known_on ORDER BY v.LastUpdatedTimeStamp DESC, v.load_date DESC,
           v.claim_status DESC, v.claim_amount DESC, v.policy_id DESC, v.date_of_claim DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT claim_id, known_on FROM known) d
  JOIN (SELECT claim_id, policy_id, claim_amount, claim_status, LastUpdatedTimeStamp, load_date, date_of_claim, known_on AS since FROM known) v
    ON v.claim_id = d.claim_id AND v.since <= d.known_on
),
steps AS (
  SELECT *, lag(row(policy_id, claim_amount, claim_status, LastUpdatedTimeStamp)) OVER w AS old,
         lag(claim_amount) OVER w AS previous_amount, lag(claim_status) OVER w AS previous_status
  FROM states WHERE rn = 1 WINDOW w AS (PARTITION BY claim_id ORDER BY known_on)
)
SELECT known_on AS changed_on, claim_id, CASE WHEN previous_amount IS NULL THEN 'insert' ELSE 'update' END AS change,
       policy_id, claim_amount, claim_status, LastUpdatedTimeStamp, previous_amount, previous_status
FROM steps WHERE previous_amount IS NULL OR row(policy_id, claim_amount, claim_status, LastUpdatedTimeStamp) IS DISTINCT FROM old
"""

CLAIM_STREAM_OVERDUE_ALERTS_SQL = f"""
WITH {SILVER_CTES},
reported AS (
  SELECT claim_id, min(load_date) AS reported_on, CAST(min(load_date) + INTERVAL 60 DAY AS DATE) AS due_on FROM claim_acc GROUP BY 1
)
SELECT * FROM reported r
WHERE due_on < (SELECT max(load_date) FROM claim_feed)
  AND NOT EXISTS (SELECT 1 FROM claim_acc c WHERE c.claim_id = r.claim_id AND c.claim_status IN ('Approved', 'Rejected') AND c.load_date <= r.due_on)
"""
