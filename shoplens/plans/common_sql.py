"""Shared DuckDB SQL text that states the parsing rules of the two topics.

Each job module builds its DuckDB statements from these blocks; the tests run
that SQL in DuckDB over the same Parquet tables and compare the results with
the Spark jobs. The blocks are ``WITH``-clause members, joined by commas.
"""

# Order lines: split on tabs after dropping trailing empty fields; amount is a
# decimal number rounded half-up to cents; day and ts are real date prefixes.
ORDER_TYPED_CTE = r"""
order_fields AS (
  SELECT msg_id, topic_partition, msg_offset, line, received_at,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM order_log
),
order_typed AS (
  SELECT msg_id, topic_partition, msg_offset, line, received_at,
         CASE WHEN line IS NOT NULL THEN len(f) END AS n_fields,
         f[1] AS order_id,
         CASE WHEN regexp_full_match(f[2], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(round(TRY_CAST(regexp_replace(f[2], '\s', '', 'g') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END AS amount,
         f[3] AS time_text,
         CASE WHEN regexp_matches(f[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(substr(f[3], 1, 10) AS DATE) END AS day,
         CASE WHEN regexp_matches(f[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(substr(f[3], 1, 19) AS TIMESTAMP) END AS ts,
         f[4] AS code
  FROM order_fields
),
area_orders AS (
  SELECT msg_id, order_id, COALESCE(amount, CAST(0 AS DECIMAL(18,2))) AS amount, day, ts, received_at,
         code AS area_id
  FROM order_typed
  WHERE line IS NOT NULL AND n_fields >= 4 AND day IS NOT NULL
),
province_orders AS (
  SELECT msg_id, order_id, amount, day, ts, received_at, code AS province_id
  FROM order_typed
  WHERE line IS NOT NULL AND n_fields >= 4 AND day IS NOT NULL AND amount IS NOT NULL
),
area_totals AS (
  SELECT day, area_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
  FROM area_orders GROUP BY day, area_id
),
province_totals AS (
  SELECT day, province_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount,
         CAST(COUNT(*) AS BIGINT) AS order_count
  FROM province_orders GROUP BY day, province_id
)"""

# View lines: three or more fields and a real local date-time for the visit
# jobs; exactly three fields and a real date for the page-view counter.
VIEW_TYPED_CTE = r"""
view_fields AS (
  SELECT msg_id, topic_partition, msg_offset, line, received_at,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM view_log
),
view_typed AS (
  SELECT msg_id, topic_partition, msg_offset, line, received_at,
         CASE WHEN line IS NOT NULL THEN len(f) END AS n_fields,
         f[1] AS url, f[2] AS session_id, f[3] AS time_text,
         CASE WHEN regexp_matches(f[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(substr(f[3], 1, 19) AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_matches(f[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(substr(f[3], 1, 10) AS DATE) END AS exact_day
  FROM view_fields
),
views AS (
  SELECT msg_id, url, session_id, ts, CAST(ts AS DATE) AS day, received_at
  FROM view_typed
  WHERE line IS NOT NULL AND n_fields >= 3 AND ts IS NOT NULL
),
exact_views AS (
  SELECT msg_id, url, session_id, exact_day AS day
  FROM view_typed
  WHERE line IS NOT NULL AND n_fields = 3 AND exact_day IS NOT NULL
),
qualified AS (
  SELECT day, session_id, ts AS qualified_at FROM (
    SELECT day, session_id, ts,
           row_number() OVER (PARTITION BY day, session_id ORDER BY ts, msg_id) AS n
    FROM views) WHERE n = 2
),
curve AS (
  SELECT day, minute,
         CAST(hour(minute) AS VARCHAR) || ':' || CAST(minute(minute) AS VARCHAR) AS time_title,
         round((hour(last_at) * 3600 + minute(last_at) * 60 + second(last_at)) / 3600.0, 6) AS x,
         CAST(SUM(n) OVER (PARTITION BY day ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS uv
  FROM (SELECT day, date_trunc('minute', qualified_at) AS minute, COUNT(*) AS n,
               max(qualified_at) AS last_at
        FROM qualified GROUP BY 1, 2)
)"""

# The keyed store: the latest non-null write of every cell wins.
CELL_STORE_CTE = r"""
store AS (
  SELECT table_name, row_key, family, qualifier,
         arg_max(value, (written_at, put_id)) AS value,
         max((written_at, put_id)) AS w
  FROM cell_puts WHERE value IS NOT NULL
  GROUP BY table_name, row_key, family, qualifier
)"""


def with_ctes(*ctes: str) -> str:
    """``WITH`` followed by the given blocks."""
    return "WITH " + ",".join(ctes)
