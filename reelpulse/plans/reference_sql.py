"""Shared building blocks of the reference SQL (DuckDB dialect).

The reference SQL states, over views named after the raw tables, what a
query returns; the tests run it with DuckDB and compare it with the Spark
job.  Each query's SQL lives beside its job as a constant.
"""

# Distinct messages with their comma-split fields and the rule checks.
CHECKED_MESSAGES = """
msgs AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", broker_ts, value
  FROM rating_messages
), parts AS (
  SELECT *, string_split(value, ',') AS f FROM msgs
), checked AS (
  SELECT *,
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN len(f) <> 4 THEN 'field_count'
      WHEN NOT (regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
            AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
            AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)
        THEN 'bad_number'
      WHEN NOT (regexp_full_match(f[1], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            AND NOT starts_with(f[1], '0000')
            AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL)
        THEN 'bad_date'
    END AS reason
  FROM parts
)"""

# Valid ratings, typed, with the first day of their 31-day window.
TYPED = (
    CHECKED_MESSAGES
    + """, typed AS (
  SELECT partition, "offset", broker_ts, f[1] AS date,
         CAST(f[2] AS BIGINT) AS film_id, CAST(f[3] AS BIGINT) AS user_id, CAST(f[4] AS BIGINT) AS rate,
         CAST(try_strptime(f[1], '%Y-%m-%d') AS TIMESTAMP) AS event_time,
         CAST(DATE '1970-01-01' + CAST(floor((CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) - DATE '1970-01-01') / 31) * 31 AS INTEGER) AS DATE) AS w
  FROM checked WHERE reason IS NULL
)"""
)
