"""Reference DuckDB SQL for the expected results of the collector queries."""

DAILY_HEALTH = """
    SELECT collector_id, collection_time::DATE AS run_date, count(*) AS run_count,
        count(*) FILTER (status = 'SUCCESS') AS success_runs,
        count(*) FILTER (status = 'PARTIAL') AS partial_runs,
        count(*) FILTER (status = 'FAILED') AS failed_runs,
        (count(DISTINCT hour(collection_time)) FILTER (status IN ('SUCCESS', 'PARTIAL')))::INT
            AS hours_covered,
        coalesce(sum(records_processed), 0)::BIGINT AS total_records,
        median(execution_time_seconds::DOUBLE) AS median_seconds,
        max(execution_time_seconds) AS max_seconds
    FROM collection_logs GROUP BY ALL"""

OUTAGES = """
    SELECT first(id ORDER BY collection_time, id) AS first_id, collector_id,
        min(collection_time) AS started_at, max(collection_time) AS last_failed_at,
        count(*) AS failed_runs,
        first(error_message ORDER BY error_message IS NULL, collection_time, id) AS first_error,
        last(next_time ORDER BY collection_time, id) AS recovered_at
    FROM (SELECT *, count(*) FILTER (status <> 'FAILED') OVER runs AS stretch,
              lead(collection_time) OVER runs AS next_time
          FROM collection_logs
          WINDOW runs AS (PARTITION BY collector_id ORDER BY collection_time, id))
    WHERE status = 'FAILED' GROUP BY collector_id, stretch"""
