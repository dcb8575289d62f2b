"""Expected results of the metric jobs, as DuckDB SQL reference queries."""

from lakeworks.plans.crm_sql import latest_records_sql

WEEKLY_VALUES = """
SELECT event_type, count(*) AS row_count, sum(finite) AS value_sum, avg(finite) AS value_avg,
       min(finite) AS value_min, max(finite) AS value_max
FROM (SELECT *, if(isfinite(value), value, NULL) AS finite FROM events)
WHERE ts >= TIMESTAMP '2024-01-08' AND ts < TIMESTAMP '2024-01-15' GROUP BY event_type
"""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ)?"

_REQUESTS = f"""
request AS (
    SELECT request_no, dataset_id, metrics, coalesce(dimensions, []) AS asked,
           try_cast(split_part(time_range, '/', 1) AS TIMESTAMP) AS starts,
           try_cast(split_part(time_range, '/', 2) AS TIMESTAMP) AS ends,
           CASE dataset_id WHEN 'gpu_jobs' THEN ['priority', 'team']
                           WHEN 'crm_orders' THEN ['account_id', 'status'] END AS offered,
           CASE WHEN offered IS NULL THEN 'bad_dataset'
                WHEN coalesce(len(metrics), 0) = 0 OR len(metrics) <>
                     len(list_filter(metrics, lambda m: m IN ('count', 'sum', 'avg', 'min', 'max'))) THEN 'bad_metric'
                WHEN len(asked) <> len(list_filter(asked, lambda d: d.name IN offered AND d.value IS NOT NULL))
                    THEN 'bad_dimension'
                WHEN regexp_full_match(time_range, '{_TIMESTAMP_PATTERN}/{_TIMESTAMP_PATTERN}') AND starts < ends THEN 'ok'
                ELSE 'bad_range' END AS status
    FROM metric_requests)"""

REQUEST_STATUSES = f"WITH {_REQUESTS} SELECT request_no, status FROM request"

SERVED_RESULTS = f"""
WITH {_REQUESTS},
fact AS (
    SELECT 'gpu_jobs' AS dataset_id, epoch_us(submitted_at) AS micros, gpu_count::DOUBLE AS measure,
           MAP {{'priority': priority::VARCHAR, 'team': team}} AS texts FROM (SELECT DISTINCT * FROM gpu_jobs)
    UNION ALL SELECT 'crm_orders', epoch_us(effective_date), total_amount,
           MAP {{'account_id': account_id, 'status': status}} FROM {latest_records_sql("crm_orders")}),
valid AS (SELECT *, list_filter(offered, lambda name: {{'name': name, 'value': '*'}} IN asked) AS grouped
          FROM request WHERE status = 'ok'),
matched AS (
    SELECT request_no, metrics, micros, measure, coalesce(array_to_string(
               list_transform(grouped, lambda name: concat_ws('=', name, texts[name])), ','), '') AS group_key
    FROM valid JOIN fact USING (dataset_id)
    WHERE micros >= epoch_us(starts) AND micros < epoch_us(ends)
      AND len(list_filter(asked, lambda d: d.value <> '*' AND texts[d.name] IS DISTINCT FROM d.value)) = 0
    UNION ALL SELECT request_no, metrics, NULL, NULL, '' FROM valid WHERE len(grouped) = 0)
SELECT request_no, group_key, metric,
       CASE metric WHEN 'count' THEN count(micros) WHEN 'sum' THEN sum(measure) WHEN 'avg' THEN avg(measure)
                   WHEN 'min' THEN min(measure) ELSE max(measure) END AS value
FROM (SELECT *, unnest(list_distinct(metrics)) AS metric FROM matched) GROUP BY request_no, group_key, metric
"""
