"""Expected results of the streaming jobs after all input is processed, as DuckDB SQL reference queries."""

from lakeworks.plans.crm_sql import STAGE_REPORT_NET, latest_records_sql
from lakeworks.plans.fleet_sql import READINGS, trunc_hour_sql
from lakeworks.plans.inventory_sql import LISTINGS
from lakeworks.plans.retrieval_sql import NEIGHBORS

CURRENT_QUOTES = f"SELECT * EXCLUDE (record_no, fetch_no), record_no FROM {latest_records_sql('crm_quotes')}"

ROUNDED_STAGE_REPORT = f"""
SELECT * REPLACE (round(total_opportunity_amount, 2) AS total_opportunity_amount,
                  round(total_quote_value, 2) AS total_quote_value,
                  round(total_order_revenue, 2) AS total_order_revenue)
FROM ({STAGE_REPORT_NET})
"""

RESOURCE_REGISTRY = f"""
WITH {LISTINGS}
SELECT cloud_account, service, region, resource_id, min(fetched_at) OVER same AS first_seen,
       max(fetched_at) OVER same AS last_seen, scan_no AS last_scan_no, kind, state
FROM listing WINDOW same AS (PARTITION BY cloud_account, service, region, resource_id)
QUALIFY row_number() OVER (same ORDER BY scan_no DESC, response_id DESC, position DESC) = 1
"""

HOURLY_LOAD = f"""
WITH {READINGS}
SELECT host, {trunc_hour_sql("polled_at")} AS hour_start, count(DISTINCT poll_id) AS polls, count(*) AS readings,
       count(*) FILTER (utilization < 50) AS idle_readings, avg(utilization) AS avg_utilization,
       max(memory_used) AS max_memory_used
FROM reading GROUP BY ALL
"""

DEVICE_STATES = f"""
WITH {READINGS}
SELECT host, device, polled_at, utilization, available_memory, coalesce(utilization < 50, false) AS idle,
       max(polled_at) FILTER (utilization >= 50) OVER same AS last_busy_at
FROM reading WINDOW same AS (PARTITION BY host, device)
QUALIFY row_number() OVER (same ORDER BY polled_at DESC, poll_id DESC) = 1
"""

DAILY_VALUES = """
SELECT ts::DATE AS day, event_type, count(*) AS row_count, sum(value) FILTER (isfinite(value)) AS value_sum
FROM events WHERE ts IS NOT NULL GROUP BY ALL
"""

RETRIEVED_CONTEXTS = f"WITH {NEIGHBORS} SELECT question_id, pks, nearest_distance, context FROM retrieved"
