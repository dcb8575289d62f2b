"""Expected results of the GPU fleet jobs, as DuckDB SQL reference queries."""

from lakeworks.plans.text_sql import strip_sql


def trunc_hour_sql(timestamp: str) -> str:
    """Return a SQL expression that truncates ``timestamp`` to the UTC hour."""
    return f"to_timestamp(floor(epoch({timestamp}) / 3600) * 3600)"


def _int_field_sql(position: int) -> str:
    field = strip_sql(f"string_split(line, ',')[{position}]")
    return f"CASE WHEN regexp_full_match({field}, '[0-9]{{1,9}}') THEN {field}::INT END"


READINGS = f"""
poll AS (SELECT DISTINCT * FROM gpu_polls),
line AS (SELECT poll_id, host, polled_at, (generate_subscripts(lines, 1) - 1)::INT AS device, unnest(lines) AS line
         FROM (SELECT *, string_split({strip_sql("raw_text")}, chr(10)) AS lines
               FROM poll WHERE exit_code = 0 AND {strip_sql("raw_text")} <> '')),
reading AS (SELECT poll_id, device, host, polled_at, {_int_field_sql(1)} AS utilization, {_int_field_sql(2)} AS memory_used,
                   {_int_field_sql(3)} AS memory_total, memory_total - memory_used AS available_memory FROM line)"""

_FLEET = f"""{READINGS},
job AS (SELECT DISTINCT job_id, host, submitted_at, priority, coalesce(gpu_count, 1) AS wanted FROM gpu_jobs),
seen AS (SELECT poll_id, poll.host, poll.polled_at, count(device) AS devices,
                coalesce(list(device ORDER BY device) FILTER (utilization < 50), []) AS idle
         FROM poll LEFT JOIN reading USING (poll_id) GROUP BY ALL),
latest AS (SELECT * FROM seen
           QUALIFY row_number() OVER (PARTITION BY host ORDER BY polled_at DESC, poll_id DESC) = 1)"""

PARSED_READINGS = f"WITH {READINGS} SELECT * FROM reading"

IDLE_DEVICES = f"""
WITH {_FLEET}
SELECT host, device, polled_at, utilization, available_memory
FROM reading WHERE utilization < 50 AND poll_id IN (SELECT poll_id FROM latest)
"""

IDLE_PERIODS = f"""
WITH {READINGS},
marked AS (SELECT *, count(*) FILTER (utilization IS NULL OR utilization >= 50) OVER in_order AS breaks,
                  lead(poll_id) OVER in_order IS NULL AS is_last
           FROM reading WINDOW in_order AS (PARTITION BY host, device ORDER BY polled_at, poll_id))
SELECT host, device, first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id, min(polled_at) AS started_at,
       max(polled_at) AS ended_at, count(*) AS readings, bool_or(is_last) AS ongoing
FROM marked WHERE utilization < 50 GROUP BY host, device, breaks
"""

JOB_PLACEMENT = f"""
WITH {_FLEET}
SELECT job_id, job.host, poll_id,
       CASE WHEN wanted < 1 THEN 'invalid' WHEN poll_id IS NULL THEN 'no_poll'
            WHEN len(idle) >= wanted THEN 'placed' ELSE 'requeued' END AS status,
       CASE WHEN status = 'placed' THEN array_to_string(idle[1:wanted], ',') END AS devices
FROM job LEFT JOIN seen ON seen.host = job.host AND polled_at <= submitted_at
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY polled_at DESC, poll_id DESC) = 1
"""

WAIT_FOR_CAPACITY = f"""
WITH {_FLEET}
SELECT job_id, poll_id, polled_at AS fit_at, (epoch_us(polled_at) - epoch_us(submitted_at)) / 1e6 AS wait_seconds
FROM job LEFT JOIN seen ON seen.host = job.host AND polled_at >= submitted_at AND len(idle) >= wanted AND wanted >= 1
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY polled_at, poll_id) = 1
"""

FLEET_FIT = f"""
WITH {_FLEET}
SELECT job_id, count(latest.host) AS fitting_hosts, min(latest.host) AS first_host,
       arg_min(idle[1:wanted], latest.host) AS devices
FROM job LEFT JOIN latest ON len(idle) >= wanted AND wanted >= 1 GROUP BY job_id
"""

BACKLOG_ORDER = """
SELECT *, row_number() OVER (ORDER BY priority NULLS LAST, job_id) AS fleet_position,
       row_number() OVER (PARTITION BY host ORDER BY priority NULLS LAST, job_id) AS host_position
FROM (SELECT DISTINCT job_id, host, priority FROM gpu_jobs)
"""

DEMAND_AND_SUPPLY = f"""
WITH {_FLEET},
supply AS (SELECT hour_start, count(*) AS hosts, sum(devices) AS devices, sum(len(idle)) AS idle_devices
           FROM (SELECT *, {trunc_hour_sql("polled_at")} AS hour_start FROM seen
                 QUALIFY row_number() OVER (PARTITION BY host, hour_start ORDER BY polled_at DESC, poll_id DESC) = 1)
           GROUP BY hour_start),
demand AS (SELECT {trunc_hour_sql("submitted_at")} AS hour_start, count(*) FILTER (wanted >= 1) AS jobs,
                  sum(wanted) FILTER (wanted >= 1) AS requested FROM job GROUP BY hour_start)
SELECT hour_start, coalesce(hosts, 0) AS hosts, coalesce(devices, 0)::BIGINT AS devices,
       coalesce(idle_devices, 0)::BIGINT AS idle_devices, coalesce(jobs, 0) AS jobs,
       coalesce(requested, 0)::BIGINT AS requested_devices
FROM supply FULL JOIN demand USING (hour_start)
"""
