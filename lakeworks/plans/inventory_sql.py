"""Expected results of the cloud inventory jobs, as DuckDB SQL reference queries."""

LISTINGS = """
layout(service, list, entry_path, id_path, kind_path, state_path, names) AS (VALUES
    ('EC2', '$.Reservations', '[*].Instances[*]', '$.InstanceId', '$.InstanceType', '$.State.Name',
     ['instance_id', 'type', 'state']),
    ('RDS', '$.DBInstances', '[*]', '$.DBInstanceIdentifier', '$.Engine', '$.DBInstanceStatus',
     ['db_instance_id', 'engine', 'status']),
    ('S3', '$.Buckets', '[*]', '$.Name', NULL, NULL, ['bucket_name']),
    ('Lambda', '$.Functions', '[*]', '$.FunctionName', '$.Runtime', NULL, ['function_name', 'runtime']),
    ('ECS', '$.clusterArns', '[*]', '$', NULL, NULL, ['cluster_arn']),
    ('EKS', '$.clusters', '[*]', '$', NULL, NULL, ['cluster_name']),
    ('DynamoDB', '$.TableNames', '[*]', '$', NULL, NULL, ['table_name']),
    ('CloudWatch', '$.MetricAlarms', '[*]', '$.AlarmName', NULL, '$.StateValue', ['alarm_name', NULL, 'state'])),
body AS (SELECT *, if(service = 'S3', 'global', region_name) AS region,
                CASE WHEN json_valid(payload) THEN json_extract(payload, list) END AS held
         FROM (SELECT DISTINCT * FROM cloud_responses) LEFT JOIN layout USING (service)),
page AS (SELECT *, CASE WHEN json_type(held) = 'ARRAY' THEN
                        if(entry_path = '[*]', json_extract(held, '$[*]'), json_extract(held, '$[*].Instances[*]'))
                   END AS entries FROM body),
listing AS (
    SELECT * FROM (
        SELECT response_id, cloud_account, scan_no, service, region, region_name, fetched_at, names, position,
               entry ->> id_path AS resource_id, entry ->> kind_path AS kind, entry ->> state_path AS state
        FROM (SELECT *, generate_subscripts(entries, 1) AS position, unnest(entries) AS entry FROM page))
    WHERE resource_id IS NOT NULL),
resource AS (
    SELECT *, count(*) OVER same AS times_listed FROM listing
    WINDOW same AS (PARTITION BY cloud_account, scan_no, service, region, resource_id)
    QUALIFY row_number() OVER (same ORDER BY response_id DESC, position DESC) = 1)"""

RESOURCES = f"""
WITH {LISTINGS} SELECT cloud_account, scan_no, service, region, resource_id, kind, state, times_listed FROM resource
"""

RESOURCE_DOCUMENTS = f"""
WITH {LISTINGS}
SELECT cloud_account, scan_no, service, region, resource_id,
       '{{' || concat_ws(',', to_json(names[1]) || ':' || to_json(resource_id),
                         to_json(names[2]) || ':' || to_json(kind),
                         to_json(names[3]) || ':' || to_json(state)) || '}}' AS document
FROM resource
"""

USAGE_BY_SERVICE = f"""
WITH {LISTINGS}
SELECT cloud_account, scan_no, service, count(*) AS listed, count(DISTINCT (region, resource_id)) AS resources,
       list(DISTINCT region ORDER BY region) AS regions
FROM listing GROUP BY ALL
"""

STATE_COUNTS = f"""
WITH {LISTINGS}
SELECT service, region, kind, state, count(*) AS resources, count(DISTINCT cloud_account) AS accounts
FROM resource
WHERE scan_no = (SELECT max(scan_no) FROM cloud_responses r WHERE r.cloud_account = resource.cloud_account)
GROUP BY ALL
"""

COVERAGE = f"""
WITH {LISTINGS},
expected AS (SELECT * FROM (SELECT DISTINCT cloud_account, scan_no FROM page), (SELECT service FROM layout),
                           (SELECT DISTINCT region_name FROM page)),
sized AS (SELECT *, (SELECT count(*) FROM listing WHERE listing.response_id = page.response_id) AS listed FROM page)
SELECT cloud_account, scan_no, service, region_name, count(response_id) AS pages,
       count(response_id) - count(sized.entries) AS bad_pages, coalesce(sum(listed), 0)::BIGINT AS entries,
       CASE WHEN count(response_id) = 0 THEN 'missing' WHEN count(response_id) > count(sized.entries) THEN 'error'
            WHEN sum(listed) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM expected LEFT JOIN sized USING (cloud_account, scan_no, service, region_name) GROUP BY ALL
"""

CHANGES = f"""
WITH {LISTINGS},
complete AS (SELECT DISTINCT cloud_account, scan_no, service, region FROM page
             GROUP BY cloud_account, scan_no, service, region, region_name HAVING count(entries) = count(*)),
step AS (SELECT *, lag(scan_no) OVER (PARTITION BY cloud_account ORDER BY scan_no) AS earlier
         FROM (SELECT DISTINCT cloud_account, scan_no FROM page)),
compared AS (SELECT * FROM step JOIN complete USING (cloud_account, scan_no)
             JOIN (SELECT * RENAME (scan_no AS earlier) FROM complete) USING (cloud_account, earlier, service, region)),
was AS (SELECT cloud_account, scan_no, service, region, resource_id, kind, state FROM compared
        JOIN (SELECT * RENAME (scan_no AS earlier) FROM resource) USING (cloud_account, earlier, service, region)),
now AS (SELECT cloud_account, scan_no, service, region, resource_id, kind, state FROM compared
        JOIN resource USING (cloud_account, scan_no, service, region))
SELECT cloud_account, scan_no, service, region, resource_id,
       CASE WHEN was.resource_id IS NULL THEN 'added' WHEN now.resource_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       was.kind AS old_kind, was.state AS old_state, now.kind AS new_kind, now.state AS new_state
FROM was FULL JOIN now USING (cloud_account, scan_no, service, region, resource_id)
WHERE was.resource_id IS NULL OR now.resource_id IS NULL
   OR was.kind IS DISTINCT FROM now.kind OR was.state IS DISTINCT FROM now.state
"""
