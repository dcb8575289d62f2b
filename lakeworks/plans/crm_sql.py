"""DuckDB reference queries for the CRM jobs."""


def latest_records_sql(table: str, condition: str = "true") -> str:
    """Build a subquery that selects the latest record per id among the rows matching ``condition``."""
    return f"""(SELECT * FROM {table} WHERE {condition}
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_modified DESC, record_no DESC) = 1)"""


def _deal_ctes(condition: str = "true") -> str:
    return f"""
    deal AS {latest_records_sql("crm_opportunities", condition)},
    quote AS {latest_records_sql("crm_quotes", condition)},
    sale AS {latest_records_sql("crm_orders", condition)}"""


_DEAL_JOINS = """
FROM deal LEFT JOIN quote ON quote.opportunity_id = deal.id LEFT JOIN sale ON sale.opportunity_id = deal.id"""

_DETAIL = f"""
SELECT deal.id AS opportunity_id, quote.id AS quote_id, sale.id AS order_id,
       stage_name, amount, total_price, total_amount {_DEAL_JOINS}"""

_GROSS_STAGE_TOTALS = f"""
SELECT stage_name, count(DISTINCT opportunity_id) AS total_opportunities, sum(amount) AS total_opportunity_amount,
       count(DISTINCT quote_id) AS total_quotes, sum(total_price) AS total_quote_value,
       count(DISTINCT order_id) AS total_orders, sum(total_amount) AS total_order_revenue
FROM ({_DETAIL}) GROUP BY stage_name"""

OPPORTUNITY_DETAIL = f"WITH {_deal_ctes()} {_DETAIL}"

STAGE_REPORT_GROSS = f"WITH {_deal_ctes()} {_GROSS_STAGE_TOTALS}"

_SYNC_FILTER = "fetch_no = 0 OR last_modified > TIMESTAMPTZ '2024-03-01 00:00:00+00'"
SYNCED_STAGE_REPORT = f"WITH {_deal_ctes(_SYNC_FILTER)} {_GROSS_STAGE_TOTALS}"

STAGE_REPORT_NET = f"""
WITH {_deal_ctes()},
counted AS (
    SELECT stage_name, 'deal' AS kind, amount FROM deal
    UNION ALL SELECT stage_name, 'quote', total_price FROM quote JOIN deal ON deal.id = opportunity_id
    UNION ALL SELECT stage_name, 'sale', total_amount FROM sale JOIN deal ON deal.id = opportunity_id)
SELECT stage_name,
       count(*) FILTER (kind = 'deal') AS total_opportunities,
       sum(amount) FILTER (kind = 'deal') AS total_opportunity_amount,
       count(*) FILTER (kind = 'quote') AS total_quotes, sum(amount) FILTER (kind = 'quote') AS total_quote_value,
       count(*) FILTER (kind = 'sale') AS total_orders, sum(amount) FILTER (kind = 'sale') AS total_order_revenue
FROM counted GROUP BY stage_name
"""

ORPHAN_RECORDS = f"""
WITH {_deal_ctes()},
child AS (SELECT 'Quote' AS object_name, id, opportunity_id, total_price AS amount FROM quote
          UNION ALL SELECT 'Order', id, opportunity_id, total_amount FROM sale)
SELECT *, CASE WHEN opportunity_id IS NULL THEN 'no_reference' ELSE 'unknown_parent' END AS reason
FROM child WHERE NOT EXISTS (SELECT 1 FROM deal WHERE deal.id = child.opportunity_id)
"""

EXACT_DISTINCT_BY_STAGE = """
SELECT stage_name, count(*) AS deliveries, count(DISTINCT id) AS opportunities, count(DISTINCT account_id) AS accounts
FROM crm_opportunities GROUP BY stage_name
"""

STAGE_HISTORY = """
WITH state AS (
    SELECT sync.fetch_no, stage_name, amount
    FROM (SELECT DISTINCT fetch_no FROM crm_opportunities) sync JOIN crm_opportunities o ON o.fetch_no <= sync.fetch_no
    QUALIFY row_number() OVER (PARTITION BY sync.fetch_no, id ORDER BY last_modified DESC, record_no DESC) = 1)
SELECT fetch_no, stage_name, count(*) AS total_opportunities, round(sum(amount), 2) AS total_opportunity_amount
FROM state GROUP BY ALL
"""

_FEED_RECORDS = """
delivery AS (
    SELECT 'Opportunity' AS object_name, record_no, id, name, last_modified, fetch_no FROM crm_opportunities
    UNION ALL SELECT 'Quote', record_no, id, quote_number, last_modified, fetch_no FROM crm_quotes
    UNION ALL SELECT 'Order', record_no, id, order_number, last_modified, fetch_no FROM crm_orders)"""

RECENT_CHANGES = f"""
WITH {_FEED_RECORDS}
SELECT * EXCLUDE (fetch_no) FROM delivery WHERE last_modified > TIMESTAMPTZ '2024-03-24 00:00:00+00'
"""

MERGE_AUDIT = f"""
WITH {_FEED_RECORDS},
offer AS (SELECT object_name, id, fetch_no, count(*) AS n, max(last_modified) AS offered FROM delivery GROUP BY ALL),
met AS (SELECT *, (SELECT max(last_modified) FROM delivery d WHERE d.object_name = offer.object_name
                   AND d.id = offer.id AND d.fetch_no < offer.fetch_no) AS held FROM offer)
SELECT object_name, fetch_no, sum(n)::BIGINT AS received, count(*) FILTER (held IS NULL) AS inserted,
       count(*) FILTER (offered > held) AS updated, count(*) FILTER (offered = held) AS replayed,
       count(*) FILTER (offered < held) AS stale, (sum(n) - count(*))::BIGINT AS superseded,
       (SELECT count(DISTINCT id) FROM delivery d
        WHERE d.object_name = met.object_name AND d.fetch_no <= met.fetch_no) AS rows_after
FROM met GROUP BY object_name, fetch_no
"""

FULL_QUOTE_EXTRACT = f"SELECT * EXCLUDE (record_no, fetch_no) FROM {latest_records_sql('crm_quotes', 'fetch_no = 0')}"

OPPORTUNITIES_BY_ARRIVAL = """
WITH accepted AS (SELECT * FROM (SELECT DISTINCT * EXCLUDE (record_no) FROM crm_opportunities)
                  QUALIFY count(*) OVER (PARTITION BY id, fetch_no) = 1)
SELECT * FROM accepted QUALIFY fetch_no = max(fetch_no) OVER (PARTITION BY id)
"""

ORDERS_BY_TIME = f"""
WITH held AS {latest_records_sql("crm_orders", "fetch_no = 0")}, change AS {latest_records_sql("crm_orders", "fetch_no <> 0")}
SELECT change.* EXCLUDE (record_no, fetch_no), if(held.id IS NULL, 'inserted', 'updated') AS action
FROM change LEFT JOIN held ON held.id = change.id WHERE held.id IS NULL OR change.last_modified >= held.last_modified
UNION ALL
SELECT held.* EXCLUDE (record_no, fetch_no), if(change.id IS NULL, 'untouched', 'stale')
FROM held LEFT JOIN change ON held.id = change.id WHERE change.id IS NULL OR change.last_modified < held.last_modified
"""

OPPORTUNITIES_WITH_NEW_NAMES = f"""
WITH held AS {latest_records_sql("crm_opportunities", "fetch_no = 0")}, change AS {latest_records_sql("crm_opportunities", "fetch_no <> 0")}
SELECT id, if(held.id IS NULL OR change.last_modified >= held.last_modified, change.name, held.name) AS name,
       held.amount, held.stage_name, held.close_date, held.account_id,
       greatest(held.last_modified, change.last_modified) AS last_modified
FROM held FULL JOIN change USING (id)
"""

_RECORDS = r"""
page AS (SELECT response_id, object_name,
                CASE WHEN json_valid(body) THEN if(json_type(body, '$.records') = 'ARRAY',
                                                   json_extract(body, '$.records[*]'), NULL) END AS records
         FROM crm_responses),
record AS (SELECT response_id, (generate_subscripts(records, 1) - 1)::INT AS position, object_name, unnest(records) AS r
           FROM page),
declared(object_name, name_field, number_field, date_field) AS (VALUES
    ('Opportunity', 'Name', 'Amount', 'CloseDate'), ('Quote', 'QuoteNumber', 'TotalPrice', 'ExpirationDate'),
    ('Order', 'OrderNumber', 'TotalAmount', 'EffectiveDate'), ('Account', 'Name', 'AnnualRevenue', NULL),
    ('Contact', 'LastName', NULL, NULL)),
checked AS (
    SELECT *, nullif(r ->> 'Id', '') AS id, r ->> number_field AS numeral, r ->> date_field AS day,
           if(object_name = 'Quote', r ->> 'IsSyncing', NULL) AS flag,
           CASE WHEN id IS NULL THEN ['Id', 'missing_id']
                WHEN NOT regexp_full_match(numeral, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                    THEN [number_field, 'bad_number']
                WHEN day IS NOT NULL
                     AND NOT (regexp_full_match(day, '\d{4}-\d\d-\d\d') AND try_cast(day AS DATE) IS NOT NULL)
                    THEN [date_field, 'bad_date']
                WHEN flag NOT IN ('true', 'false') THEN ['IsSyncing', 'bad_flag'] END AS fault
    FROM record JOIN declared USING (object_name)),
kept AS (SELECT * FROM checked WHERE fault IS NULL
         QUALIFY row_number() OVER (PARTITION BY object_name, id ORDER BY response_id DESC, position DESC) = 1)"""

RECORD_IDS_AND_NAMES = f"""
WITH {_RECORDS} SELECT response_id, position, object_name, r ->> 'Id' AS id, r ->> 'Name' AS name FROM record
"""

INGESTED_RECORDS = f"""
WITH {_RECORDS}
SELECT object_name, id, r ->> name_field AS name,
       if(object_name IN ('Opportunity', 'Order', 'Contact'), r ->> 'AccountId', NULL) AS account_id,
       if(object_name IN ('Quote', 'Order'), r ->> 'OpportunityId', NULL) AS opportunity_id,
       numeral::DOUBLE AS amount, (day || ' 00:00:00+00')::TIMESTAMPTZ AS record_date, flag::BOOLEAN AS is_syncing
FROM kept
"""

REJECTED_RECORDS = f"""
WITH {_RECORDS}
SELECT response_id, position, object_name, id, fault[1] AS field, fault[2] AS reason
FROM checked WHERE fault IS NOT NULL
UNION ALL SELECT response_id, -1, object_name, NULL, NULL, 'bad_page' FROM page WHERE records IS NULL
"""

INFERRED_SCHEMAS = f"""
WITH {_RECORDS},
other AS (SELECT *, count(*) OVER (PARTITION BY object_name) AS records
          FROM record ANTI JOIN declared USING (object_name)),
cell AS (SELECT object_name, records, field, nullif(json_type(r -> field), 'NULL') AS kind, r ->> field AS text
         FROM (SELECT *, unnest(json_keys(r)) AS field FROM other))
SELECT object_name, field,
       CASE WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) AND count(try_cast(text AS BIGINT)) = count(kind) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array' ELSE 'string' END AS data_type,
       count(kind) AS filled, records
FROM cell GROUP BY object_name, field, records
"""

ACCOUNT_SUMMARY = f"""
WITH {_RECORDS}, {_deal_ctes()}
SELECT a.id AS account_id, a.r ->> 'Name' AS name, a.r ->> 'Industry' AS industry,
       (SELECT count(*) FROM kept c WHERE c.object_name = 'Contact' AND (c.r ->> 'AccountId') = a.id) AS contacts,
       (SELECT count(*) FROM deal WHERE deal.account_id = a.id) AS opportunities,
       (SELECT sum(amount) FROM deal WHERE deal.account_id = a.id) AS opportunity_amount,
       (SELECT count(*) FROM sale WHERE sale.account_id = a.id) AS orders,
       (SELECT sum(total_amount) FROM sale WHERE sale.account_id = a.id) AS order_revenue
FROM kept a WHERE a.object_name = 'Account'
"""
