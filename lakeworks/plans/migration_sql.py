"""Expected results of the migration jobs, as DuckDB SQL reference queries. Omits file names, counts and sizes."""

EXPORTED_POLLS = "SELECT * FROM gpu_polls"

LOADED_ORDERS = "SELECT * RENAME (total_amount AS order_total) FROM crm_orders"

MIGRATED_ROW_COUNTS = """
SELECT table_name, n AS source_rows, n AS target_rows, true AS matched
FROM (SELECT 'customer' AS table_name, count(*) AS n FROM customer
      UNION ALL SELECT 'orders', count(*) FROM orders
      UNION ALL SELECT 'lineitem', count(*) FROM lineitem)
"""
