-- uses: quarantine_raw_rows, clean_customers, clean_orders
WITH raw AS (
    SELECT 'customer' AS entity, batch_date FROM raw_customers
    UNION ALL
    SELECT 'order_line', batch_date FROM raw_order_lines
),
clean AS (
    SELECT 'customer' AS entity, [customer_id] AS key, batch_date FROM clean_customers
    UNION ALL
    SELECT 'order_line', [order_id, coalesce('=' || sku_id, '')], batch_date FROM clean_orders
),
old AS (
    SELECT 'customer' AS entity, [customer_id] AS key FROM master_customers
    UNION ALL
    SELECT 'order_line', [order_id, coalesce('=' || sku_id, '')] FROM master_order_lines
),
new AS (
    SELECT entity, key, min(batch_date) AS batch_date FROM clean ANTI JOIN old USING (entity, key) GROUP BY ALL
),
counts AS (
    SELECT
        b.*,
        (SELECT count(*) FROM quarantine_raw_rows t WHERE t.entity = b.entity AND t.batch_date = b.batch_date)
            AS dropped_rows,
        (SELECT count(*) FROM clean t WHERE t.entity = b.entity AND t.batch_date = b.batch_date) AS clean_rows,
        (SELECT count(*) FROM new t WHERE t.entity = b.entity AND t.batch_date = b.batch_date) AS new_keys,
        (SELECT count(*) FROM old t WHERE t.entity = b.entity) AS old_rows
    FROM (SELECT entity, batch_date, count(*) AS raw_rows FROM raw GROUP BY ALL) b
)
SELECT
    entity, batch_date, raw_rows, dropped_rows,
    raw_rows - dropped_rows - clean_rows AS duplicate_rows,
    clean_rows, new_keys,
    (old_rows + sum(new_keys) OVER (PARTITION BY entity ORDER BY batch_date))::BIGINT AS master_rows
FROM counts
