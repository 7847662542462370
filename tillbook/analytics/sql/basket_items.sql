-- Each order's distinct SKUs.
SELECT DISTINCT order_id, sku_id FROM master_order_lines WHERE sku_id IS NOT NULL
