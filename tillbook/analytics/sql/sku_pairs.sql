-- uses: basket_items
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY sku_id) AS baskets FROM basket_items)
SELECT
    a.sku_id AS sku_a,
    b.sku_id AS sku_b,
    count(*) AS pair_orders,
    a.baskets AS orders_a,
    b.baskets AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM basket_items) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
GROUP BY sku_a, sku_b, orders_a, orders_b
HAVING pair_orders >= 2
