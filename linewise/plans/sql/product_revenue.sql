-- Per exact product name over usable lines: orders, units and revenue.
SELECT product, count(DISTINCT order_id)::BIGINT AS orders, sum(quantity)::BIGINT AS units,
       CAST(sum(price * quantity) AS DECIMAL(38,2)) AS revenue
FROM order_lines WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY product
