-- Per order: buyer, lines, usable lines, units and exact amount.
SELECT order_id, min(user_id) AS user_id, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL)::BIGINT AS usable_lines,
       sum(quantity) FILTER (WHERE price IS NOT NULL)::BIGINT AS units,
       CAST(coalesce(sum(price * quantity), 0) AS DECIMAL(38,2)) AS amount
FROM order_lines GROUP BY order_id
