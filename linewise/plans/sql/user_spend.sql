-- Per buyer: orders, units and amount over order totals.
WITH totals AS (
  SELECT order_id, min(user_id) AS user_id, sum(quantity) FILTER (WHERE price IS NOT NULL) AS units,
         coalesce(sum(price * quantity), 0) AS amount
  FROM order_lines GROUP BY order_id
)
SELECT user_id, count(*)::BIGINT AS orders, sum(units)::BIGINT AS units, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM totals GROUP BY user_id
