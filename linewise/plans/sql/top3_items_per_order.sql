-- The three dearest distinct priced items of each order.
SELECT order_id, rank, item_id, price FROM (
  SELECT order_id, item_id, price, row_number() OVER (PARTITION BY order_id ORDER BY price DESC, item_id)::INTEGER AS rank
  FROM (SELECT DISTINCT order_id, item_id, price FROM order_items WHERE price IS NOT NULL)
) WHERE rank <= 3
