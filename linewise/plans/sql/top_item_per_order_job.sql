-- The dearest priced item of each order, ties to the smallest item_id.
SELECT order_id, item_id, price FROM (
  SELECT order_id, item_id, price, row_number() OVER (PARTITION BY order_id ORDER BY price DESC, item_id) AS r
  FROM order_items WHERE price IS NOT NULL
) WHERE r = 1
