-- The three lines of each order with the largest price times quantity.
SELECT * FROM (
  SELECT order_id, user_id, product, price, quantity, CAST(price * quantity AS DECIMAL(29,2)) AS amount,
         row_number() OVER (PARTITION BY order_id ORDER BY price * quantity DESC, product, price DESC)::INTEGER AS rank
  FROM order_lines WHERE price IS NOT NULL AND quantity IS NOT NULL
) WHERE rank <= 3
