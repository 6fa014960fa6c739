-- Lines that cannot be priced, with the first reason that applies.
SELECT * FROM (
  SELECT order_id, user_id, product, price, quantity,
         CASE WHEN price IS NULL THEN 'price_null' WHEN quantity IS NULL THEN 'quantity_null'
              WHEN quantity = 0 THEN 'quantity_zero' WHEN quantity < 0 THEN 'quantity_negative' END AS reason
  FROM order_lines
) WHERE reason IS NOT NULL
