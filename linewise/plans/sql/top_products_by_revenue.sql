-- The twenty products with most revenue.
SELECT rank, product, revenue, units FROM (
  SELECT product, CAST(sum(price * quantity) AS DECIMAL(38,2)) AS revenue, sum(quantity)::BIGINT AS units,
         row_number() OVER (ORDER BY sum(price * quantity) DESC, product)::INTEGER AS rank
  FROM order_lines WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY product
) WHERE rank <= 20
