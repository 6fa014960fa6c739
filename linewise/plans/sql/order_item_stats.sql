-- Per order over distinct rows: items, priced items, total, lowest and highest price.
SELECT order_id, count(DISTINCT item_id)::BIGINT AS items, count(price)::BIGINT AS priced_items,
       CAST(sum(price) AS DECIMAL(28,2)) AS total, min(price) AS min_price, max(price) AS max_price
FROM (SELECT DISTINCT order_id, item_id, price FROM order_items) GROUP BY order_id
