-- Per account from both feeds: distinct logins, orders and amount.
WITH l AS (SELECT user_id, count(DISTINCT login_id) AS logins FROM logins GROUP BY user_id),
totals AS (SELECT order_id, min(user_id) AS user_id, coalesce(sum(price * quantity), 0) AS amount FROM order_lines GROUP BY order_id),
o AS (SELECT user_id, count(*) AS orders, sum(amount) AS amount FROM totals GROUP BY user_id)
SELECT coalesce(l.user_id, o.user_id) AS user_id, coalesce(logins, 0)::BIGINT AS logins,
       coalesce(orders, 0)::BIGINT AS orders, CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS amount
FROM l FULL OUTER JOIN o ON l.user_id = o.user_id
