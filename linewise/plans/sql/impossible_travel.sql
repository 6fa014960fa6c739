-- Consecutive logins of a user from different places at most an hour apart.
WITH dedup AS (
  SELECT login_id, r.user_id, r.login_time, r.login_place, received_at FROM (
    SELECT login_id, arg_min({'user_id': user_id, 'login_time': login_time, 'login_place': login_place}, received_at) AS r,
           min(received_at) AS received_at
    FROM logins GROUP BY login_id
  )
),
events AS (
  SELECT login_id, user_id, login_place, received_at,
         timezone('UTC', try_strptime(login_time, '%Y/%-m/%-d %-H:%M')) AS login_ts
  FROM dedup
  WHERE regexp_full_match(login_time, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}')
    AND try_strptime(login_time, '%Y/%-m/%-d %-H:%M') IS NOT NULL
),
seq AS (
  SELECT user_id, login_id, login_place, login_ts,
         lag(login_id) OVER w AS from_login_id, lag(login_place) OVER w AS from_place, lag(login_ts) OVER w AS from_ts
  FROM events WHERE login_place IS NOT NULL AND trim(login_place) <> ''
  WINDOW w AS (PARTITION BY user_id ORDER BY login_ts, login_id)
)
SELECT user_id, from_login_id, login_id AS to_login_id, from_place, login_place AS to_place,
       (epoch_us(login_ts) - epoch_us(from_ts)) // 60000000 AS minutes
FROM seq
WHERE from_login_id IS NOT NULL AND lower(trim(from_place)) <> lower(trim(login_place))
  AND epoch_us(login_ts) - epoch_us(from_ts) <= 3600000000
