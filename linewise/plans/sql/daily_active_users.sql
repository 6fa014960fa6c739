-- Distinct users and events per UTC day.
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
)
SELECT timezone('UTC', login_ts)::DATE AS day, count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS logins
FROM events GROUP BY ALL
