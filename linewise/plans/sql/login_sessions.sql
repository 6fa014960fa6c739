-- Sessions per user split at gaps of more than 30 minutes.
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
marked AS (
  SELECT *, CASE WHEN lag(login_ts) OVER w IS NULL
                   OR epoch_us(login_ts) - epoch_us(lag(login_ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS starts
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY login_ts, login_id)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY login_ts, login_id ROWS UNBOUNDED PRECEDING) AS session
  FROM marked
)
SELECT user_id, min(login_ts) AS session_start, max(login_ts) AS session_end, count(*)::BIGINT AS logins,
       count(DISTINCT login_place)::BIGINT AS places
FROM numbered GROUP BY user_id, session
