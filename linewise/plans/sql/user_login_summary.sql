-- Per user: events, distinct non-empty places, first and last readable login.
WITH dedup AS (
  SELECT login_id, r.user_id, r.login_time, r.login_place, received_at FROM (
    SELECT login_id, arg_min({'user_id': user_id, 'login_time': login_time, 'login_place': login_place}, received_at) AS r,
           min(received_at) AS received_at
    FROM logins GROUP BY login_id
  )
)
SELECT user_id, count(*)::BIGINT AS logins,
       count(DISTINCT CASE WHEN login_place <> '' THEN login_place END)::BIGINT AS places,
       min(CASE WHEN regexp_full_match(login_time, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}')
                THEN timezone('UTC', try_strptime(login_time, '%Y/%-m/%-d %-H:%M')) END) AS first_login,
       max(CASE WHEN regexp_full_match(login_time, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2}')
                THEN timezone('UTC', try_strptime(login_time, '%Y/%-m/%-d %-H:%M')) END) AS last_login
FROM dedup GROUP BY user_id
