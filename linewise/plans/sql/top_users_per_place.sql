-- The ten users with most events per non-null place.
WITH dedup AS (
  SELECT login_id, r.user_id, r.login_time, r.login_place, received_at FROM (
    SELECT login_id, arg_min({'user_id': user_id, 'login_time': login_time, 'login_place': login_place}, received_at) AS r,
           min(received_at) AS received_at
    FROM logins GROUP BY login_id
  )
)
SELECT login_place, rank, user_id, logins FROM (
  SELECT login_place, user_id, logins,
         row_number() OVER (PARTITION BY login_place ORDER BY logins DESC, user_id)::INTEGER AS rank
  FROM (SELECT login_place, user_id, count(*)::BIGINT AS logins FROM dedup WHERE login_place IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10
