-- Events and distinct users per exact place (null is a group).
WITH dedup AS (
  SELECT login_id, r.user_id, r.login_time, r.login_place, received_at FROM (
    SELECT login_id, arg_min({'user_id': user_id, 'login_time': login_time, 'login_place': login_place}, received_at) AS r,
           min(received_at) AS received_at
    FROM logins GROUP BY login_id
  )
)
SELECT login_place, count(*)::BIGINT AS logins, count(DISTINCT user_id)::BIGINT AS users FROM dedup GROUP BY login_place
