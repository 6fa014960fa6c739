-- Every login row (the clustering changes only where rows sit).
SELECT login_id, user_id, login_time, login_place, received_at FROM logins
