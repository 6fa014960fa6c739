-- The three written columns of every login row.
SELECT user_id, login_time, login_place FROM logins
