WITH {dim_users}
SELECT * FROM dim_users
