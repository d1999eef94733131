SELECT make_timestamp(ts * 1000) AS start_time, TRY_CAST(userId AS BIGINT) AS user_id, sessionId AS session_id,
       itemInSession AS item_in_session, page, auth, level, firstName AS first_name, lastName AS last_name,
       gender, location, registration, userAgent AS user_agent, artist, song, length, log_file,
       (ts IS NOT NULL AND sessionId IS NOT NULL AND page IS NOT NULL) AS valid
FROM listen_events
