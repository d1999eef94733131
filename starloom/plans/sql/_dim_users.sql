dim_users AS (
  SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM (
    SELECT *, TRY_CAST(userId AS BIGINT) AS user_id,
           row_number() OVER (PARTITION BY TRY_CAST(userId AS BIGINT)
             ORDER BY ts ASC NULLS FIRST, sessionId ASC NULLS LAST, itemInSession ASC NULLS FIRST,
                      userId ASC NULLS FIRST, page ASC NULLS FIRST, auth ASC NULLS FIRST, method ASC NULLS FIRST,
                      status ASC NULLS FIRST, level ASC NULLS FIRST, firstName ASC NULLS FIRST,
                      lastName ASC NULLS FIRST, gender ASC NULLS FIRST, location ASC NULLS FIRST,
                      registration ASC NULLS FIRST, userAgent ASC NULLS FIRST, artist ASC NULLS FIRST,
                      song ASC NULLS FIRST, length ASC NULLS FIRST, log_file ASC NULLS FIRST) AS rn
    FROM listen_events WHERE page = 'NextSong' AND TRY_CAST(userId AS BIGINT) IS NOT NULL)
  WHERE rn = 1
)
