SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM (
  SELECT *, TRY_CAST(userId AS BIGINT) AS user_id,
         row_number() OVER (PARTITION BY TRY_CAST(userId AS BIGINT)
           ORDER BY ts DESC NULLS LAST, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST,
                    userId DESC NULLS LAST, page DESC NULLS LAST, auth DESC NULLS LAST, method DESC NULLS LAST,
                    status DESC NULLS LAST, level DESC NULLS LAST, firstName DESC NULLS LAST,
                    lastName DESC NULLS LAST, gender DESC NULLS LAST, location DESC NULLS LAST,
                    registration DESC NULLS LAST, userAgent DESC NULLS LAST, artist DESC NULLS LAST,
                    song DESC NULLS LAST, length DESC NULLS LAST, log_file DESC NULLS LAST) AS rn
  FROM listen_events WHERE page = 'NextSong' AND TRY_CAST(userId AS BIGINT) IS NOT NULL)
WHERE rn = 1
