session_item_song AS (
  SELECT sessionId, itemInSession, artist, song, CAST(length AS FLOAT) AS length FROM (
    SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY log_file DESC NULLS LAST, ts DESC NULLS LAST, artist DESC NULLS LAST, firstName DESC NULLS LAST, gender DESC NULLS LAST, itemInSession DESC NULLS LAST, lastName DESC NULLS LAST, length DESC NULLS LAST, level DESC NULLS LAST, location DESC NULLS LAST, sessionId DESC NULLS LAST, song DESC NULLS LAST, userId DESC NULLS LAST) AS rn
    FROM listen_events WHERE artist IS NOT NULL AND sessionId IS NOT NULL AND itemInSession IS NOT NULL)
  WHERE rn = 1
)
