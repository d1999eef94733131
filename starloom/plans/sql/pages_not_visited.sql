SELECT DISTINCT page FROM listen_events
WHERE page IS NOT NULL AND page NOT IN (SELECT page FROM listen_events WHERE userId = '' AND page IS NOT NULL)
