SELECT DISTINCT page FROM listen_events WHERE page IS NOT NULL ORDER BY page
