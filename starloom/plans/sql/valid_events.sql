SELECT * FROM listen_events WHERE userId IS NOT NULL AND userId <> '' AND sessionId IS NOT NULL
