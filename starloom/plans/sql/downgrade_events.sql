SELECT userId, firstName, lastName, level, ts, sessionId FROM listen_events WHERE page = 'Submit Downgrade'
