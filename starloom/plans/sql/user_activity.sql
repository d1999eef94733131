SELECT ts, firstName, lastName, page, level, song FROM listen_events WHERE userId = '26'
