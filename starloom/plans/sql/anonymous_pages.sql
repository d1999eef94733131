SELECT page, count(*) AS events FROM (SELECT DISTINCT * FROM listen_events WHERE userId = '') GROUP BY page
