WITH counted AS (
  SELECT CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start, artist, song, count(*) AS plays
  FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL)
  GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist, song) AS rank FROM counted
)
SELECT r.week_start, r.rank, r.artist, r.song, r.plays, b.rank AS previous_rank
FROM ranked r LEFT JOIN ranked b ON b.week_start + 7 = r.week_start AND b.artist = r.artist AND b.song = r.song
WHERE r.rank <= 10
