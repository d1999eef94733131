WITH {songplays_staged}
SELECT * FROM songplays_staged
