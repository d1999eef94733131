WITH {user_session_playlist}
SELECT * FROM user_session_playlist
