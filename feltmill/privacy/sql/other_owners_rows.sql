-- The converted rows of the owners whom no request names.
SELECT * FROM player_hands ANTI JOIN export_requests USING (owner_name)
