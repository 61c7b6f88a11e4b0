SELECT movie_id, nullif(COLUMNS(* EXCLUDE (movie_id, listed_at)), ''), listed_at FROM movies
