SELECT DISTINCT title FROM movies WHERE movie_id IN (SELECT movie_id FROM rated)
