WITH likes AS (
    SELECT DISTINCT user_id, movie_id FROM rated
    WHERE stars >= 4.0 AND NOT isnan(stars) AND movie_id IN (SELECT movie_id FROM movies)
), fans AS (
    SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS "both"
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL
), alike AS (
    SELECT p.*, p."both" / (f.n + o.n - p."both") AS similarity
    FROM pairs p JOIN fans f ON f.movie_id = p.movie_id JOIN fans o ON o.movie_id = p.other_movie_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, "both" DESC, other_movie_id) AS rank FROM alike
)
SELECT movie_id, rank, other_movie_id, "both", similarity FROM ranked WHERE rank <= 10
