WITH actors AS (
    SELECT person_id FROM people WHERE list_contains(labels, 'Actor')
), directors AS (
    SELECT person_id FROM people WHERE list_contains(labels, 'Director')
), a_edges AS (
    SELECT e.person_id AS actor_id, e.movie_id FROM acts_in e
    WHERE e.person_id IN (SELECT person_id FROM actors) AND e.movie_id IN (SELECT movie_id FROM movies)
), d_edges AS (
    SELECT e.person_id AS director_id, e.movie_id FROM directed e
    WHERE e.person_id IN (SELECT person_id FROM directors) AND e.movie_id IN (SELECT movie_id FROM movies)
), r_edges AS (
    SELECT user_id, movie_id, stars FROM rated WHERE movie_id IN (SELECT movie_id FROM movies)
), a_distinct AS (
    SELECT DISTINCT actor_id, movie_id FROM a_edges
), costars AS (
    SELECT a.actor_id, b.actor_id AS costar_id, count(*) AS shared_movies
    FROM a_distinct a JOIN a_distinct b ON a.movie_id = b.movie_id AND a.actor_id <> b.actor_id
    GROUP BY a.actor_id, b.actor_id HAVING count(*) > 3
), high AS (
    SELECT movie_id, count(*) AS r_n FROM r_edges WHERE stars > 4.0 GROUP BY movie_id
), costar_movies AS (
    SELECT c.actor_id, e.movie_id, sum(e.e_n * h.r_n) AS n_paths
    FROM costars c
    JOIN (SELECT actor_id, movie_id, count(*) AS e_n FROM a_edges GROUP BY actor_id, movie_id) e
      ON e.actor_id = c.costar_id
    JOIN high h ON h.movie_id = e.movie_id
    WHERE NOT EXISTS (SELECT 1 FROM a_distinct o WHERE o.actor_id = c.actor_id AND o.movie_id = e.movie_id)
    GROUP BY c.actor_id, e.movie_id
)
SELECT DISTINCT c.actor_id, r.user_id
FROM costar_movies c JOIN r_edges r ON r.movie_id = c.movie_id AND r.stars > 4.0
WHERE NOT EXISTS (
    SELECT 1 FROM a_distinct o JOIN r_edges r2 ON r2.movie_id = o.movie_id
    WHERE o.actor_id = c.actor_id AND r2.user_id = r.user_id)
