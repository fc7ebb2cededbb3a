SELECT value, count(*) AS copies, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM view_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
