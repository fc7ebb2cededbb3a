WITH m AS (
    SELECT msg_partition, msg_offset, arrival_ts, value,
           CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
    FROM view_messages
), c AS (
    SELECT msg_partition, msg_offset, arrival_ts,
           j ->> '$.client_id' AS client_id, j ->> '$.url.topic' AS topic, j ->> '$.url.page' AS page,
           j ->> '$.timestamp' AS ts_text,
           json_type(j, '$.client_id') AS t_client, json_type(j, '$.url') AS t_url,
           json_type(j, '$.url.topic') AS t_topic, json_type(j, '$.url.page') AS t_page,
           json_type(j, '$.timestamp') AS t_ts
    FROM m
), clicks AS (
    SELECT msg_partition, msg_offset, client_id,
           epoch_ms(try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S')) AS ts_ms, topic, page, arrival_ts
    FROM c
    WHERE t_client = 'VARCHAR' AND t_url = 'OBJECT' AND t_topic = 'VARCHAR' AND t_page = 'VARCHAR'
      AND t_ts = 'VARCHAR'
      AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
      AND try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
), views AS (
    SELECT DISTINCT client_id, ts_ms, topic, page FROM clicks
), followed AS (
    SELECT *, lead(ts_ms) OVER w AS next_ts, lead(topic) OVER w AS t, lead(page) OVER w AS p
    FROM views WINDOW w AS (PARTITION BY client_id ORDER BY ts_ms, topic, page)
), moved AS (
    SELECT topic, page, CASE WHEN next_ts - ts_ms <= 1800000 THEN t END AS next_topic,
           CASE WHEN next_ts - ts_ms <= 1800000 THEN p END AS next_page, count(*) AS moves
    FROM followed GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY topic, page) AS share FROM moved
