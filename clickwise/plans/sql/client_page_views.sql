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
), windowed AS (
    SELECT msg_partition, msg_offset, client_id, ts_ms, topic, page,
           CAST(floor(ts_ms / 60000.0) AS BIGINT) * 60000 AS window_start FROM clicks
    UNION ALL
    SELECT msg_partition, msg_offset, client_id, ts_ms, topic, page,
           CAST(floor(ts_ms / 60000.0) AS BIGINT) * 60000 - 60000 AS window_start FROM clicks
), keys AS (
    SELECT window_start, min(ts_ms) AS batch_ts FROM windowed GROUP BY window_start
), views AS (
    SELECT w.window_start, k.batch_ts, w.client_id, w.topic, w.page, count(*) AS visits
    FROM windowed w JOIN keys k USING (window_start)
    GROUP BY w.window_start, k.batch_ts, w.client_id, w.topic, w.page
), uniques AS (
    SELECT window_start, batch_ts, topic, page, count(*) AS visits
    FROM views GROUP BY window_start, batch_ts, topic, page
)
SELECT window_start, batch_ts, client_id, topic, page, visits FROM views
