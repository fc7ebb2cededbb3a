WITH e AS (
    SELECT unnest(from_json(content, '["JSON"]')) AS j FROM view_files
    WHERE json_valid(content) AND json_type(content::JSON) = 'ARRAY'
), c AS (
    SELECT j ->> '$.client_id' AS client_id, j ->> '$.url.topic' AS topic, j ->> '$.url.page' AS page,
           epoch_ms(try_strptime(j ->> '$.timestamp', '%Y-%m-%dT%H:%M:%S')) AS batch_ts
    FROM e
    WHERE json_type(j, '$.client_id') = 'VARCHAR' AND json_type(j, '$.url.topic') = 'VARCHAR'
      AND json_type(j, '$.url.page') = 'VARCHAR' AND json_type(j, '$.timestamp') = 'VARCHAR'
      AND regexp_full_match(j ->> '$.timestamp', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
)
SELECT client_id, batch_ts, topic, page, count(*) AS visits FROM c WHERE batch_ts IS NOT NULL
GROUP BY client_id, batch_ts, topic, page
