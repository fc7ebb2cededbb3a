WITH parts AS (
    SELECT string_split(line, ',') AS f FROM scoring_lines
)
SELECT try_cast(trim(f[1], E' \t\r\n\f\x0B') AS INTEGER) AS user_id,
       try_cast(trim(f[2], E' \t\r\n\f\x0B') AS INTEGER) AS item_id
FROM parts
WHERE len(f) >= 2
  AND regexp_full_match(f[1], '\s*[+-]?[0-9]+\s*') AND regexp_full_match(f[2], '\s*[+-]?[0-9]+\s*')
  AND try_cast(trim(f[1], E' \t\r\n\f\x0B') AS INTEGER) IS NOT NULL
  AND try_cast(trim(f[2], E' \t\r\n\f\x0B') AS INTEGER) IS NOT NULL
