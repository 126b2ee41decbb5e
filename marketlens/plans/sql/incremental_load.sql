-- Latest value of every series and date over all observation payloads.
WITH p AS (SELECT batch_id, any_value(fetch_datetime) AS fetch_datetime, any_value(identifier) AS identifier, any_value(payload) AS payload
           FROM landed_payloads WHERE kind = 'series_observations' GROUP BY batch_id),
a AS (SELECT *, from_json(json_extract(payload::JSON, '$.observations'), '["json"]') AS arr FROM p
      WHERE json_valid(payload) AND json_type(payload::JSON, '$.error_code') IS NULL AND json_type(payload::JSON, '$.observations') = 'ARRAY'),
e AS (SELECT batch_id, fetch_datetime, identifier AS series_id, unnest(arr) AS o, generate_subscripts(arr, 1) - 1 AS seq FROM a),
t AS (
  SELECT series_id, batch_id, fetch_datetime, seq,
         CASE WHEN json_type(o, '$.date') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.date'), '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(json_extract_string(o, '$.date'), '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN json_type(o, '$.value') NOT IN ('OBJECT', 'ARRAY', 'NULL')
                   AND regexp_full_match(trim(json_extract_string(o, '$.value')), '[+-]?(\d+(\.\d*)?|\.\d+)')
              THEN CAST(trim(json_extract_string(o, '$.value')) AS DOUBLE) END AS value
  FROM e
)
SELECT series_id, date, value, batch_id, fetch_datetime FROM t WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetch_datetime DESC, batch_id DESC, seq DESC) = 1
