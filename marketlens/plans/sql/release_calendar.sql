-- Distinct release dates per release.
WITH p AS (SELECT batch_id, any_value(fetch_datetime) AS fetch_datetime, any_value(kind) AS kind, any_value(identifier) AS identifier,
         any_value(vs_currency) AS vs_currency, any_value(payload) AS payload
  FROM landed_payloads WHERE kind = 'release_dates' GROUP BY batch_id),
e AS (SELECT unnest(from_json(json_extract(payload::JSON, '$.release_dates'), '["json"]')) AS e
      FROM p WHERE json_valid(payload) AND json_type(payload::JSON, '$.release_dates') = 'ARRAY')
SELECT DISTINCT CASE WHEN json_type(e, '$.release_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(e, '$.release_id') AS BIGINT) END AS release_id,
       CASE WHEN regexp_full_match(CASE WHEN json_type(e, '$.date') = 'VARCHAR' THEN json_extract_string(e, '$.date') END, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(CASE WHEN json_type(e, '$.date') = 'VARCHAR' THEN json_extract_string(e, '$.date') END, '%Y-%m-%d') AS DATE) END AS date FROM e WHERE CASE WHEN regexp_full_match(CASE WHEN json_type(e, '$.date') = 'VARCHAR' THEN json_extract_string(e, '$.date') END, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(CASE WHEN json_type(e, '$.date') = 'VARCHAR' THEN json_extract_string(e, '$.date') END, '%Y-%m-%d') AS DATE) END IS NOT NULL
