WITH rec AS (
  SELECT DISTINCT * FROM greeting_log WHERE topic IN ('greetings', 'greetings_spanish')
), parsed AS (
  SELECT *, CASE WHEN "value" IS NOT NULL AND json_valid("value") THEN "value"::JSON END AS j FROM rec
)
SELECT topic, "partition", "offset", "key",
  upper(replace(json_extract_string(j, '$.message'), 'ß', 'ss')) AS message,
  CAST(json_extract_string(j, '$.timeStamp') AS TIMESTAMP) AS "timeStamp"
FROM parsed
WHERE json_type(j) = 'OBJECT'
  AND coalesce(json_type(j, '$.message') IN ('VARCHAR', 'NULL'), true)
  AND (json_type(j, '$.timeStamp') IS NULL OR json_type(j, '$.timeStamp') = 'NULL'
       OR (json_type(j, '$.timeStamp') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(j, '$.timeStamp'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
           AND TRY_CAST(json_extract_string(j, '$.timeStamp') AS TIMESTAMP) IS NOT NULL))
