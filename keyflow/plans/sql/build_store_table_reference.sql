WITH rec AS (
  SELECT DISTINCT * FROM store_log WHERE "key" IS NOT NULL
), parsed AS (
  SELECT *, CASE WHEN "value" IS NOT NULL AND json_valid("value") THEN "value"::JSON END AS j FROM rec
), kept AS (
  SELECT * FROM parsed
  WHERE "value" IS NULL OR (
    json_type(j) = 'OBJECT'
    AND coalesce(json_type(j, '$.locationId') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(j, '$.contactNum') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(j, '$.address') IN ('OBJECT', 'NULL'), true)
    AND coalesce(json_type(j, '$.address.addressLine1') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(j, '$.address.addressLine2') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(j, '$.address.city') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(j, '$.address.state') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(j, '$.address.zip') IN ('VARCHAR', 'NULL'), true))
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM kept
)
SELECT "key" AS locationId,
  json_extract_string(j, '$.address.addressLine1') AS addressLine1,
  json_extract_string(j, '$.address.addressLine2') AS addressLine2,
  json_extract_string(j, '$.address.city') AS city,
  json_extract_string(j, '$.address.state') AS state,
  json_extract_string(j, '$.address.zip') AS zip,
  json_extract_string(j, '$.contactNum') AS contactNum,
  "partition", "offset"
FROM ranked WHERE rn = 1 AND "value" IS NOT NULL
