WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM order_log
), parsed AS (
  SELECT *, CASE WHEN "value" IS NOT NULL AND json_valid("value") THEN "value"::JSON END AS j FROM rec
), checked AS (
  SELECT *,
    json_type(j) = 'OBJECT'
    AND coalesce(json_type(j, '$.orderId') IN ('UBIGINT', 'BIGINT'), false)
    AND TRY_CAST(json_extract_string(j, '$.orderId') AS INTEGER) IS NOT NULL
    AND coalesce(json_type(j, '$.locationId') = 'VARCHAR', false)
    AND coalesce(json_type(j, '$.finalAmount') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false)
    AND coalesce(json_type(j, '$.orderType') = 'VARCHAR', false)
    AND coalesce(json_extract_string(j, '$.orderType') IN ('GENERAL', 'RESTAURANT'), false)
    AND (json_type(j, '$.orderLineItems') IS NULL OR json_type(j, '$.orderLineItems') = 'NULL'
         OR (json_type(j, '$.orderLineItems') = 'ARRAY' AND coalesce(list_bool_and(list_transform(
               json_extract(j, '$.orderLineItems[*]'),
               lambda x: json_type(x) = 'OBJECT'
                    AND coalesce(json_type(x, '$.item') IN ('VARCHAR', 'NULL'), true)
                    AND coalesce(json_type(x, '$.count') = 'NULL'
                                 OR (json_type(x, '$.count') IN ('UBIGINT', 'BIGINT')
                                     AND TRY_CAST(json_extract_string(x, '$.count') AS INTEGER) IS NOT NULL), true)
                    AND coalesce(json_type(x, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), true))), true)))
    AND (json_type(j, '$.orderedDateTime') IS NULL OR json_type(j, '$.orderedDateTime') = 'NULL'
         OR (json_type(j, '$.orderedDateTime') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(j, '$.orderedDateTime'),
                                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
             AND TRY_CAST(json_extract_string(j, '$.orderedDateTime') AS TIMESTAMP) IS NOT NULL))
    AS is_good
  FROM parsed
), good AS (
  SELECT "partition", "offset", "timestamp", "key", "value",
         CAST(json_extract_string(j, '$.orderId') AS INTEGER) AS orderId,
         json_extract_string(j, '$.locationId') AS locationId,
         CAST(json_extract_string(j, '$.finalAmount') AS DECIMAL(18, 2)) AS finalAmount,
         json_extract_string(j, '$.orderType') AS orderType,
         CAST(json_extract_string(j, '$.orderedDateTime') AS TIMESTAMP) AS orderedDateTime
  FROM checked WHERE coalesce(is_good, false)
), srec AS (
  SELECT DISTINCT * FROM store_log WHERE "key" IS NOT NULL
), sparsed AS (
  SELECT *, CASE WHEN "value" IS NOT NULL AND json_valid("value") THEN "value"::JSON END AS j FROM srec
), kept AS (
  SELECT * FROM sparsed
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
), cand AS (
  SELECT o."partition", o."offset", o.locationId, o.finalAmount, s."value" AS svalue, s.j AS sj,
         row_number() OVER (PARTITION BY o."partition", o."offset"
                            ORDER BY s."timestamp" DESC NULLS LAST, s."partition" DESC NULLS LAST, s."offset" DESC NULLS LAST) AS rn
  FROM good o LEFT JOIN kept s ON s."key" = o.locationId AND s."timestamp" <= o."timestamp"
)
SELECT "partition", "offset", locationId, finalAmount,
  CASE WHEN svalue IS NOT NULL THEN json_extract_string(sj, '$.address.city') END AS city,
  CASE WHEN svalue IS NOT NULL THEN json_extract_string(sj, '$.address.zip') END AS zip,
  CASE WHEN svalue IS NOT NULL THEN json_extract_string(sj, '$.contactNum') END AS contactNum
FROM cand WHERE rn = 1
