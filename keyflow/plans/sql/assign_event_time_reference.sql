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
), raw AS (
  SELECT *, epoch_ms(orderedDateTime) + 6 * 3600000 AS raw_ms FROM good
), timed AS (
  SELECT *,
    coalesce(raw_ms, max(raw_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS event_ms,
    max(raw_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
  FROM raw
), tagged AS (
  SELECT *, event_ms - (event_ms % 30000) AS wstart_ms,
    CASE WHEN event_ms IS NULL THEN 'no_time'
         WHEN stream_ms >= event_ms - (event_ms % 30000) + 30000 + 15000 THEN 'dropped'
         WHEN stream_ms >= event_ms - (event_ms % 30000) + 30000 THEN 'in_grace'
         ELSE 'on_time' END AS tag
  FROM timed
)
SELECT "partition", "offset", make_timestamp(event_ms * 1000) AS event_time,
       make_timestamp(stream_ms * 1000) AS stream_time
FROM tagged
