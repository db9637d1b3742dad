WITH rec AS (SELECT DISTINCT "partition", "offset", "value" FROM order_log)
SELECT "partition", "offset", CAST(octet_length(encode("value")) AS INTEGER) AS value_bytes,
       coalesce(octet_length(encode("value")) <= 1000, true) AS writable
FROM rec
