WITH rec AS (SELECT DISTINCT * FROM word_log WHERE "key" IS NOT NULL AND "value" IS NOT NULL)
SELECT "partition", "offset", "key",
  count(*) OVER (PARTITION BY "key" ORDER BY "timestamp", "partition", "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM rec
