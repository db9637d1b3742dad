WITH rec AS (SELECT DISTINCT * FROM word_log WHERE "key" IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn FROM rec)
SELECT "key", "value", "partition", "offset" FROM ranked WHERE rn = 1 AND "value" IS NOT NULL
