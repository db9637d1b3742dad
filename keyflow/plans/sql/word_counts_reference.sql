WITH rec AS (SELECT DISTINCT * FROM word_log WHERE "key" IS NOT NULL AND "value" IS NOT NULL)
SELECT "key", count(*) AS "count" FROM rec GROUP BY "key"
