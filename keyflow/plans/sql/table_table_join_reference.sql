WITH rec AS (SELECT DISTINCT * FROM alphabet_log WHERE "key" IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic, "key" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn FROM rec),
latest AS (SELECT * FROM ranked WHERE rn = 1 AND "value" IS NOT NULL)
SELECT a."key", a."value" AS abbreviation, d."value" AS description
FROM latest a JOIN latest d ON a."key" = d."key"
WHERE a.topic = 'alphabet_abbreviations' AND d.topic = 'alphabet_descriptions'
