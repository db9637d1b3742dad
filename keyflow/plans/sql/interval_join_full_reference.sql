WITH rec AS (SELECT DISTINCT * FROM alphabet_log WHERE "key" IS NOT NULL AND "value" IS NOT NULL),
a AS (SELECT * FROM rec WHERE topic = 'alphabet_abbreviations'),
d AS (SELECT * FROM rec WHERE topic = 'alphabet_descriptions')
SELECT coalesce(a."key", d."key") AS "key", a."value" AS abbreviation, d."value" AS description, a."timestamp" AS abbreviation_ts,
       d."timestamp" AS description_ts, a."offset" AS abbreviation_offset, d."offset" AS description_offset
FROM a FULL JOIN d ON a."key" = d."key" AND abs(epoch_ms(a."timestamp") - epoch_ms(d."timestamp")) < 5000
