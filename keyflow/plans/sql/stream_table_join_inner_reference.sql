WITH rec AS (SELECT DISTINCT * FROM alphabet_log WHERE "key" IS NOT NULL),
a AS (SELECT * FROM rec WHERE topic = 'alphabet_abbreviations' AND "value" IS NOT NULL),
d AS (SELECT * FROM rec WHERE topic = 'alphabet_descriptions'),
cand AS (
  SELECT a."key", a."value" AS abbreviation, a."timestamp" AS abbreviation_ts, a."partition" AS ap, a."offset" AS abbreviation_offset,
         d."value" AS description,
         row_number() OVER (PARTITION BY a."partition", a."offset"
                            ORDER BY d."timestamp" DESC NULLS LAST, d."partition" DESC NULLS LAST, d."offset" DESC NULLS LAST) AS rn
  FROM a LEFT JOIN d ON a."key" = d."key" AND d."timestamp" <= a."timestamp"
)
SELECT "key", abbreviation, description, abbreviation_ts, abbreviation_offset FROM cand WHERE rn = 1 AND description IS NOT NULL
