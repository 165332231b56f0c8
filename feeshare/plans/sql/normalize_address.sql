-- Canonical form of every distinct contract or caller spelling.
-- DuckDB; the input tables are views named after them.
WITH raw AS (SELECT contract AS raw FROM traces UNION SELECT caller FROM traces)
SELECT raw, CASE WHEN regexp_full_match(lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')), '0x[0-9a-f]{1,64}') THEN '0x' || coalesce(nullif(ltrim(substr(lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')), 3), '0'), ''), '0') END AS address FROM raw WHERE raw IS NOT NULL
