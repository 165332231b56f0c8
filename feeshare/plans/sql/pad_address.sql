-- Padded lookup key of every canonical contract address.
-- DuckDB; the input tables are views named after them.
WITH a AS (SELECT DISTINCT CASE WHEN regexp_full_match(lower(regexp_replace(contract, '^\s+|\s+$', '', 'g')), '0x[0-9a-f]{1,64}') THEN '0x' || coalesce(nullif(ltrim(substr(lower(regexp_replace(contract, '^\s+|\s+$', '', 'g')), 3), '0'), ''), '0') END AS address FROM traces)
SELECT address, CASE WHEN length(address) - 2 <= 64 THEN '0x' || lpad(substr(address, 3), 64, '0') END AS padded
FROM a WHERE address IS NOT NULL
