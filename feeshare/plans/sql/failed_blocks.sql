-- Blocks of the state-update span without a valid state-update fetch.
-- DuckDB; the input tables are views named after them.
WITH parsed AS (
    SELECT fetch_id, block_number, fetched_at,
           CAST(json_extract(payload, '$.state_diff.storage_diffs') AS JSON[]) AS diffs
    FROM state_payloads
    WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
      AND json_type(payload, '$.state_diff.storage_diffs') = 'ARRAY'
),
valid AS (
    SELECT * FROM parsed
    WHERE coalesce(list_bool_and(list_transform(diffs, lambda d: coalesce(json_type(d, '$.address') = 'VARCHAR'
          AND json_type(d, '$.storage_entries') = 'ARRAY', false))), true)
),
span AS (SELECT min(block_number) AS lo, max(block_number) AS hi FROM state_payloads),
blocks AS (SELECT unnest(range(lo, hi + 1)) AS block_number, lo, hi FROM span),
per_block AS (
    SELECT s.block_number, bool_or(s.payload IS NOT NULL) AS fetched,
           bool_or(s.fetch_id IN (SELECT fetch_id FROM valid)) AS any_valid
    FROM state_payloads s GROUP BY s.block_number
)
SELECT b.block_number,
       CAST(b.lo + 100 * floor((b.block_number - b.lo) / 100) AS BIGINT) AS batch_start,
       CAST(least(b.lo + 100 * floor((b.block_number - b.lo) / 100) + 99, b.hi) AS BIGINT) AS batch_end,
       CASE WHEN p.block_number IS NULL THEN 'never_fetched' WHEN NOT p.fetched THEN 'fetch_failed' ELSE 'malformed' END AS reason
FROM blocks b LEFT JOIN per_block p ON p.block_number = b.block_number
WHERE p.block_number IS NULL OR NOT p.any_valid
