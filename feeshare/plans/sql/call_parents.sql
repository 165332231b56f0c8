-- Parent call of each prepared call, null for roots.
-- DuckDB; the input tables are views named after them.
WITH scanned AS (
    SELECT block_number, trace_id, tx_hash, trace_type, caller, contract, "function",
           execution_resources.n_steps AS steps
    FROM traces WHERE chain_id = 'mainnet'
),
distinct_rows AS (SELECT DISTINCT * FROM scanned),
bad_tx AS (
    SELECT DISTINCT array_to_string(string_split(trace_id, '_')[1:2], '_') AS tx
    FROM distinct_rows GROUP BY trace_id HAVING count(*) > 1
),
prepared AS (
    SELECT trace_id, block_number, string_split(trace_id, '_') AS path, tx_hash, trace_type, caller,
           CASE WHEN regexp_full_match(lower(regexp_replace(contract, '^\s+|\s+$', '', 'g')), '0x[0-9a-f]{1,64}') THEN '0x' || coalesce(nullif(ltrim(substr(lower(regexp_replace(contract, '^\s+|\s+$', '', 'g')), 3), '0'), ''), '0') END AS contract,
           "function", CAST(coalesce(steps, 0) AS BIGINT) AS steps
    FROM distinct_rows
    WHERE array_to_string(string_split(trace_id, '_')[1:2], '_') NOT IN (SELECT tx FROM bad_tx)
)
SELECT p.trace_id, p.block_number,
       CASE WHEN len(p.path) >= 3 AND p.path[len(p.path)] NOT IN ('v', 'f') AND q.trace_id IS NOT NULL
            THEN q.trace_id END AS parent_id
FROM prepared p
LEFT JOIN prepared q ON q.trace_id = array_to_string(p.path[1:len(p.path) - 1], '_')
                    AND len(p.path) >= 3 AND p.path[len(p.path)] NOT IN ('v', 'f')
