-- Own steps per explorer block, without validation and fee calls, against the explorer.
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
),
children AS (
    SELECT array_to_string(path[1:len(path) - 1], '_') AS parent_id, sum(steps) AS children_steps
    FROM prepared
    WHERE len(path) >= 3 AND path[len(path)] NOT IN ('v', 'f')
    GROUP BY 1
),
exclusive AS (
    SELECT p.trace_id, p.block_number, p.tx_hash, p.trace_type, p.caller, p.contract, p."function", p.steps,
           CAST(p.steps - coalesce(c.children_steps, 0) AS BIGINT) AS individual_steps
    FROM prepared p LEFT JOIN children c ON c.parent_id = p.trace_id
),
ours AS (
    SELECT block_number, CAST(sum(individual_steps) AS BIGINT) AS actual FROM exclusive
    WHERE NOT contains(trace_id, 'v') AND NOT contains(trace_id, 'f') GROUP BY 1
)
SELECT e.block_number, e.steps AS expected, o.actual, o.actual - e.steps AS difference,
       coalesce(o.actual = e.steps, false) AS matches
FROM explorer_steps e LEFT JOIN ours o ON o.block_number = e.block_number
