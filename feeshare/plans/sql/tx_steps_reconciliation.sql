-- Reported against traced steps per transaction.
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
transactions AS (
    SELECT DISTINCT ON (block_number, tx_hash) block_number, tx_hash, tx_type, actual_fee,
           execution_resources.n_steps AS n_steps,
           execution_resources.builtin_instance_counter AS builtins
    FROM txs WHERE chain_id = 'mainnet'
),
traced AS (
    SELECT tx_hash, CAST(sum(steps) FILTER (WHERE len(path) = 2 OR (len(path) = 3 AND path[3] IN ('v', 'f'))) AS BIGINT) AS traced,
           min(block_number) AS t_block
    FROM prepared GROUP BY tx_hash
)
SELECT coalesce(r.tx_hash, t.tx_hash) AS tx_hash, coalesce(r.block_number, t.t_block) AS block_number,
       r.n_steps AS reported, t.traced, t.traced - r.n_steps AS difference, coalesce(t.traced = r.n_steps, false) AS matches
FROM transactions r FULL OUTER JOIN traced t ON r.tx_hash = t.tx_hash
