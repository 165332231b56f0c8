-- Computation and storage activity per contract.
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
parsed AS (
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
chosen AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
entries AS (
    SELECT block_number, unnest(diffs) AS d FROM chosen
),
counts AS (
    SELECT block_number, CASE WHEN regexp_full_match(lower(regexp_replace(json_extract_string(d, '$.address'), '^\s+|\s+$', '', 'g')), '0x[0-9a-f]{1,64}') THEN '0x' || coalesce(nullif(ltrim(substr(lower(regexp_replace(json_extract_string(d, '$.address'), '^\s+|\s+$', '', 'g')), 3), '0'), ''), '0') END AS contract,
           CAST(sum(json_array_length(d, '$.storage_entries')) AS BIGINT) AS updates_per_block
    FROM entries GROUP BY 1, 2
    HAVING sum(json_array_length(d, '$.storage_entries')) > 0
),
calls AS (
    SELECT contract, count(*) AS calls, sum(individual_steps) AS own_steps, count(DISTINCT block_number) AS blocks_called,
           min(block_number) AS c_first, max(block_number) AS c_last
    FROM exclusive GROUP BY contract
),
writes AS (
    SELECT contract, count(DISTINCT block_number) AS blocks_written, sum(updates_per_block) AS storage_updates,
           min(block_number) AS w_first, max(block_number) AS w_last
    FROM counts GROUP BY contract
)
SELECT coalesce(c.contract, w.contract) AS contract,
       CAST(coalesce(c.calls, 0) AS BIGINT) AS calls, CAST(coalesce(c.own_steps, 0) AS BIGINT) AS own_steps,
       CAST(coalesce(c.blocks_called, 0) AS BIGINT) AS blocks_called, CAST(coalesce(w.blocks_written, 0) AS BIGINT) AS blocks_written,
       CAST(coalesce(w.storage_updates, 0) AS BIGINT) AS storage_updates,
       least(c.c_first, w.w_first) AS first_block, greatest(c.c_last, w.w_last) AS last_block
FROM calls c FULL OUTER JOIN writes w ON c.contract IS NOT DISTINCT FROM w.contract
