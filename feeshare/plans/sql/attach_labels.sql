-- The ranking with each contract's name, 0 when it has none.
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
step_totals AS (
    SELECT block_number, contract, CAST(sum(individual_steps) AS BIGINT) AS steps_per_contract
    FROM exclusive GROUP BY 1, 2
),
merged AS (
    SELECT coalesce(s.block_number, c.block_number) AS block_number, coalesce(s.contract, c.contract) AS contract,
           coalesce(s.steps_per_contract, 0) AS steps_per_contract,
           coalesce(c.updates_per_block, 0) AS diffs_per_contract
    FROM step_totals s FULL OUTER JOIN counts c
      ON s.block_number = c.block_number AND s.contract IS NOT DISTINCT FROM c.contract
),
transactions AS (
    SELECT DISTINCT ON (block_number, tx_hash) block_number, tx_hash, tx_type, actual_fee,
           execution_resources.n_steps AS n_steps,
           execution_resources.builtin_instance_counter AS builtins
    FROM txs WHERE chain_id = 'mainnet'
),
flat AS (
    SELECT block_number, tx_hash, unnest(map_keys(builtins)) AS builtin,
           CAST(unnest(map_values(builtins)) AS BIGINT) AS count
    FROM transactions
),
gas AS (
    SELECT block_number, CAST(sum(CASE builtin
        WHEN 'pedersen_builtin' THEN 0.32 WHEN 'range_check_builtin' THEN 0.16
        WHEN 'bitwise_builtin' THEN 0.64 WHEN 'poseidon_builtin' THEN 0.32
        WHEN 'ecdsa_builtin' THEN 20.48 WHEN 'ec_op_builtin' THEN 10.24
        WHEN 'keccak_builtin' THEN 20.48 END * count) AS DECIMAL(38, 2)) AS builtin_gas
    FROM flat GROUP BY block_number
),
fees AS (
    SELECT block_number, CAST(sum(actual_fee) AS DECIMAL(38, 0)) AS block_fee
    FROM transactions GROUP BY block_number
),
block_usage AS (
    SELECT m.block_number, m.contract, m.steps_per_contract, m.diffs_per_contract,
           CAST(sum(m.steps_per_contract) OVER w AS BIGINT) AS steps_per_block,
           CAST(sum(m.diffs_per_contract) OVER w AS BIGINT) AS diffs_per_block,
           CAST(count(*) FILTER (WHERE m.diffs_per_contract <> 0) OVER w AS BIGINT) AS contracts_per_block,
           f.block_fee
    FROM merged m JOIN fees f ON f.block_number = m.block_number
    WINDOW w AS (PARTITION BY m.block_number)
),
resource_shares AS (
    SELECT u.*, g.builtin_gas,
           CASE WHEN g.builtin_gas IS NOT NULL
                 AND (g.builtin_gas + 0.01 * u.steps_per_block + 1024 * (u.diffs_per_block + u.contracts_per_block)) <> 0
                THEN CAST(g.builtin_gas + 0.01 * u.steps_per_block AS DOUBLE)
                   / CAST(g.builtin_gas + 0.01 * u.steps_per_block + 1024 * (u.diffs_per_block + u.contracts_per_block) AS DOUBLE)
           END AS fee_proportion_per_block_steps,
           CASE WHEN g.builtin_gas IS NOT NULL
                 AND (g.builtin_gas + 0.01 * u.steps_per_block + 1024 * (u.diffs_per_block + u.contracts_per_block)) <> 0
                THEN CAST(1024 * (u.diffs_per_block + u.contracts_per_block) AS DOUBLE)
                   / CAST(g.builtin_gas + 0.01 * u.steps_per_block + 1024 * (u.diffs_per_block + u.contracts_per_block) AS DOUBLE)
           END AS fee_proportion_per_block_diffs
    FROM block_usage u JOIN gas g ON g.block_number = u.block_number
),
contract_shares AS (
    SELECT *,
           CASE WHEN steps_per_block <> 0
                THEN fee_proportion_per_block_steps * CAST(steps_per_contract AS DOUBLE) / CAST(steps_per_block AS DOUBLE)
           END AS fee_proportion_per_contract_steps,
           CASE WHEN diffs_per_contract = 0 THEN 0.0
                ELSE fee_proportion_per_block_diffs * CAST(diffs_per_contract + 1 AS DOUBLE)
                     / CAST(diffs_per_block + contracts_per_block AS DOUBLE)
           END AS fee_proportion_per_contract_diffs
    FROM resource_shares
),
cells AS (
    SELECT block_number, contract,
           CAST(round(fee_proportion_per_contract_diffs * CAST(block_fee AS DOUBLE), 0) AS DECIMAL(38, 0)) AS l1_fee_per_contract_per_block,
           CAST(round(fee_proportion_per_contract_steps * CAST(block_fee AS DOUBLE), 0) AS DECIMAL(38, 0)) AS l2_fee_per_contract_per_block
    FROM contract_shares
),
per_contract AS (
    SELECT contract,
           CAST(sum(l1_fee_per_contract_per_block) AS DECIMAL(38, 0)) AS l1_fee_per_contract,
           CAST(sum(l2_fee_per_contract_per_block) AS DECIMAL(38, 0)) AS l2_fee_per_contract
    FROM cells GROUP BY contract
),
eth AS (
    SELECT contract, CAST(l1_fee_per_contract AS DOUBLE) / 1e18 AS l1_fee_per_contract_eth,
           CAST(l2_fee_per_contract AS DOUBLE) / 1e18 AS l2_fee_per_contract_eth
    FROM per_contract
),
ranked AS (
    SELECT * FROM (
        SELECT CAST(row_number() OVER (ORDER BY l1_fee_per_contract_eth + l2_fee_per_contract_eth DESC NULLS LAST, contract ASC NULLS LAST) AS BIGINT) AS rank,
               contract, l1_fee_per_contract_eth, l2_fee_per_contract_eth,
               l1_fee_per_contract_eth + l2_fee_per_contract_eth AS fee_per_contract
        FROM eth
    ) WHERE rank <= 10000
),
candidates AS (
    SELECT rank AS position, contract, '0x' || lpad(substr(contract, 3), 64, '0') AS padded
    FROM ranked WHERE rank <= 1000
),
latest AS (
    SELECT * FROM (
        SELECT CASE WHEN regexp_full_match(lower(regexp_replace(address, '^\s+|\s+$', '', 'g')), '0x[0-9a-f]{1,64}') THEN '0x' || coalesce(nullif(ltrim(substr(lower(regexp_replace(address, '^\s+|\s+$', '', 'g')), 3), '0'), ''), '0') END AS contract, request_id, status_code, body
        FROM label_responses
    ) QUALIFY row_number() OVER (PARTITION BY contract ORDER BY request_id DESC) = 1
),
names AS (
    SELECT c.position, c.contract,
           CASE WHEN l.status_code = 200 THEN
                    CASE WHEN json_valid(l.body) AND json_type(l.body) = 'OBJECT' THEN json_extract_string(l.body, '$.name_tag') END
                WHEN l.status_code IS NOT NULL THEN 'ERROR' END AS names
    FROM candidates c LEFT JOIN latest l ON l.contract = c.contract
)
SELECT r.*, CASE WHEN n.contract IS NULL THEN '0' ELSE n.names END AS names
FROM ranked r LEFT JOIN names n ON n.contract = r.contract
