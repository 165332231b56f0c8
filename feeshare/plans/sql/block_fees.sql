-- Exact fee sum per block over distinct main-chain transactions.
-- DuckDB; the input tables are views named after them.
WITH transactions AS (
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
)
SELECT block_number, block_fee FROM fees
