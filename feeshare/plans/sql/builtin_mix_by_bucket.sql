-- Use and gas of each builtin per 1000-block bucket.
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
)
SELECT CAST(floor((block_number - 1) / 1000) AS BIGINT) AS bucket, builtin, count(*) AS transactions,
       CAST(sum(count) AS BIGINT) AS total_count,
       CAST(CASE builtin
        WHEN 'pedersen_builtin' THEN 0.32 WHEN 'range_check_builtin' THEN 0.16
        WHEN 'bitwise_builtin' THEN 0.64 WHEN 'poseidon_builtin' THEN 0.32
        WHEN 'ecdsa_builtin' THEN 20.48 WHEN 'ec_op_builtin' THEN 10.24
        WHEN 'keccak_builtin' THEN 20.48 END * sum(count) AS DECIMAL(38, 2)) AS gas
FROM flat GROUP BY 1, 2
