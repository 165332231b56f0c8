-- One row per transaction and builtin counter.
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
SELECT block_number, tx_hash, builtin, count FROM flat
