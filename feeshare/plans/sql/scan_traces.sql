-- Calls of the main chain, with the nested step count unnested.
-- DuckDB; the input tables are views named after them.
WITH scanned AS (
    SELECT block_number, trace_id, tx_hash, trace_type, caller, contract, "function",
           execution_resources.n_steps AS steps
    FROM traces WHERE chain_id = 'mainnet'
)
SELECT * FROM scanned
