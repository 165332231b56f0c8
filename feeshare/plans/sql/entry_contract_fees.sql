-- Computation fees credited to the contracts that users call directly.
-- Continues shared/attribution.sql
prices AS (
    SELECT DISTINCT block_number, CAST(block_fee AS DOUBLE) * fee_proportion_per_block_steps / steps_per_block / 1e18 AS eth_per_step
    FROM resource_shares WHERE steps_per_block <> 0
),
calls AS (
    SELECT e.*, p.eth_per_step, array_to_string(string_split(trace_id, '_')[1:3], '_') AS entry
    FROM exclusive e JOIN prices p USING (block_number) WHERE p.eth_per_step IS NOT NULL
)
SELECT x.contract, count(DISTINCT array_to_string(string_split(c.trace_id, '_')[1:2], '_')) AS transactions,
       count(*) AS calls, sum(c.individual_steps * c.eth_per_step) AS l2_fee_eth
FROM calls c LEFT JOIN exclusive x ON x.trace_id = c.entry
GROUP BY x.contract
