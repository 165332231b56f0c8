-- Every paid fee, split as its block's, with the payer.
-- Continues shared/attribution.sql
payers AS (
    SELECT tx_hash,
           coalesce(min(CASE WHEN len(path) = 3 AND path[3] = 'f' AND regexp_full_match(lower(trim(caller)), '0x[0-9a-f]{1,64}')
                             THEN '0x' || coalesce(nullif(ltrim(substr(lower(trim(caller)), 3), '0'), ''), '0') END),
                    min(CASE WHEN len(path) = 2 THEN contract END)) AS payer
    FROM prepared GROUP BY tx_hash
),
blocks_gas AS (SELECT DISTINCT block_number, g1, g2 FROM priced WHERE g1 + g2 <> 0),
paid AS (
    SELECT t.block_number, t.tx_hash, p.payer, t.actual_fee AS fee,
           (2 * CAST(t.actual_fee AS HUGEINT) * g2 + g1 + g2) // (2 * (g1 + g2)) AS l2_fee
    FROM transactions t LEFT JOIN blocks_gas b USING (block_number) LEFT JOIN payers p USING (tx_hash)
    WHERE t.actual_fee <> 0
)
SELECT block_number, tx_hash, payer, fee, CAST(fee - l2_fee AS DECIMAL(38, 0)) AS l1_fee, CAST(l2_fee AS DECIMAL(38, 0)) AS l2_fee FROM paid
