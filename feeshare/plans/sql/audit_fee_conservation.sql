-- Attributed against collected fees within 10^8 wei.
-- Continues shared/attribution.sql
c AS (SELECT CAST(sum(block_fee) AS DECIMAL(38, 0)) AS collected FROM fees),
a AS (
    SELECT CAST(coalesce(sum(l1_fee_per_contract_per_block), 0) + coalesce(sum(l2_fee_per_contract_per_block), 0) AS DECIMAL(38, 0)) AS attributed
    FROM cells
)
SELECT collected, attributed, CAST(attributed - coalesce(collected, 0) AS DECIMAL(38, 0)) AS difference,
       coalesce(abs(attributed - coalesce(collected, 0)) <= 100000000, false) AS passed
FROM c, a
