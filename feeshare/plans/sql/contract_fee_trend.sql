-- Each contract's fee by month beside that of the month before.
-- Continues shared/attribution.sql
monthly AS (
    SELECT CAST(date_trunc('month', b.block_time AT TIME ZONE 'UTC') AS DATE) AS month, c.contract,
           sum(coalesce(l1_fee_per_contract_per_block, 0) + coalesce(l2_fee_per_contract_per_block, 0)) / 1e18 AS fee
    FROM cells c JOIN blocks b USING (block_number)
    WHERE l1_fee_per_contract_per_block IS NOT NULL OR l2_fee_per_contract_per_block IS NOT NULL
    GROUP BY ALL
),
shown AS (
    SELECT month, contract FROM monthly
    UNION
    SELECT CAST(month + INTERVAL 1 MONTH AS DATE), contract FROM monthly WHERE month < (SELECT max(month) FROM monthly)
),
sides AS (
    SELECT s.month, s.contract, coalesce(n.fee, 0) AS fee_eth, coalesce(p.fee, 0) AS previous_fee_eth
    FROM shown s
    LEFT JOIN monthly n ON n.month = s.month AND n.contract IS NOT DISTINCT FROM s.contract
    LEFT JOIN monthly p ON p.month = s.month - INTERVAL 1 MONTH AND p.contract IS NOT DISTINCT FROM s.contract
)
SELECT month, contract, fee_eth, previous_fee_eth, fee_eth - previous_fee_eth AS change_eth,
       (fee_eth - previous_fee_eth) / nullif(previous_fee_eth, 0) AS change_ratio
FROM sides
