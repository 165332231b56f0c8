-- Repeated rows of the step, storage and usage tables.
-- Continues shared/attribution.sql
counted AS (
    SELECT 'steps' AS table_name, count(*) AS n FROM exclusive GROUP BY trace_id
    UNION ALL
    SELECT 'storage', count(*) FROM counts GROUP BY block_number, contract, updates_per_block
    UNION ALL
    SELECT 'final', count(*) FROM block_usage GROUP BY block_number, contract, steps_per_contract, diffs_per_contract,
           steps_per_block, diffs_per_block, contracts_per_block, block_fee
)
SELECT t.table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, count(*) FILTER (WHERE n > 1) AS repeated_keys,
       CAST(coalesce(sum(n), 0) - count(n) AS BIGINT) AS extra_rows, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (VALUES ('steps'), ('storage'), ('final')) t(table_name) LEFT JOIN counted c USING (table_name)
GROUP BY t.table_name
