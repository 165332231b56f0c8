-- Payouts by each block's earliest fetch against those by all fetches.
-- Continues shared/attribution.sql
first_fetch AS (
    SELECT block_number, fetch_id FROM state_payloads
    QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY fetched_at, fetch_id) = 1
),
first_diffs AS (SELECT v.block_number, unnest(v.diffs) AS d FROM valid v JOIN first_fetch f USING (block_number, fetch_id)),
first_counts AS (
    SELECT block_number, CASE WHEN regexp_full_match(lower(trim(json_extract_string(d, '$.address'))), '0x[0-9a-f]{1,64}')
               THEN '0x' || coalesce(nullif(ltrim(substr(lower(trim(json_extract_string(d, '$.address'))), 3), '0'), ''), '0') END AS contract,
           sum(json_array_length(d, '$.storage_entries')) AS writes
    FROM first_diffs GROUP BY ALL HAVING writes > 0
),
first_usage AS (
    SELECT block_number, contract, sum(s) AS s, sum(d) AS d
    FROM (SELECT block_number, contract, steps_per_contract AS s, 0 AS d FROM step_totals
          UNION ALL SELECT block_number, contract, 0, writes FROM first_counts)
    GROUP BY ALL
),
first_gas AS (
    SELECT u.*, CAST(f.block_fee AS HUGEINT) AS fee, sum(s) OVER w AS steps, sum(d) OVER w + count(*) FILTER (WHERE d <> 0) OVER w AS writes,
           CAST(g.builtin_gas * 100 AS HUGEINT) + sum(s) OVER w AS g2
    FROM first_usage u JOIN fees f USING (block_number) JOIN gas g USING (block_number)
    WINDOW w AS (PARTITION BY u.block_number)
),
first_split AS (SELECT *, CAST(fee AS DOUBLE) * g2 / nullif(g2 + 102400 * writes, 0) AS l2 FROM first_gas),
published AS (
    SELECT contract, 0.1 * sum(coalesce(l2 * s / nullif(steps, 0), 0) + CASE WHEN d = 0 THEN 0 ELSE coalesce((fee - l2) * (d + 1) / writes, 0) END) / 1e18 AS eth
    FROM first_split GROUP BY contract
),
corrected AS (
    SELECT contract, 0.1 * sum(coalesce(l1_fee_per_contract_per_block, 0) + coalesce(l2_fee_per_contract_per_block, 0)) / 1e18 AS eth
    FROM cells GROUP BY contract
)
SELECT coalesce(p.contract, c.contract) AS contract, coalesce(p.eth, 0) AS published_eth, coalesce(c.eth, 0) AS corrected_eth,
       coalesce(c.eth, 0) - coalesce(p.eth, 0) AS correction_eth
FROM published p FULL JOIN corrected c ON p.contract IS NOT DISTINCT FROM c.contract
WHERE abs(coalesce(c.eth, 0) - coalesce(p.eth, 0)) >= 1e-9
