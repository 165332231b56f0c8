-- Fees by recorded own steps against those with missing calls and step counts bridged.
-- Continues shared/attribution.sql
counted AS (SELECT p.trace_id, p.path, p.steps FROM prepared p JOIN distinct_rows d USING (trace_id) WHERE d.steps IS NOT NULL),
above AS (SELECT trace_id, path, steps, unnest(range(2, len(path))) AS i FROM counted),
holders AS (
    SELECT a.trace_id, a.steps, arg_max(h.trace_id, a.i) AS holder
    FROM above a JOIN counted h ON h.trace_id = array_to_string(a.path[1:a.i], '_')
    WHERE NOT list_has_any(a.path[a.i + 1:], ['v', 'f'])
    GROUP BY a.trace_id, a.steps
),
held AS (SELECT holder, sum(steps) AS steps FROM holders GROUP BY holder),
own AS (
    SELECT p.block_number, p.contract, sum(CASE WHEN c.trace_id IS NULL THEN 0 ELSE p.steps - coalesce(h.steps, 0) END) AS s
    FROM prepared p LEFT JOIN counted c USING (trace_id) LEFT JOIN held h ON h.holder = p.trace_id
    GROUP BY ALL
),
used AS (
    SELECT u.block_number, u.contract, u.diffs_per_contract AS d, CAST(u.block_fee AS HUGEINT) AS fee,
           CAST(coalesce(o.s, 0) AS HUGEINT) AS s, CAST(sum(coalesce(o.s, 0)) OVER (PARTITION BY u.block_number) AS HUGEINT) AS steps,
           u.diffs_per_block + u.contracts_per_block AS writes, CAST(u.builtin_gas * 100 AS HUGEINT) AS g
    FROM resource_shares u LEFT JOIN own o ON o.block_number = u.block_number AND o.contract IS NOT DISTINCT FROM u.contract
),
halves AS (
    SELECT *, CASE WHEN g + steps + 102400 * writes <> 0
                   THEN (2 * fee * (g + steps) + g + steps + 102400 * writes) // (2 * (g + steps + 102400 * writes)) END AS l2
    FROM used
),
corrected AS (
    SELECT contract, sum(coalesce(CASE WHEN d <> 0 THEN (2 * (fee - l2) * (d + 1) + writes) // (2 * writes) END, 0)
                       + coalesce(CASE WHEN steps <> 0 THEN sign(s) * ((2 * l2 * abs(s) + steps) // (2 * steps)) END, 0)) AS wei
    FROM halves GROUP BY contract
),
reported AS (
    SELECT contract, sum(coalesce(l1_fee_per_contract_per_block, 0) + coalesce(l2_fee_per_contract_per_block, 0)) AS wei
    FROM cells GROUP BY contract
)
SELECT r.contract, CAST(r.wei AS DOUBLE) / 1e18 AS reported_eth, CAST(c.wei AS DOUBLE) / 1e18 AS corrected_eth,
       CAST(CAST(c.wei AS HUGEINT) - CAST(r.wei AS HUGEINT) AS DOUBLE) / 1e18 AS correction_eth
FROM reported r JOIN corrected c ON r.contract IS NOT DISTINCT FROM c.contract
WHERE abs(CAST(c.wei AS HUGEINT) - CAST(r.wei AS HUGEINT)) >= 10000000000
