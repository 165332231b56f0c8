-- Storage writes per block and contract with the block total.
-- DuckDB; the input tables are views named after them.
WITH parsed AS (
    SELECT fetch_id, block_number, fetched_at,
           CAST(json_extract(payload, '$.state_diff.storage_diffs') AS JSON[]) AS diffs
    FROM state_payloads
    WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
      AND json_type(payload, '$.state_diff.storage_diffs') = 'ARRAY'
),
valid AS (
    SELECT * FROM parsed
    WHERE coalesce(list_bool_and(list_transform(diffs, lambda d: coalesce(json_type(d, '$.address') = 'VARCHAR'
          AND json_type(d, '$.storage_entries') = 'ARRAY', false))), true)
),
chosen AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
entries AS (
    SELECT block_number, unnest(diffs) AS d FROM chosen
),
counts AS (
    SELECT block_number, CASE WHEN regexp_full_match(lower(regexp_replace(json_extract_string(d, '$.address'), '^\s+|\s+$', '', 'g')), '0x[0-9a-f]{1,64}') THEN '0x' || coalesce(nullif(ltrim(substr(lower(regexp_replace(json_extract_string(d, '$.address'), '^\s+|\s+$', '', 'g')), 3), '0'), ''), '0') END AS contract,
           CAST(sum(json_array_length(d, '$.storage_entries')) AS BIGINT) AS updates_per_block
    FROM entries GROUP BY 1, 2
    HAVING sum(json_array_length(d, '$.storage_entries')) > 0
)
SELECT block_number, contract, updates_per_block AS diffs_per_contract,
       CAST(sum(updates_per_block) OVER (PARTITION BY block_number) AS BIGINT) AS diffs_per_block
FROM counts
