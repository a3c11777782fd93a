-- Every column but the checksum, for which DuckDB has no function.
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size FROM documents),
summed AS (SELECT *, sum(size) OVER (ORDER BY doc_id) AS row_end, sum(size) OVER () AS total FROM sized),
placed AS (SELECT doc_id, size, ((2 * row_end - size) * 40 // (2 * total))::INTEGER AS shard FROM summed)
SELECT doc_id, size, 'bytes' AS law, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot,
    NULL::INTEGER AS grown_shard
FROM placed
