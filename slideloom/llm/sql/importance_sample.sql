-- DuckDB has no CRC-32, so it is worked out here bit by bit. 3988292384 is its reflected polynomial.
WITH texts AS (
    SELECT doc_id, in_target, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, false AS in_target, text FROM documents UNION ALL SELECT NULL, true, text FROM benchmark)
), neighbours AS (
    SELECT doc_id, in_target, unnest(words) AS word, unnest(words[2:]) AS next_word FROM texts
), features AS (
    SELECT doc_id, in_target, word AS feature FROM neighbours
    UNION ALL SELECT doc_id, in_target, word || ' ' || next_word FROM neighbours WHERE next_word IS NOT NULL
), spelt AS (
    SELECT feature, encode(feature)::BIT AS bits FROM (SELECT DISTINCT feature FROM features)
), checksums AS (
    SELECT feature, xor(4294967295, list_reduce(
        [4294967295] || [get_bit(bits, xor(place, 7)::INTEGER)::BIGINT FOR place IN range(bit_length(bits))],
        lambda crc, next_bit: xor(crc >> 1, (xor(crc, next_bit) & 1) * 3988292384)
    )) AS checksum
    FROM spelt
), bucketed AS (
    SELECT doc_id, in_target, checksum % 10000 AS bucket FROM features JOIN checksums USING (feature)
), gains AS (
    SELECT bucket,
        floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000)::DOUBLE / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM (SELECT bucket, count_if(in_target) AS t, count_if(NOT in_target) AS s FROM bucketed GROUP BY ALL)
), weights AS (
    SELECT doc_id, count(*) AS n_features, floor(sum(gain) / count(*))::BIGINT AS weight
    FROM bucketed JOIN gains USING (bucket) WHERE NOT in_target
    GROUP BY ALL
), lots AS (
    SELECT doc_id, coalesce(n_features, 0) AS n_features, coalesce(weight, 0) AS weight, len(words) >= 20 AS competes,
        ('0x' || left(sha256('7:' || doc_id), 8))::BIGINT::DOUBLE AS lot
    FROM texts LEFT JOIN weights USING (doc_id) WHERE NOT in_target
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY competes ORDER BY score DESC, doc_id) AS place
    FROM (SELECT *, weight + floor(-1000 * ln(-ln((lot + 0.5) / 4294967296)))::BIGINT AS score FROM lots)
)
SELECT doc_id, n_features, weight, score,
    if(competes AND place <= 25 * count_if(competes) OVER () // 100, place, NULL) AS rank
FROM placed
