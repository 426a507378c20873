"""Independent reference implementations of selected reports in DuckDB SQL."""

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 20
"""

# Covers only the leading columns of `quality_verdicts`.
QUALITY_COUNTS = r"""
WITH split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
),
repeated AS (
    SELECT doc_id, place
    FROM (
        SELECT
            doc_id,
            unnest(range(1, len(words) - 1)) AS place,
            unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS triple
        FROM split
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered
    FROM (SELECT doc_id, place, unnest([0, 1, 2]) AS step FROM repeated)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

# The checksum is computed bit by bit. 3988292384 is the reflected (LSB-first) CRC-32 polynomial.
IMPORTANCE_RANKS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS text_no, * FROM (
        SELECT doc_id, text, TRUE AS is_raw FROM documents
        UNION ALL SELECT NULL, text, FALSE FROM benchmark
    )
),
words AS (
    SELECT text_no, is_raw, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM texts
),
buckets AS (
    SELECT word, n_raw, n_target, xor(4294967295, list_reduce(
        range(bit_length(bits)),
        lambda crc, i: xor(
            crc >> 1, 3988292384 * xor(crc & 1, get_bit(bits, xor(i, 7)::INT)::BIGINT)
        ),
        4294967295
    )) % 10000 AS bucket
    FROM (
        SELECT
            word,
            encode(word)::BIT AS bits,
            count(*) FILTER (is_raw) AS n_raw,
            count(*) FILTER (NOT is_raw) AS n_target
        FROM words
        GROUP BY word
    )
),
gains AS (
    SELECT word, floor(1000 * ln(
        (sum(n_target) OVER same_bucket + 1)::DOUBLE * (sum(n_raw) OVER () + 10000)
        / ((sum(n_raw) OVER same_bucket + 1)::DOUBLE * (sum(n_target) OVER () + 10000))
    ))::BIGINT AS gain
    FROM buckets
    WINDOW same_bucket AS (PARTITION BY bucket)
),
weighed AS (
    SELECT
        doc_id,
        count(word) AS n_features,
        coalesce(sum(gain), 0)::BIGINT AS weight,
        ('0x' || sha256(concat('2024:', doc_id))[:8])::BIGINT::DOUBLE AS h
    FROM texts LEFT JOIN words USING (text_no) LEFT JOIN gains USING (word)
    WHERE texts.is_raw
    GROUP BY text_no, doc_id
),
scored AS (
    SELECT * EXCLUDE (h), weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score
    FROM weighed
)
SELECT *, CASE
    WHEN n_features >= 20
        AND row_number() OVER best_first <= 10 * count(*) FILTER (n_features >= 20) OVER () // 100
    THEN row_number() OVER best_first
END AS rank
FROM scored
WINDOW best_first AS (PARTITION BY n_features >= 20 ORDER BY score DESC, doc_id NULLS LAST)
"""
