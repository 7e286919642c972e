-- The audit in DuckDB's dialect, term by term and pair by pair.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
    WHERE doc_id IS NOT NULL
), occurrences AS (
    SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
    SELECT lang, term, count(*) AS lang_count FROM occurrences GROUP BY lang, term HAVING count(DISTINCT row_no) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), cells AS (
    SELECT lang, source, term, coalesce(own_count, 0)::HUGEINT AS own_count, lang_count::HUGEINT AS lang_count
    FROM sources
    JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS own_count FROM occurrences GROUP BY ALL)
        USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, own_count,
           1 + 1000000000 * (own_count + 2) // sum(own_count + 2) OVER (PARTITION BY lang, source) AS p,
           1 + 1000000000 * (lang_count + 2) // sum(lang_count + 2) OVER (PARTITION BY lang, source) AS q
    FROM cells
), items AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item,
           coalesce(sum((ours.p - theirs.p) * (ours.p - theirs.p) // (ours.p + theirs.p)), 0) AS value
    FROM sources AS one
    JOIN sources AS other ON other.lang = one.lang AND other.source <> one.source
    LEFT JOIN shares AS ours ON ours.lang = one.lang AND ours.source = one.source
    LEFT JOIN shares AS theirs ON theirs.lang = one.lang AND theirs.source = other.source AND theirs.term = ours.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE own_count > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
