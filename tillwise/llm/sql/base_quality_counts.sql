-- The counts and the verdict of the fixed quality rules in DuckDB's dialect, with one row per phrase.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
    WHERE doc_id IS NOT NULL
), phrases AS (
    SELECT row_no, start, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM (SELECT row_no, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM texts)
    WINDOW onward AS (PARTITION BY row_no ORDER BY start)
), repeats AS (
    SELECT row_no, start FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS places
    FROM (SELECT row_no, unnest([start, start + 1, start + 2]) AS place FROM repeats)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts
LEFT JOIN covered USING (row_no)
