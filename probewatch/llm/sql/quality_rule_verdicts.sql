WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           count(*) OVER (PARTITION BY source) AS host_size
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 2)) AS first,
           unnest([words[i:i + 2] FOR i IN generate_series(1, len(words) - 2)]) AS three
    FROM split
),
repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n_repeat_words
    FROM (SELECT doc_id, unnest([first, first + 1, first + 2]) AS word
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1))
    GROUP BY doc_id
),
lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS line_words,
           regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT doc_id, source, host_size, unnest(string_split(text, chr(10))) AS line FROM split)
    WHERE len(line_words) > 0
),
judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalised) AS holders,
           holders > 10 OR (holders >= 3 AND holders > 0.1::DOUBLE * host_size) AS removed
    FROM lines
),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (removed) AS n_removed_lines,
           sum(len(line_words)) FILTER (removed) AS n_removed_words
    FROM judged GROUP BY doc_id
),
counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_removed_lines, 0) AS n_removed_lines,
           coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND n_words - n_removed_words >= greatest(20, 0.2::DOUBLE * n_words) AS kept,
       n_removed_lines, n_removed_words
FROM counts
