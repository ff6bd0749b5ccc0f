WITH placed AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM document_words
), passages AS (
    SELECT doc_id, place,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
               AS passage
    FROM placed
    QUALIFY place + 7 <= n_words
), covered AS (
    SELECT doc_id, unnest(range(place, place + 8)) AS place
    FROM (SELECT * FROM passages QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)
), counts AS (
    SELECT doc_id,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
           len([word FOR word IN words IF word IN (
               'a', 'and', 'are', 'as', 'be', 'by', 'for', 'from', 'have', 'in', 'is', 'it', 'of', 'on', 'that',
               'the', 'this', 'to', 'was', 'with',
               'auf', 'das', 'dem', 'den', 'der', 'die', 'ein', 'eine', 'für', 'ist', 'mit', 'nicht', 'sich', 'und',
               'von', 'zu',
               'dans', 'de', 'des', 'du', 'en', 'est', 'et', 'la', 'le', 'les', 'par', 'pour', 'que', 'qui', 'sur',
               'un', 'une',
               'con', 'del', 'el', 'es', 'las', 'los', 'no', 'para', 'por', 'se', 'una', 'y'
           )]) AS n_stop_words,
           len([pair FOR pair IN list_zip(words, words[2:]) IF pair[1] = pair[2]]) AS n_doubled_words,
           len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(right(line, 8), '(\.{3}|…)[\x20\x09-\x0D]*$')])
               AS n_ellipsis_lines
    FROM document_words
    LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS n_covered FROM covered GROUP BY doc_id) USING (doc_id)
), verdicts AS (
    SELECT *, concat_ws(
        ',',
        if(n_words < 20, 'length', NULL),
        if(100 * n_repeat_words > 30 * n_words, 'repeated_words', NULL),
        if(word_chars NOT BETWEEN 2.5 * n_words AND 14 * n_words, 'word_length', NULL),
        if(n_symbols > 0.15 * n_words, 'symbols', NULL),
        if(n_capitals > 0.3 * word_chars, 'capitals', NULL),
        if(n_words >= 50 AND n_stop_words < 0.02 * n_words, 'stop_words', NULL),
        if(n_doubled_words > 0.25 * n_words, 'doubled_words', NULL),
        if(n_dup_lines > 0.7 * len(lines), 'duplicate_lines', NULL),
        if(n_bullet_lines > 0.9 * len(lines), 'bullet_lines', NULL),
        if(n_words >= 50 AND n_ellipsis_lines > 0.5 * len(lines), 'ellipsis_lines', NULL)
    ) AS failed
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, failed = '' AS kept, failed
FROM verdicts
