WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, content) AS occurrences
    FROM (
        SELECT doc_id,
               unnest(range(1, len(words) - 6)) AS start,
               unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS content
        FROM texts
    )
),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM windows WHERE occurrences > 1)
    GROUP BY doc_id
),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeated
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
),
measures AS (
    SELECT doc_id,
           source,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(repeated, 0) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
),
hosts AS (
    SELECT source, count(*) AS n, count(*) FILTER (base_failed) AS failed, sum(failed) OVER () / sum(n) OVER () AS mean
    FROM measures
    WHERE source IS NOT NULL
    GROUP BY source
),
-- The correlation between two documents of one host, estimated by moments.
spread AS (
    SELECT sum(n) AS total,
           (sum(n * (failed / n - mean) ** 2 / nullif(mean * (1 - mean), 0)) - (count(*) - 1))
               / nullif(sum(n) - sum(n * n) / sum(n) - (count(*) - 1), 0) AS correlation
    FROM hosts
),
posteriors AS (
    SELECT source,
           greatest(if(correlation > 0, least(1 / correlation - 1, total), total), 2) AS strength,
           (failed + mean * strength) / (n + strength) AS rate,
           failed / n > 0.5 AND rate - 2 * sqrt(rate * (1 - rate) / (n + strength + 1)) > 0.5 AS rejected
    FROM hosts, spread
)
SELECT measures.* EXCLUDE (source),
       rate AS host_failure_rate,
       coalesce(rejected, false) AS host_rejected,
       NOT (base_failed OR host_rejected) AS kept
FROM measures LEFT JOIN posteriors USING (source)
