-- Occurrences of every space-separated token over the lines of all documents.
WITH parts AS (SELECT string_split_regex(text, '\r\n|\r|\n') AS arr FROM documents WHERE text IS NOT NULL),
trimmed AS (SELECT CASE WHEN arr[len(arr)] = '' THEN arr[1:len(arr) - 1] ELSE arr END AS arr FROM parts),
lines AS (SELECT unnest(arr) AS value FROM trimmed),
tokens AS (SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM lines)
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(toks) AS word FROM tokens) GROUP BY word
