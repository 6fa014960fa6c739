-- Every line of every corpus data file, numbered from 1.
WITH files AS (
  SELECT path, CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS c
  FROM corpus_files WHERE NOT regexp_matches(path, '(^|/)[_.]')
),
parts AS (SELECT path, string_split_regex(c, '\r\n|\r|\n') AS arr FROM files),
trimmed AS (SELECT path, CASE WHEN arr[len(arr)] = '' THEN arr[1:len(arr) - 1] ELSE arr END AS arr FROM parts),
lines AS (
  SELECT path, CAST(i AS INTEGER) AS line_no, arr[i] AS value
  FROM trimmed, LATERAL (SELECT unnest(range(1, len(arr) + 1)) AS i)
)
SELECT path, line_no, value FROM lines
