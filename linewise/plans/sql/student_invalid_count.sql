-- Student lines rejected for a field count other than three or an empty field.
WITH files AS (
  SELECT path, CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END AS c
  FROM student_files WHERE NOT regexp_matches(path, '(^|/)[_.]')
),
parts AS (SELECT path, string_split_regex(c, '\r\n|\r|\n') AS arr FROM files),
trimmed AS (SELECT path, CASE WHEN arr[len(arr)] = '' THEN arr[1:len(arr) - 1] ELSE arr END AS arr FROM parts),
lines AS (
  SELECT path, CAST(i AS INTEGER) AS line_no, arr[i] AS value
  FROM trimmed, LATERAL (SELECT unnest(range(1, len(arr) + 1)) AS i)
),
fields AS (SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f FROM lines)
SELECT count(*) FILTER (WHERE NOT (len(f) = 3 AND length(f[1]) > 0 AND length(f[2]) > 0 AND length(f[3]) > 0))::BIGINT AS invalid_records FROM fields
