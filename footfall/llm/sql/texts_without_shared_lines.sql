-- The sources of every line are counted exactly.
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(lines) AS line, unnest(range(len(lines))) AS place
          FROM (SELECT *, string_split(text, chr(10)) AS lines FROM documents WHERE text <> ''))
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS goes
    FROM lines
)
SELECT doc_id, count(line) AS n_lines, count(line) FILTER (goes) AS n_removed_lines,
    CASE WHEN count(documents.text) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') END AS text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
