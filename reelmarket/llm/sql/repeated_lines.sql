-- What remains of each document when lines in later copies of three-line windows are removed.
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
           line || chr(10) || lead(line, 1) OVER own || chr(10) || lead(line, 2) OVER own AS content
    FROM numbered WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT doc_id, place FROM windows WHERE regexp_matches(content, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest([place, place + 1, place + 2]) AS place, true AS gone FROM later
)
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_removed,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '')
       END AS text
FROM split LEFT JOIN numbered USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
