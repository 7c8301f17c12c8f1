WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines WHERE bare <> ''
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER own AS last_line,
        [bare, lead(bare) OVER own, lead(bare, 2) OVER own] AS content
    FROM filled
    WINDOW own AS (PARTITION BY doc_id ORDER BY number)
    QUALIFY last_line IS NOT NULL
), later AS (
    SELECT * FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS removed
    FROM later
), rebuilt AS (
    SELECT doc_id, count(removed) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') AS kept
    FROM lines LEFT JOIN covered USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, kept AS text, length(kept) AS n_chars, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
