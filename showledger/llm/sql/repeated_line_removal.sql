WITH texts AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text <> ''
), lines AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM texts
), windows AS (
    SELECT *, line || chr(10) || lead(line) OVER own || chr(10) || lead(line, 2) OVER own AS run
    FROM lines WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), starts AS (
    SELECT *, coalesce(regexp_matches(run, '[^\x20\x09-\x0D]'), false)
        AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_later
    FROM windows
), judged AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS removed
    FROM starts
)
SELECT doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), left(any_value(text), 0)) AS text,
    count(line) AS n_lines, count(line) FILTER (removed) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
