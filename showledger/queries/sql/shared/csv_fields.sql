-- One row per field of each known file. Record 0 is the header.
WITH token_lists AS (
    SELECT file_id,
           regexp_extract_all(regexp_replace(body, '^\x{FEFF}', '') || chr(10),
                              '"(?:[^"]|"")*\z|(?:"(?:[^"]|"")*")?[^,\n]*[,\n]') AS tokens
    FROM known_files
), numbered AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n FROM token_lists
), lines AS (
    SELECT *, count(*) FILTER (NOT ends_with(token, ',')) OVER (
                  PARTITION BY file_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) AS line
    FROM numbered
), filled AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)\z', '') AS written FROM lines
    QUALIFY count(*) OVER (PARTITION BY file_id, line) > 1 OR regexp_matches(token, '\S')
)
SELECT file_id, dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record,
       (row_number() OVER (PARTITION BY file_id, line ORDER BY n) - 1)::INT AS column_index,
       if(written[1] = '"', replace(written[2:-2], '""', '"'), written) AS text,
       regexp_full_match(token, '"(?:[^"]|"")*') AS is_open
FROM filled
