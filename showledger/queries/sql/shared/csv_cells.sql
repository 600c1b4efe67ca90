-- One row per field of each record, with its column and what its text can stand for.
WITH cells AS (
    SELECT file_id, record, column_name, kind,
           if(text IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null',
                       'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN',
                       '-1.#QNAN'), NULL, text) AS value
    FROM csv_fields
    JOIN known_files USING (file_id)
    LEFT JOIN csv_headers USING (file_id, column_index)
    LEFT JOIN table_columns USING (file_name, column_name)
    WHERE record > 0
)
SELECT *, regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS is_number,
       if(is_number, try_cast(trim(value) AS DECIMAL(38, 15)), NULL) AS exact,
       CASE kind WHEN 'int' THEN try_cast(round(exact) AS INT)
                 WHEN 'bigint' THEN try_cast(round(exact) AS BIGINT)
                 WHEN 'year' THEN if(exact = round(exact), try_cast(exact AS BIGINT), NULL)
                 WHEN 'money' THEN try_cast(round(exact, 2) AS DECIMAL(18, 2)) END AS number,
       if(regexp_matches(value, '^\d{4}-\d\d-\d\d([ T]|\z)') AND value[:4] <> '0000',
          try_cast(value[:10] AS DATE), NULL) AS day
FROM cells
