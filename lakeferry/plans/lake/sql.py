"""DuckDB reference SQL that defines the expected results of the lake queries."""

_EXTRACTS_CTE = r"""
extracts AS (
    SELECT file_path, modified_at, parts[3] AS site, parts[8] AS schema_name, parts[9] AS entity_name,
           parts[10] AS load_method, array_to_string(parts[8:], '/') AS tail,
           CASE WHEN parts[5] <> '0000' THEN try_cast(array_to_string(parts[5:7], '-') AS DATE) END AS load_date,
           list_filter(string_split(body, chr(10)), lambda line: line <> '') AS texts, texts[1] AS header
    FROM (SELECT *, string_split(file_path, '/') AS parts FROM lake_files)
    WHERE body IS NOT NULL AND file_path SIMILAR TO '/lake/[^/]+/raw/[0-9]{4}/[0-9]{2}/[0-9]{2}(/[^/]+){4}\.csv'),
lines AS (
    SELECT *, string_split(header, chr(1)) AS names, string_split(line, chr(1)) AS fields
    FROM (SELECT * EXCLUDE (texts), unnest(texts[2:]) AS line, generate_subscripts(texts[2:], 1) AS line_no
          FROM extracts)),
records AS (
    SELECT * REPLACE (try_cast(id AS BIGINT) AS id) FROM (
        SELECT *, fields[list_position(names, 'ID')] AS id,
               nullif(fields[list_position(names, 'ITEM')], '') AS item,
               nullif(fields[list_position(names, 'QTY')], '') AS qty,
               nullif(fields[list_position(names, 'NOTE')], '') AS note,
               nullif(fields[list_position(names, 'STAMP')], '') AS stamp_text,
               nullif(fields[list_position(names, 'REMOVEDATE')], '') AS removed_text,
               nullif(fields[list_position(names, 'BATCH')], '') AS batch,
               nullif(fields[list_position(names, 'NAME')], '') AS name,
               nullif(fields[list_position(names, 'TYPE_ID')], '') AS type_id,
               nullif(fields[list_position(names, 'STAT_ID')], '') AS stat_id,
               fields[list_position(names, '#QCCount')] AS stated
        FROM lines WHERE len(fields) = len(names))
    WHERE id SIMILAR TO '[0-9]{1,18}')"""

_STOCK_MOVES_PREDICATE = "tail = 'dbo/STOCK_MOVE/DELTA/STOCK_MOVE.csv'"
_ATTRIBUTES_PREDICATE = "tail = 'dbo/ATTRIBUTE/FULL/ATTRIBUTE.csv'"
_PARSE_TIMESTAMP_TEMPLATE = r"""CASE WHEN {text} SIMILAR TO '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d\d\d'
    AND {text} NOT LIKE '0000%' THEN try_cast({text} AS TIMESTAMP) END"""

RAW_QC_REPORT = f"""
WITH {_EXTRACTS_CTE},
expected AS (
    SELECT file_path, list(column_name ORDER BY ordinal_position, column_name) AS names,
           list(is_nullable ORDER BY ordinal_position, column_name) AS nullable
    FROM extracts JOIN column_catalog c ON table_schema = schema_name AND table_name = entity_name
    WHERE c.scan_date = (SELECT max(scan_date) FROM column_catalog WHERE scan_date <= load_date)
    GROUP BY file_path),
judged AS (
    SELECT file_path, len(fields) = len(lines.names) AND fields[-1] SIMILAR TO '[0-9]{{1,18}}' AS good,
           try_cast(fields[-1] AS BIGINT) AS stated,
           len(list_filter(list_zip(nullable, fields), lambda pair: pair[1] = 'NO' AND pair[2] = '')) AS gaps
    FROM lines LEFT JOIN expected USING (file_path)),
counted AS (
    SELECT file_path, coalesce(string_split(header, chr(1)) = list_append(names, '#QCCount') AND names IS NOT NULL,
                               false) AS header_ok,
           count(*) FILTER (good) AS good_rows, count(*) FILTER (NOT good) AS bad_rows,
           max(stated) FILTER (good) AS qc_count, coalesce(list(DISTINCT stated) FILTER (good), [0]) AS all_stated,
           coalesce(sum(gaps) FILTER (good), 0)::BIGINT AS gaps
    FROM extracts LEFT JOIN expected USING (file_path) LEFT JOIN judged USING (file_path)
    WHERE load_date IS NOT NULL GROUP BY ALL)
SELECT file_path, header_ok, good_rows, bad_rows, qc_count, CASE WHEN header_ok THEN gaps END AS null_violations,
       header_ok AND bad_rows = 0 AND gaps = 0 AND all_stated = [good_rows] AS passed
FROM counted"""

EXTRACTS_TYPED_READ = f"""
WITH {_EXTRACTS_CTE}
SELECT site, load_date, id, item,
       CASE WHEN qty SIMILAR TO '-?[0-9]{{1,9}}([.][0-9]{{1,3}})?' THEN qty::DECIMAL(12, 3) END AS qty, note,
       {_PARSE_TIMESTAMP_TEMPLATE.format(text="stamp_text")} AS stamp, {_PARSE_TIMESTAMP_TEMPLATE.format(text="removed_text")} AS removedate, batch
FROM records WHERE {_STOCK_MOVES_PREDICATE} AND load_date IS NOT NULL"""

CURRENT_STATE_FROM_DELTAS = f"""
WITH {_EXTRACTS_CTE},
winners AS (
    SELECT *, {_PARSE_TIMESTAMP_TEMPLATE.format(text="stamp_text")} AS stamp
    FROM records WHERE {_STOCK_MOVES_PREDICATE} AND load_date IS NOT NULL AND stamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site, id ORDER BY stamp DESC, load_date DESC, line_no DESC) = 1)
SELECT site, id, item, qty AS qty_text, stamp, load_date FROM winners WHERE removed_text IS NULL"""

FULL_EXTRACT_DIFF = f"""
WITH {_EXTRACTS_CTE},
attributes AS (
    SELECT *, count(*) OVER (PARTITION BY file_path) AS found FROM records
    WHERE {_ATTRIBUTES_PREDICATE} AND load_date IS NOT NULL),
trusted AS (
    SELECT site, load_date, lag(load_date) OVER (PARTITION BY site ORDER BY load_date) AS previous_date
    FROM attributes GROUP BY site, load_date HAVING bool_and(stated IS NOT DISTINCT FROM found::VARCHAR)),
winners AS (
    SELECT site, load_date AS day, id, name, [name, type_id, stat_id] AS compared FROM attributes
    QUALIFY row_number() OVER (PARTITION BY file_path, id ORDER BY line_no DESC) = 1),
earlier AS (FROM trusted JOIN winners USING (site) WHERE day = previous_date),
later AS (FROM trusted JOIN winners USING (site) WHERE day = load_date AND previous_date IS NOT NULL)
SELECT site, load_date, id, previous_date,
       CASE WHEN earlier.day IS NULL THEN 'added' WHEN later.day IS NULL THEN 'removed' ELSE 'changed' END AS change,
       earlier.name AS old_name, later.name AS new_name
FROM earlier FULL JOIN later USING (site, load_date, previous_date, id)
WHERE earlier.compared IS DISTINCT FROM later.compared"""

WAREHOUSE_LINEAGE_INGEST = f"""
WITH {_EXTRACTS_CTE}
SELECT id, name, file_path AS src_file,
       CASE WHEN modified_at < TIMESTAMP '2024-06-16' THEN TIMESTAMP '2024-06-16' ELSE TIMESTAMP '2024-07-01' END
           AS ingestion_ts
FROM records WHERE {_ATTRIBUTES_PREDICATE}"""

DELTA_FILES_COMPACT = f"""
WITH {_EXTRACTS_CTE}
SELECT schema_name, entity_name, header, line FROM lines WHERE load_method = 'DELTA'"""

INBOUND_FILE_COLLECT = r"""
SELECT split_part(file_path, '/', 3) AS site, split_part(file_path, '/', 5) AS file_name,
       regexp_replace(file_name, '\.[^.]*$', '') || '_20240630_223000.dat' AS landed_name,
       replace(file_name, '.csv', '.dat') AS ledger_name, TIMESTAMP '2024-06-30 22:30:00' AS process_date,
       'collect-0630' AS handler_id, length(coalesce(body, '')) AS landed_chars
FROM lake_files WHERE NOT is_dir AND file_path SIMILAR TO '/lake/[^/]+/landing/[^/]*\.csv[^/]*'"""

INBOUND_INTERFACE_RUN = r"""
WITH files AS (
    SELECT split_part(file_path, '/', 3) AS site, split_part(file_path, '/', 5) AS file_name, modified_at,
           regexp_split_to_array(coalesce(body, ''), '\r?\n') AS lines,
           coalesce(lines[1] = 'client;product;week;qty', false) AS loaded
    FROM lake_files WHERE NOT is_dir AND file_path SIMILAR TO '/lake/[^/]+/landing/[^/]*\.csv[^/]*'),
lines AS (
    SELECT site, file_name, modified_at, generate_subscripts(lines, 1)::INT AS line_no,
           string_split(unnest(lines), ';') AS fields
    FROM files WHERE loaded),
typed AS (
    SELECT *, fields[1] AS client_code, fields[2] AS product_code, try_cast(fields[3] AS DATE) AS week_start,
           try_cast(replace(fields[4], ',', '.') AS DECIMAL(12, 3)) AS input_qty
    FROM lines
    WHERE len(fields) = 4 AND fields[1] <> '' AND fields[2] <> '' AND fields[3] SIMILAR TO '\d{4}-\d\d-\d\d'
      AND fields[3] NOT LIKE '0000%' AND fields[4] SIMILAR TO '[0-9]{1,9}([.,][0-9]{1,3})?'),
outcomes AS (
    SELECT site, count(*) FILTER (loaded) AS loaded_files, count(*) FILTER (NOT loaded) AS failed_files
    FROM files GROUP BY site)
SELECT site, client_code, product_code, week_start, input_qty, file_name, line_no, loaded_files, failed_files
FROM typed JOIN outcomes USING (site) WHERE week_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site, client_code, product_code, week_start
                           ORDER BY modified_at DESC, file_name DESC, line_no DESC) = 1"""

MAINTENANCE_RETENTION = """
WITH entries AS (
    SELECT file_path, (DATE '2024-07-01' - modified_at::DATE)::INT AS age_days, age_days > 2 AS expired
    FROM lake_files WHERE string_split(file_path, '/')[-2] = '#MAINTENANCE'),
files AS (FROM lake_files WHERE NOT is_dir AND contains(file_path, '#MAINTENANCE/'))
SELECT e.file_path, age_days, expired, count(f.file_path) AS freed_files,
       coalesce(sum(size_bytes), 0)::BIGINT AS freed_bytes
FROM entries e LEFT JOIN files f ON expired AND starts_with(f.file_path || '/', e.file_path || '/')
GROUP BY ALL"""

LATEST_FILE_PER_FOLDER = """
WITH files AS (
    SELECT *, string_split(file_path, '/')[-1] AS file_name, regexp_replace(file_path, '/[^/]*$', '') AS folder
    FROM lake_files WHERE NOT is_dir AND contains(file_path, '/') AND contains(file_name, '.csv'))
SELECT folder, file_name, size_bytes, modified_at, count(*) OVER (PARTITION BY folder) AS candidates
FROM files QUALIFY row_number() OVER (PARTITION BY folder ORDER BY file_name DESC) = 1"""
