"""DuckDB reference SQL for the expected results of the ingestion queries."""

_IN_WEEK_PREDICATE = "BETWEEN TIMESTAMP '2024-06-22' AND TIMESTAMP '2024-06-29'"

RUN_TIMES_CTE = r"""
clocks AS (
    SELECT *,
           CASE WHEN runtime SIMILAR TO
                    '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{7} [+-]([01]\d|2[0-3]):[0-5]\d'
                AND runtime NOT LIKE '0000%' THEN try_cast(runtime[:26] AS TIMESTAMP) END AS wall,
           CASE WHEN wall IS NOT NULL
                THEN (runtime[29] || '1')::INT * (runtime[30:31]::INT * 60 + runtime[33:34]::INT)
           END AS offset_minutes
    FROM operation_log),
run_times AS (
    SELECT *, CASE WHEN year(wall) >= 1753 THEN wall - to_minutes(offset_minutes) END AS utc_time,
           try_cast('1900' || replace(runtime[5:26], '-02-29', '-02-28') AS TIMESTAMP) AS in_1900,
           CASE WHEN year(wall) < 1900 AND offset_minutes < 0 THEN in_1900 - INTERVAL 3 HOURS
                WHEN year(wall) < 1900 THEN in_1900
                WHEN offset_minutes < 0 THEN wall - INTERVAL 3 HOURS
                ELSE utc_time END AS legacy_time
    FROM clocks)"""

OFFSET_TIMESTAMPS_NORMALIZE = f"""
WITH {RUN_TIMES_CTE}
SELECT id, runtime, offset_minutes, utc_time, legacy_time FROM run_times"""

EXTRACT_FULL = f"""
WITH {RUN_TIMES_CTE}
SELECT id, userid, legacy_time AS runtime, translate(ext_status, chr(10) || chr(13), '') AS ext_status, stat_id,
       stamp, internalid, translate(additionfields, chr(10) || chr(13), '') AS additionfields, removedate,
       translate(transactionid, chr(10) || chr(13), '') AS transactionid,
       translate(params, chr(10) || chr(13), '') AS params, enterpriseid, remark, volume::VARCHAR AS volume,
       committed_at, count(*) OVER () AS qc_count
FROM run_times"""

EXTRACT_DELTA = f"{EXTRACT_FULL} WHERE stamp {_IN_WEEK_PREDICATE}"

EXTRACT_DELTA_LISTED = f"""
SELECT *, count(*) OVER (PARTITION BY entity_name) AS qc_count FROM (
    SELECT 'promos' AS entity_name, promo_id AS row_id, 'DELTA' AS load_method, last_modified_date
    FROM promos WHERE last_modified_date {_IN_WEEK_PREDICATE}
    UNION ALL
    SELECT 'baselines', baseline_id, 'DELTA', last_modified_date FROM baselines WHERE last_modified_date {_IN_WEEK_PREDICATE}
    UNION ALL SELECT 'promo_lines', line_id, 'FULL', last_modified_date FROM promo_lines
    UNION ALL SELECT 'master_nodes', node_id, 'FULL', last_modified_date FROM master_nodes)"""

RAW_UPLOAD_RUN = f"""
WITH sources AS (
    SELECT 'operation_log' AS name, count(*) AS all_rows, count(*) FILTER (stamp {_IN_WEEK_PREDICATE}) AS changed_rows
    FROM operation_log
    UNION ALL SELECT 'baselines', count(*), NULL FROM baselines
    UNION ALL SELECT 'promos', count(*), NULL FROM promos
    UNION ALL SELECT 'promo_lines', count(*), NULL FROM promo_lines
    UNION ALL SELECT 'queue_entries', count(*), NULL FROM queue_entries),
entities AS (
    SELECT table_schema AS schema_name, table_name AS entity_name,
           CASE WHEN bool_or(column_name = 'STAMP') THEN 'DELTA' ELSE 'FULL' END AS load_method,
           bool_and(lower(table_name || '.' || column_name)
                    IN (SELECT table_name || '.' || column_name FROM information_schema.columns)) AS readable
    FROM column_catalog
    WHERE scan_date = (SELECT max(scan_date) FROM column_catalog) AND dialect = 'mssql'
      AND table_schema || '.' || table_name ILIKE 'core.%' AND table_schema || '.' || table_name NOT ILIKE '%.TEMP%'
    GROUP BY table_schema, table_name)
SELECT schema_name, entity_name, load_method,
       concat_ws('/', '2024/06/29', schema_name, entity_name, load_method, entity_name || '.csv') AS target_path,
       CASE WHEN readable THEN if(load_method = 'DELTA', changed_rows, all_rows) END AS landed_rows,
       nullif(landed_rows, 0) AS qc_count, if(readable, 'COMPLETE', 'FAILURE') AS status,
       if(bool_and(readable) OVER (), TIMESTAMP '2024-06-29', TIMESTAMP '2024-06-22') AS mark_after
FROM entities LEFT JOIN sources ON name = lower(entity_name)"""

RAW_UPLOAD_POSTGRES = """
WITH catalogued AS (
    FROM column_catalog
    WHERE scan_date = (SELECT max(scan_date) FROM column_catalog) AND dialect = 'postgres' AND table_schema = 'erp'),
sources AS (
    SELECT 'erp_items' AS table_name, count(*) AS landed_rows FROM erp_items
    UNION ALL SELECT 'master_nodes', count(*) FROM master_nodes),
texts AS (
    SELECT 'erp_items' AS table_name, name AS column_name, value FROM (UNPIVOT erp_items ON doc_type, remark)
    UNION ALL
    SELECT 'master_nodes', name, value FROM (UNPIVOT master_nodes ON node_kind, node_code, node_name, division)),
entities AS (
    SELECT table_name, sum(length(if(data_type IN ('character varying', 'nvarchar'),
                                     translate(value, chr(10) || chr(13), ''), value))) AS chars
    FROM catalogued LEFT JOIN texts USING (table_name, column_name) GROUP BY table_name)
SELECT table_name AS entity_name, 'FULL' AS load_method, landed_rows,
       if(landed_rows IS NULL, NULL, coalesce(chars, 0))::BIGINT AS text_chars,
       if(landed_rows IS NULL, 'FAILURE', 'COMPLETE') AS status,
       if(landed_rows IS NULL, format('erp.{0}: the source has nothing named {0}', table_name), NULL)
           AS error_description,
       if(bool_and(landed_rows IS NOT NULL) OVER (), TIMESTAMP '2024-06-29', TIMESTAMP '2024-06-22') AS mark_after
FROM entities LEFT JOIN sources USING (table_name)"""

_NULLS_PER_COLUMN = " UNION ALL ".join(
    f"SELECT '{table}' AS source, * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {relation}) ON COLUMNS(*))"
    for table, relation in (
        ("operation_log", f"({EXTRACT_DELTA})"),
        *(
            (table, table)
            for table in ("baselines", "promos", "promo_lines", "queue_entries")
        ),
    )
)

RAW_UPLOAD_QUALITY = f"""
WITH violations AS (
    SELECT table_schema AS schema_name, table_name AS entity_name, sum(value)::BIGINT AS found
    FROM column_catalog JOIN ({_NULLS_PER_COLUMN}) ON source = lower(table_name) AND name = lower(column_name)
    WHERE scan_date = (SELECT max(scan_date) FROM column_catalog) AND is_nullable = 'NO' GROUP BY ALL)
SELECT schema_name, entity_name, true AS landed, true AS header_ok, landed_rows AS good_rows, 0::BIGINT AS bad_rows,
       qc_count, coalesce(found, 0) AS null_violations, null_violations = 0 AS passed
FROM ({RAW_UPLOAD_RUN}) LEFT JOIN violations USING (schema_name, entity_name)"""

CATALOG_SCAN = """
SELECT scan_date AS update_date, table_schema AS schema_name, table_name, column_name AS field_name,
       ordinal_position AS field_position, data_type AS field_type,
       coalesce(character_maximum_length, numeric_precision, datetime_precision) AS field_size,
       CASE is_nullable WHEN 'NO' THEN 0 WHEN 'YES' THEN 1 END AS is_null,
       numeric_precision AS field_scale, numeric_scale AS true_scale
FROM column_catalog
WHERE (dialect, table_schema) NOT IN (('mssql', 'sys'), ('postgres', 'pg_catalog'), ('postgres', 'information_schema'))
"""

CATALOG_SELECT_TABLES = """
WITH tables AS (
    SELECT DISTINCT dialect, table_schema, table_name,
           if(dialect = 'mssql', lower(table_schema || '.' || table_name), table_schema || '.' || table_name) AS name
    FROM column_catalog)
SELECT dialect, table_schema, table_name,
       name LIKE 'dbo.%' OR name LIKE 'depot.%_log' OR name LIKE 'public.%' OR name LIKE 'ledger.%log' AS allowed,
       name LIKE '%.tmp%' OR name LIKE '%_bak_' OR name LIKE ' dbo.%' AS denied, allowed AND NOT denied AS selected
FROM tables"""

ENTITY_MANIFEST = """
SELECT scan_date, table_schema, table_name,
       string_agg(column_name, ',' ORDER BY ordinal_position, column_name) || ',#QCCount' AS column_list,
       count(*)::INT AS column_count, if(bool_or(column_name = 'STAMP'), 'DELTA', 'FULL') AS load_method
FROM column_catalog GROUP BY ALL"""

SCHEMA_DRIFT_REPORT = """
WITH scans AS (SELECT scan_date AS day, lag(scan_date) OVER (ORDER BY scan_date) AS day_before
               FROM column_catalog GROUP BY scan_date),
defined AS (
    SELECT *, (data_type, character_maximum_length, numeric_precision, numeric_scale, datetime_precision,
               is_nullable) AS definition
    FROM column_catalog),
earlier AS (FROM scans JOIN defined ON scan_date = day_before),
later AS (FROM scans JOIN defined ON scan_date = day WHERE day_before IS NOT NULL)
SELECT day AS scan_date, table_schema, table_name, column_name,
       CASE WHEN earlier.data_type IS NULL THEN 'added' WHEN later.data_type IS NULL THEN 'dropped'
            ELSE 'changed' END AS change,
       earlier.data_type AS old_type, later.data_type AS new_type
FROM earlier FULL JOIN later USING (day, table_schema, table_name, column_name)
WHERE earlier.definition IS DISTINCT FROM later.definition"""

DELIMITED_ROUND_TRIP = "SELECT * FROM operation_log"

WAREHOUSE_SELF_APPEND = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_orderdate FROM (FROM orders UNION ALL FROM orders)"""

LATE_ROWS_MISSED = """
WITH versions AS (
    SELECT DISTINCT id, committed_at, stamp, stamp::DATE + 1 AS last_chance,
           stamp IS NULL OR committed_at > last_chance AS missed
    FROM operation_log)
SELECT id, committed_at, stamp, if(stamp IS NULL, 'no_stamp', 'late') AS reason,
       (committed_at::DATE + (committed_at > committed_at::DATE)::INT - last_chance)::INT AS lookback_days,
       EXISTS (FROM versions later WHERE later.id = v.id AND later.committed_at > v.committed_at AND NOT later.missed)
           AS superseded
FROM versions v WHERE missed"""
