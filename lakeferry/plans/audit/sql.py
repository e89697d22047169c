"""Reference DuckDB SQL that defines the expected results of the audit queries."""

_PIECES_CTE = """
pieces AS (
    SELECT event_id, event_time, run_id, unnest(texts) AS piece, generate_subscripts(texts, 1)::INT AS piece_no
    FROM (SELECT DISTINCT *, list_filter(string_split(payload, '|'), lambda text: text <> '') AS texts
          FROM run_events WHERE event_type = 'copy_result')),
records AS (SELECT *, CASE WHEN json_valid(piece) THEN piece END AS record FROM pieces),
results AS (
    SELECT event_id, event_time, run_id, piece_no,
           record ->> 'Schema' AS schema_name, record ->> 'EntityName' AS entity_name,
           (record ->> 'Result') = 'true' AS result,
           CASE WHEN json_type(record, 'Duration') = 'VARCHAR' AND (record ->> 'Duration') SIMILAR TO '[0-9]{1,9}'
                THEN (record ->> 'Duration')::BIGINT END AS duration
    FROM records
    WHERE json_type(record, 'Schema') = 'VARCHAR' AND json_type(record, 'EntityName') = 'VARCHAR'
      AND json_type(record, 'Result') = 'BOOLEAN'),
last_results AS (
    FROM results
    QUALIFY row_number() OVER (PARTITION BY run_id, schema_name, entity_name
                               ORDER BY event_time DESC, event_id DESC, piece_no DESC) = 1)"""

LATEST_RUN_ENDS_CTE = """
ends AS (
    FROM run_events WHERE event_type = 'run_end'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) = 1)"""

_RUNS_CTE = f"""{LATEST_RUN_ENDS_CTE},
starts AS (
    FROM run_events WHERE event_type = 'run_start'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time, event_id) = 1),
runs AS (
    SELECT run_id, s.parent_run_id, s.system_name, s.logical_time, s.event_time AS start_date,
           e.event_time AS end_date,
           CASE WHEN e.event_id IS NULL THEN 'PROCESS' WHEN e.success THEN 'COMPLETE' ELSE 'FAILURE' END AS status
    FROM starts s LEFT JOIN ends e USING (run_id))"""

COPY_RESULTS_PARSE = f"""
WITH {_PIECES_CTE}
SELECT event_id, piece_no, p.run_id, r.result IS NOT NULL AS valid, schema_name, entity_name, result, duration
FROM pieces p LEFT JOIN results r USING (event_id, piece_no)"""

RUN_VERDICT = f"""
WITH {_PIECES_CTE}
SELECT run_id, count(result) AS results, count(*) FILTER (NOT result) AS failures, failures = 0 AS succeeded
FROM (SELECT DISTINCT run_id FROM run_events) LEFT JOIN last_results USING (run_id)
GROUP BY run_id"""

RUN_AUDIT = f"""
WITH {_RUNS_CTE}
SELECT run_id, replace(url_encode(coalesce(nullif(parent_run_id, ''), run_id)), '%20', '+') AS audit_run_id,
       system_name, start_date, end_date, status
FROM runs"""

ENTITY_AUDIT = f"""
WITH {_PIECES_CTE},
starts AS (
    FROM run_events WHERE event_type = 'entity_start' AND schema_name IS NOT NULL AND entity_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, schema_name, entity_name ORDER BY event_time, event_id) = 1)
SELECT run_id, schema_name, entity_name, s.event_time AS start_date,
       '/lake/' || system_name || '/raw/' || strftime(s.event_time, '%Y/%m/%d') || '/' || schema_name || '/'
           || entity_name || '/' || load_method || '/' || entity_name || '.csv' AS target_path,
       'CSV' AS target_format,
       CASE WHEN result THEN 'COMPLETE' WHEN NOT result THEN 'FAILURE' ELSE 'PROCESS' END AS status,
       CASE WHEN result IS NULL THEN 0 ELSE duration END AS duration
FROM starts s LEFT JOIN last_results USING (run_id, schema_name, entity_name)"""

OUTPUT_AUDIT = r"""
WITH starts AS (
    FROM run_events WHERE event_type = 'output_start' AND entity_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, entity_name ORDER BY event_time, event_id) = 1),
ends AS (
    FROM run_events WHERE event_type = 'output_end'
    QUALIFY row_number() OVER (PARTITION BY run_id, entity_name ORDER BY event_time DESC, event_id DESC) = 1)
SELECT run_id, entity_name, s.event_time AS start_date,
       s.system_name || '/' || strftime(s.event_time, '%Y/%m/%d') || '/' || entity_name AS target_path,
       CASE WHEN contains(entity_name, '.') THEN string_split(entity_name, '.')[-1] END AS target_format,
       CASE WHEN e.event_id IS NULL THEN 'PROCESS' WHEN e.success THEN 'COMPLETE' ELSE 'FAILURE' END AS status,
       trunc((epoch_us(e.event_time) - epoch_us(s.event_time)) / 1000000)::BIGINT AS duration
FROM starts s LEFT JOIN ends e USING (run_id, entity_name)"""

ERROR_LOG_APPEND = """
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY event_time, event_id))::INT AS line_no,
       '[ERROR]: ' || coalesce(payload, '') AS log_message
FROM (SELECT DISTINCT * FROM run_events WHERE event_type = 'error')"""

HIGH_WATER_MARKS = f"""
WITH {_RUNS_CTE},
marked AS (
    SELECT *, max(logical_time) FILTER (status = 'COMPLETE') OVER (PARTITION BY system_name) AS mark
    FROM runs WHERE logical_time IS NOT NULL)
SELECT system_name, count(*) AS runs, count(*) FILTER (status = 'COMPLETE') AS complete_runs, mark,
       count(*) FILTER (mark IS NULL OR logical_time > mark) AS runs_after_mark
FROM marked GROUP BY system_name, mark"""

AUDIT_LAKE_RECONCILE = f"""
WITH audited AS (
    SELECT target_path AS file_path, count(*) AS audit_rows, bool_or(status = 'COMPLETE') AS complete
    FROM ({ENTITY_AUDIT}) WHERE target_path IS NOT NULL GROUP BY target_path),
extracts AS (
    SELECT file_path, size_bytes FROM lake_files
    WHERE NOT is_dir AND regexp_matches(file_path, '^/lake/[^/]+/raw/[0-9]{{4}}/[0-9][0-9]/[0-9][0-9]/.', 's'))
SELECT file_path, 'missing' AS finding, audit_rows, NULL::BIGINT AS size_bytes
FROM audited ANTI JOIN extracts USING (file_path) WHERE complete
UNION ALL
SELECT file_path, 'leftover', audit_rows, size_bytes FROM audited JOIN extracts USING (file_path) WHERE NOT complete
UNION ALL
SELECT file_path, 'unaudited', 0, size_bytes FROM extracts ANTI JOIN audited USING (file_path)"""

RUN_TREE_ROLLUP = f"""
WITH RECURSIVE {_RUNS_CTE},
tree AS (
    SELECT run_id AS top_run_id, run_id, 0 AS depth FROM runs
    WHERE parent_run_id IS NULL OR parent_run_id NOT IN (SELECT run_id FROM runs)
    UNION ALL
    SELECT top_run_id, runs.run_id, depth + 1 FROM tree JOIN runs ON runs.parent_run_id = tree.run_id)
SELECT top_run_id, count(*) AS runs, max(depth) AS max_depth, count(*) FILTER (status = 'FAILURE') AS failed_runs,
       count(*) FILTER (status = 'PROCESS') AS unfinished_runs, min(start_date) AS first_start,
       max(end_date) AS last_end
FROM tree JOIN runs USING (run_id) GROUP BY top_run_id"""
