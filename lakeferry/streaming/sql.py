"""DuckDB reference SQL for the expected results of the streaming queries once all input has been processed."""

from lakeferry.plans.audit.sql import LATEST_RUN_ENDS_CTE
from lakeferry.plans.exchange.sql import MESSAGES_CTE
from lakeferry.plans.planning.sql import (
    CURRENT_BASELINES_CTE,
    FEED_CTE,
    LATEST_LINE_QUALIFY,
)

MANIFEST_STREAM_CONSUME = f"""
WITH {MESSAGES_CTE}
SELECT topic, partition_no, msg_offset, m.sent_at,
       CASE WHEN msg_key SIMILAR TO '[0-9]{{1,9}}' THEN msg_key::INT END AS key_index,
       CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN filename IS NULL THEN 'other' ELSE 'manifest' END AS state,
       filename, src_path, dst_path
FROM messages m LEFT JOIN manifests USING (topic, partition_no, msg_offset)"""

STREAM_MANIFEST_REPLY_MATCH = f"""
WITH {MESSAGES_CTE}
SELECT o.partition_no AS out_partition, o.msg_offset AS out_offset, i.partition_no AS in_partition,
       i.msg_offset AS in_offset, filename, o.sent_at, i.sent_at AS replied_at
FROM outgoing o JOIN incoming i USING (filename) WHERE i.sent_at BETWEEN o.sent_at AND o.sent_at + INTERVAL 6 HOURS"""

STREAM_BASELINE_UPSERT = f"""
WITH {FEED_CTE}, {CURRENT_BASELINES_CTE}
SELECT client_id, product_id, week_start, coalesce(qty, input_qty) AS input_qty,
       if(qty IS NULL, need_processing, 1) AS need_processing, file_id, line_no
FROM current_baselines FULL JOIN (FROM valid {LATEST_LINE_QUALIFY}) USING (client_id, product_id, week_start)"""

STREAM_OPERATION_CURRENT = """
SELECT id, committed_at, stamp, enterpriseid, stat_id, translate(ext_status, chr(10) || chr(13), '') AS ext_status,
       count(DISTINCT committed_at) OVER (PARTITION BY id) AS versions
FROM operation_log
QUALIFY row_number() OVER (PARTITION BY id ORDER BY committed_at DESC) = 1 AND removedate IS NULL"""

STREAM_HOURLY_CONTROL_COUNTS = """
SELECT date_trunc('hour', stamp) AS hour_start, count(*) AS received_rows, count(DISTINCT version) AS versions,
       count(DISTINCT version) FILTER (removedate IS NOT NULL) AS deletions,
       count(DISTINCT version) FILTER (committed_at > stamp + INTERVAL 1 HOUR) AS late_versions
FROM (SELECT *, (id, committed_at) AS version FROM operation_log WHERE stamp IS NOT NULL) GROUP BY ALL"""

STREAM_RUN_STATUS = f"""
WITH {LATEST_RUN_ENDS_CTE},
runs AS (
    SELECT run_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
           count(DISTINCT (schema_name, entity_name))
               FILTER (event_type = 'entity_start' AND schema_name IS NOT NULL AND entity_name IS NOT NULL) AS entities,
           count(DISTINCT event_id) FILTER (event_type = 'error') AS errors
    FROM run_events GROUP BY run_id)
SELECT runs.*,
       CASE WHEN success THEN 'COMPLETE' WHEN event_id IS NOT NULL THEN 'FAILURE'
            WHEN last_event_time < max(last_event_time) OVER () - INTERVAL 240 MINUTES THEN 'STALLED'
            ELSE 'PROCESS' END AS status
FROM runs LEFT JOIN ends USING (run_id)"""
