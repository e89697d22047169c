"""DuckDB reference SQL for the expected results of the exchange queries."""

MESSAGES_CTE = """
messages AS (SELECT DISTINCT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS record FROM topic_messages),
manifests AS (
    SELECT topic, partition_no, msg_offset, sent_at, record ->> 'Filename' AS filename,
           CASE WHEN json_type(record, 'SrcPath') = 'VARCHAR' THEN record ->> 'SrcPath' END AS src_path,
           CASE WHEN json_type(record, 'DstPath') = 'VARCHAR' THEN record ->> 'DstPath' END AS dst_path
    FROM messages WHERE json_type(record, 'Filename') = 'VARCHAR'),
outgoing AS (FROM manifests WHERE topic = 'manifest_out'),
incoming AS (FROM manifests WHERE topic = 'manifest_in')"""

EXPORT_AND_ANNOUNCE = """
WITH datasets AS (
    SELECT split_part(file_path, '/', 3) AS site, '20240630_' || split_part(file_path, '/', 5) AS filename,
           file_path AS src_path, 'exchange/in/' || site || '/' AS dst_path,
           length(coalesce(body, '')) AS exported_chars
    FROM lake_files WHERE NOT is_dir AND file_path SIMILAR TO '/lake/[^/]+/outbox/[^/]+')
SELECT site, (row_number() OVER (PARTITION BY site ORDER BY filename) - 1)::VARCHAR AS msg_key,
       json_object('Filename', filename, 'SrcPath', src_path, 'DstPath', dst_path)::VARCHAR AS msg_value,
       filename, src_path, dst_path, exported_chars
FROM datasets"""

MANIFEST_DELIVERY_CHECK = f"""
WITH {MESSAGES_CTE},
announced AS (
    SELECT filename, count(*) OVER (PARTITION BY filename) AS announcements, sent_at AS first_sent_at, src_path,
           EXISTS (FROM lake_files WHERE file_path = src_path AND NOT is_dir) AS source_exists
    FROM outgoing QUALIFY row_number() OVER (PARTITION BY filename ORDER BY sent_at, partition_no, msg_offset) = 1)
SELECT a.*, count(i.sent_at) AS replies, min(i.sent_at) AS first_reply_at
FROM announced a LEFT JOIN incoming i ON i.filename = a.filename AND i.sent_at >= first_sent_at GROUP BY ALL"""
