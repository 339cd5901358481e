WITH s AS (SELECT CASE WHEN regexp_full_match(json_extract_string(msg_value, '$.sessionId'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(msg_value, '$.sessionId') AS BIGINT) END AS session_id,
              CASE WHEN regexp_full_match(json_extract_string(msg_value, '$.titleId'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(msg_value, '$.titleId') AS BIGINT) END AS title_id,
              try_strptime(replace(json_extract_string(msg_value, '$.createdAt'), chr(8239), ' '), '%b %-d, %Y, %-I:%M:%S %p') AS created_at
       FROM (SELECT DISTINCT * FROM raw_messages WHERE topic = 'watch-starts') WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'),
e AS (SELECT CASE WHEN regexp_full_match(json_extract_string(msg_value, '$.sessionId'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(msg_value, '$.sessionId') AS BIGINT) END AS session_id,
              CASE WHEN regexp_full_match(json_extract_string(msg_value, '$.titleId'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(msg_value, '$.titleId') AS BIGINT) END AS title_id,
              try_strptime(replace(json_extract_string(msg_value, '$.createdAt'), chr(8239), ' '), '%b %-d, %Y, %-I:%M:%S %p') AS created_at
       FROM (SELECT DISTINCT * FROM raw_messages WHERE topic = 'watch-ends') WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'),
titles AS (WITH tv AS (SELECT CASE WHEN json_type(msg_value, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(msg_value, '$.id') AS BIGINT) END AS title_id, json_extract_string(msg_value, '$.title') AS title,
              CASE WHEN json_type(msg_value, '$.onSchedule') = 'BOOLEAN' THEN CAST(json_extract_string(msg_value, '$.onSchedule') AS BOOLEAN) END AS on_schedule,
              log_time, topic_partition, log_offset
       FROM (SELECT DISTINCT * FROM raw_messages WHERE topic = 'titles') WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT')
SELECT title_id, title, on_schedule FROM tv WHERE title_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY log_time DESC, topic_partition DESC, log_offset DESC) = 1),
later AS (SELECT a.session_id, a.created_at, min(b.created_at) AS next_start
          FROM (SELECT DISTINCT session_id, created_at FROM s) a LEFT JOIN s b ON a.session_id = b.session_id AND b.created_at > a.created_at GROUP BY ALL),
finished AS (SELECT l.session_id, l.created_at, min(e.created_at) AS end_at
             FROM later l JOIN e ON e.session_id = l.session_id AND e.created_at >= l.created_at AND (l.next_start IS NULL OR e.created_at < l.next_start) GROUP BY ALL)
SELECT s.title_id, CAST(s.created_at AS DATE) AS day, any_value(titles.title) AS title, count(*) AS started, count(f.end_at) AS finished,
       CAST(coalesce(sum(epoch(f.end_at) - epoch(s.created_at)), 0) AS BIGINT) AS watch_seconds
FROM s LEFT JOIN finished f ON s.session_id = f.session_id AND s.created_at = f.created_at LEFT JOIN titles ON titles.title_id = s.title_id
WHERE s.created_at IS NOT NULL GROUP BY s.title_id, day
