WITH ch AS (SELECT topic_partition, log_offset, log_time, json_extract_string(msg_value, '$.uuid') AS uuid,
              CASE WHEN json_type(msg_value, '$.titleId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(msg_value, '$.titleId') AS BIGINT) END AS title_id,
              COALESCE(CASE WHEN json_type(msg_value, '$.after.seasonId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(msg_value, '$.after.seasonId') AS INTEGER) END, CASE WHEN json_type(msg_value, '$.before.seasonId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(msg_value, '$.before.seasonId') AS INTEGER) END) AS season_id,
              CASE WHEN json_type(msg_value, '$.before.episodeCount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(msg_value, '$.before.episodeCount') AS INTEGER) END AS old_episode_count,
              CASE WHEN json_type(msg_value, '$.after.episodeCount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(msg_value, '$.after.episodeCount') AS INTEGER) END AS new_episode_count,
              try_strptime(replace(json_extract_string(msg_value, '$.createdAt'), chr(8239), ' '), '%b %-d, %Y, %-I:%M:%S %p') AS created_at
       FROM (SELECT DISTINCT * FROM raw_messages WHERE topic = 'production-changes')
       WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' AND json_extract_string(msg_value, '$.changeType') = 'season_length'
         AND try_strptime(replace(json_extract_string(msg_value, '$.createdAt'), chr(8239), ' '), '%b %-d, %Y, %-I:%M:%S %p') IS NOT NULL), tv AS (SELECT CASE WHEN json_type(msg_value, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(msg_value, '$.id') AS BIGINT) END AS title_id, json_extract_string(msg_value, '$.title') AS title,
              CASE WHEN json_type(msg_value, '$.onSchedule') = 'BOOLEAN' THEN CAST(json_extract_string(msg_value, '$.onSchedule') AS BOOLEAN) END AS on_schedule,
              log_time, topic_partition, log_offset
       FROM (SELECT DISTINCT * FROM raw_messages WHERE topic = 'titles') WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'),
en AS (SELECT ch.*, tv.title FROM ch JOIN tv ON tv.title_id = ch.title_id AND tv.log_time <= ch.created_at
       QUALIFY row_number() OVER (PARTITION BY ch.topic_partition, ch.log_offset
                                  ORDER BY tv.log_time DESC, tv.topic_partition DESC, tv.log_offset DESC) = 1),
w AS (SELECT *, make_timestamp((epoch_us(created_at) // 3600000000) * 3600000000) AS ws,
             max(created_at) OVER (PARTITION BY topic_partition ORDER BY log_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM en),
k AS (SELECT * FROM w WHERE seen IS NULL OR seen < ws + INTERVAL 70 MINUTE),
cnt AS (SELECT title_id, season_id, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, COUNT(*) AS change_count
        FROM k GROUP BY ALL),
lastep AS (SELECT title_id, season_id, ws, new_episode_count AS episode_count FROM k WHERE new_episode_count IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY title_id, season_id, ws ORDER BY log_time DESC, topic_partition DESC, log_offset DESC) = 1),
res AS (SELECT cnt.title_id, cnt.season_id, cnt.window_start, cnt.window_end, cnt.change_count, lastep.episode_count
        FROM cnt LEFT JOIN lastep ON cnt.title_id = lastep.title_id AND cnt.season_id IS NOT DISTINCT FROM lastep.season_id
                                  AND cnt.window_start = lastep.ws)
SELECT title_id, season_id, window_start,
       '{"titleId":' || CAST(title_id AS VARCHAR) || ',"seasonId":' || COALESCE(CAST(season_id AS VARCHAR), 'null') || '}' AS msg_key
FROM res
