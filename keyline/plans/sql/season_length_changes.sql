WITH ch AS (SELECT topic_partition, log_offset, log_time, json_extract_string(msg_value, '$.uuid') AS uuid,
              CASE WHEN json_type(msg_value, '$.titleId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(msg_value, '$.titleId') AS BIGINT) END AS title_id,
              COALESCE(CASE WHEN json_type(msg_value, '$.after.seasonId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(msg_value, '$.after.seasonId') AS INTEGER) END, CASE WHEN json_type(msg_value, '$.before.seasonId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(msg_value, '$.before.seasonId') AS INTEGER) END) AS season_id,
              CASE WHEN json_type(msg_value, '$.before.episodeCount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(msg_value, '$.before.episodeCount') AS INTEGER) END AS old_episode_count,
              CASE WHEN json_type(msg_value, '$.after.episodeCount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(msg_value, '$.after.episodeCount') AS INTEGER) END AS new_episode_count,
              try_strptime(replace(json_extract_string(msg_value, '$.createdAt'), chr(8239), ' '), '%b %-d, %Y, %-I:%M:%S %p') AS created_at
       FROM (SELECT DISTINCT * FROM raw_messages WHERE topic = 'production-changes')
       WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' AND json_extract_string(msg_value, '$.changeType') = 'season_length'
         AND try_strptime(replace(json_extract_string(msg_value, '$.createdAt'), chr(8239), ' '), '%b %-d, %Y, %-I:%M:%S %p') IS NOT NULL)
SELECT topic_partition, log_offset, uuid, title_id, season_id, old_episode_count, new_episode_count, created_at FROM ch
