WITH m AS (SELECT DISTINCT * FROM raw_messages WHERE topic = 'crypto-tweets'),
p AS (SELECT topic_partition, log_offset, CASE WHEN json_type(msg_value, '$.CreatedAt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(msg_value, '$.CreatedAt') AS BIGINT) END AS created_at, CASE WHEN json_type(msg_value, '$.Id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(msg_value, '$.Id') AS BIGINT) END AS id,
             json_extract_string(msg_value, '$.Lang') AS lang,
             CASE WHEN json_type(msg_value, '$.Retweet') = 'BOOLEAN' THEN CAST(json_extract_string(msg_value, '$.Retweet') AS BOOLEAN) END AS retweet,
             json_extract_string(msg_value, '$.Text') AS text
      FROM m WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT')
SELECT topic_partition, log_offset, id, created_at, lang,
       CASE WHEN COALESCE(lang = 'en', false) THEN text ELSE 'translate' || text END AS text
FROM p WHERE NOT COALESCE(retweet, false)
