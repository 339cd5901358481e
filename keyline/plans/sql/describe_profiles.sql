WITH m AS (SELECT DISTINCT * FROM raw_messages WHERE topic = 'user-profiles'),
o AS (SELECT topic_partition, log_offset, json_extract_string(msg_value, '$.userId') AS user_id,
             json_extract_string(msg_value, '$.firstName') AS first_name,
             json_extract_string(msg_value, '$.lastName') AS last_name,
             json_extract_string(msg_value, '$.countryCode') AS country_code,
             TRY_CAST(json_extract_string(msg_value, '$.rating') AS DOUBLE) AS rating
      FROM m WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT')
SELECT topic_partition, log_offset, user_id,
       first_name || ' ' || upper(last_name) || ' from ' || country_code || ' has a rating of '
       || CAST(rating AS VARCHAR) || ' stars. '
       || CASE WHEN rating < 2.5 THEN 'Poor' WHEN rating <= 4.2 THEN 'Good' ELSE 'Excellent' END AS description
FROM o
