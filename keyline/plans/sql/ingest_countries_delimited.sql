WITH m AS (SELECT DISTINCT * FROM raw_messages WHERE topic = 'country-csv' AND msg_value IS NOT NULL),
s AS (SELECT *, string_split(msg_value, ',') AS parts FROM m)
SELECT topic_partition, log_offset, msg_key AS country_key, parts[1] AS country_code, parts[2] AS country_name
FROM s WHERE len(parts) = 2
