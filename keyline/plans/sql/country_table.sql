WITH m AS (SELECT DISTINCT * FROM raw_messages WHERE topic = 'country-csv'),
s AS (SELECT *, string_split(msg_value, ',') AS parts FROM m),
k AS (SELECT * FROM s WHERE msg_value IS NULL OR len(parts) = 2
      QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY log_time DESC, topic_partition DESC, log_offset DESC) = 1)
SELECT msg_key AS country_key, parts[1] AS country_code, parts[2] AS country_name FROM k WHERE msg_value IS NOT NULL
