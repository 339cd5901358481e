SELECT DISTINCT topic, topic_partition, log_offset, log_time, msg_key, msg_value
FROM raw_messages WHERE topic IN ('watch-starts', 'watch-ends', 'titles')
