WITH v AS (SELECT DISTINCT * FROM vital_signs),
e AS (SELECT *, CASE WHEN regexp_full_match(time_stamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)') THEN TRY_CAST(regexp_replace(time_stamp, '(Z|\+00:00)$', '') AS TIMESTAMP) END AS et FROM v),
g AS (SELECT *, CASE WHEN et >= TIMESTAMP '1970-01-01 00:00:00' THEN et END AS valid FROM e),
b AS (SELECT *, max(valid) OVER (PARTITION BY topic_partition ORDER BY log_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS borrow FROM g)
SELECT topic_partition, log_offset, patient_id, COALESCE(valid, borrow) AS event_time, valid IS NULL AS repaired
FROM b WHERE COALESCE(valid, borrow) IS NOT NULL
