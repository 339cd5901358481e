WITH v AS (SELECT DISTINCT * FROM vital_signs),
e AS (SELECT *, CASE WHEN regexp_full_match(time_stamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)') THEN TRY_CAST(regexp_replace(time_stamp, '(Z|\+00:00)$', '') AS TIMESTAMP) END AS et FROM v),
p AS (SELECT * FROM e WHERE topic = 'pulse-events' AND et IS NOT NULL),
t AS (SELECT * FROM e WHERE topic = 'body-temp-events' AND et IS NOT NULL),
x AS (SELECT p.patient_id, greatest(p.et, t.et) AS pt FROM p JOIN t ON p.patient_id = t.patient_id
      AND t.et >= p.et - INTERVAL 60 SECOND AND t.et <= p.et + INTERVAL 60 SECOND)
SELECT patient_id, make_timestamp((epoch_us(pt) // 60000000) * 60000000) AS window_start,
       make_timestamp((epoch_us(pt) // 60000000) * 60000000) + INTERVAL 60 SECOND AS window_end,
       COUNT(*) AS pair_count
FROM x GROUP BY ALL
