WITH v AS (SELECT DISTINCT * FROM vital_signs),
e AS (SELECT *, CASE WHEN regexp_full_match(time_stamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)') THEN TRY_CAST(regexp_replace(time_stamp, '(Z|\+00:00)$', '') AS TIMESTAMP) END AS et FROM v),
p AS (SELECT *, make_timestamp((epoch_us(et) // 60000000) * 60000000) AS ws FROM e WHERE topic = 'pulse-events' AND et IS NOT NULL),
f AS (SELECT *, max(et) OVER (PARTITION BY topic_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM p),
c AS (SELECT patient_id, ws AS window_start, ws + INTERVAL 60 SECOND AS window_end, COUNT(*) AS bpm, max(et) AS latest_pulse
      FROM f WHERE seen IS NULL OR seen < ws + INTERVAL 65 SECOND GROUP BY ALL),
m AS (SELECT max(et) AS mx FROM p),
h AS (SELECT c.* FROM c, m WHERE c.window_end + INTERVAL 5 SECOND <= m.mx AND c.bpm > 100)
SELECT patient_id, window_start, window_end, bpm, latest_pulse FROM h
