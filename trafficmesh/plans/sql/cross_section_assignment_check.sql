WITH stated AS (SELECT DISTINCT MQ_ID15, NUMBER_DET FROM cross_sections),
assigned AS (SELECT MQ_ID15, count(DISTINCT DET_ID15) AS assigned FROM lane_assignments GROUP BY MQ_ID15),
both_sides AS (
    SELECT coalesce(s.MQ_ID15, a.MQ_ID15) AS MQ_ID15, s.NUMBER_DET AS number_det, coalesce(a.assigned, 0) AS assigned
    FROM stated s FULL OUTER JOIN assigned a ON a.MQ_ID15 = s.MQ_ID15
)
SELECT MQ_ID15, CAST(number_det AS INTEGER) AS number_det, CAST(assigned AS BIGINT) AS assigned
FROM both_sides WHERE number_det IS NULL OR number_det <> assigned
