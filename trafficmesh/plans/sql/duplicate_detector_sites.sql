SELECT DET_ID15, count(*) AS rows,
       count(*) FILTER (WHERE LAENGE_WGS84 IS NOT NULL AND BREITE_WGS84 IS NOT NULL) AS located,
       count(DISTINCT (MQ_KURZNAME, STRASSE, POSITION, SPUR, LAENGE_WGS84, BREITE_WGS84, INBETRIEBNAHME)) = 1 AS identical
FROM detector_sites
GROUP BY DET_ID15
HAVING count(*) >= 2
