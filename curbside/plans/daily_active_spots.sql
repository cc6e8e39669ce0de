-- Per lot and date, distinct spots with a stay, a reservation, a reading, or any of them.
WITH st AS (SELECT DISTINCT SpotID, CAST(EntryTime AS DATE) AS day FROM parking_event WHERE EntryTime IS NOT NULL),
     re AS (SELECT DISTINCT SpotID, CAST(StartTime AS DATE) AS day FROM reservation WHERE StartTime IS NOT NULL),
     rd AS (SELECT DISTINCT SpotID, CAST(RecordTimestamp AS DATE) AS day FROM availability_record),
     al AS (SELECT * FROM st UNION SELECT * FROM re UNION SELECT * FROM rd)
SELECT s.LotID, al.day,
       count(*) FILTER (WHERE (al.SpotID, al.day) IN (SELECT (SpotID, day) FROM st)) AS spots_with_stay,
       count(*) FILTER (WHERE (al.SpotID, al.day) IN (SELECT (SpotID, day) FROM re)) AS spots_with_reservation,
       count(*) FILTER (WHERE (al.SpotID, al.day) IN (SELECT (SpotID, day) FROM rd)) AS spots_with_reading,
       count(*) AS spots_active
FROM al JOIN parking_spot s ON al.SpotID = s.SpotID
GROUP BY 1, 2
