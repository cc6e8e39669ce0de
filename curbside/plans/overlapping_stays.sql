-- Pairs of closed stays of one spot that overlap, with the overlap in seconds.
WITH v AS (SELECT * FROM parking_event WHERE SpotID IS NOT NULL AND EntryTime IS NOT NULL AND ExitTime IS NOT NULL AND ExitTime > EntryTime)
SELECT a.EventID AS first_id, b.EventID AS second_id, a.SpotID,
       date_diff('second', greatest(a.EntryTime, b.EntryTime), least(a.ExitTime, b.ExitTime)) AS overlap_seconds
FROM v a JOIN v b ON a.SpotID = b.SpotID AND a.EventID < b.EventID
 AND a.EntryTime < b.ExitTime AND b.EntryTime < a.ExitTime
