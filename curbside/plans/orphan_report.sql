-- Per stored reference: non-null rows checked, NULL references, and rows with a missing parent.
SELECT 'parking_spot' AS child_table, 'LotID' AS child_column, count(c.LotID) AS checked, count(*) - count(c.LotID) AS null_refs,
       count(*) FILTER (WHERE c.LotID IS NOT NULL AND c.LotID NOT IN (SELECT LotID FROM parking_lot)) AS orphans FROM parking_spot c
UNION ALL SELECT 'sensor', 'SpotID', count(c.SpotID), count(*) - count(c.SpotID),
       count(*) FILTER (WHERE c.SpotID IS NOT NULL AND c.SpotID NOT IN (SELECT SpotID FROM parking_spot)) FROM sensor c
UNION ALL SELECT 'reservation', 'SpotID', count(c.SpotID), count(*) - count(c.SpotID),
       count(*) FILTER (WHERE c.SpotID IS NOT NULL AND c.SpotID NOT IN (SELECT SpotID FROM parking_spot)) FROM reservation c
UNION ALL SELECT 'parking_event', 'SpotID', count(c.SpotID), count(*) - count(c.SpotID),
       count(*) FILTER (WHERE c.SpotID IS NOT NULL AND c.SpotID NOT IN (SELECT SpotID FROM parking_spot)) FROM parking_event c
UNION ALL SELECT 'availability_record', 'SpotID', count(c.SpotID), count(*) - count(c.SpotID),
       count(*) FILTER (WHERE c.SpotID IS NOT NULL AND c.SpotID NOT IN (SELECT SpotID FROM parking_spot)) FROM availability_record c
UNION ALL SELECT 'reservation', 'DriverID', count(c.DriverID), count(*) - count(c.DriverID),
       count(*) FILTER (WHERE c.DriverID IS NOT NULL AND c.DriverID NOT IN (SELECT DriverID FROM driver)) FROM reservation c
UNION ALL SELECT 'parking_event', 'DriverID', count(c.DriverID), count(*) - count(c.DriverID),
       count(*) FILTER (WHERE c.DriverID IS NOT NULL AND c.DriverID NOT IN (SELECT DriverID FROM driver)) FROM parking_event c
