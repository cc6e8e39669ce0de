-- Spots whose SpotID is not among the spots of 'Active' reservations (SQL NOT IN).
SELECT SpotID, SpotType, Status, LotID
FROM parking_spot
WHERE SpotID NOT IN (SELECT SpotID FROM reservation WHERE Status = 'Active')
