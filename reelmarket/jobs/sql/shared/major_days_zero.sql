-- The days 0 of the major releases.
-- uses: days_zero, major_releases
SELECT * FROM days_zero WHERE row_id IN (SELECT row_id FROM major_releases)
