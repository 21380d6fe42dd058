-- The device type of the column device.
CASE WHEN regexp_matches(device, 'Mobile|Android|iPhone') THEN 'Mobile' ELSE 'Desktop' END
