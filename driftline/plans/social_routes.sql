-- Routed social events.
SELECT capture_time, did, time_us, collection, operation, rkey, value FROM {{social_routed}} r
