-- Refined history of vehicle 11.
SELECT * FROM {{refined_positions}} r WHERE vehicle_id = 11
