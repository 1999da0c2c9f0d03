-- The stored records and every delivery as one more of them.
SELECT * EXCLUDE (tag_set) FROM $snapshots
UNION ALL BY NAME
SELECT * EXCLUDE (delivery_id, received_at) FROM $deliveries
