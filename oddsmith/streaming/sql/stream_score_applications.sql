SELECT request_id, make_timestamp(epoch_us(applied_at)) AS applied_at, score, unbinned
FROM $scores JOIN $live_requests ON request_id = row_id
WHERE origin = 'live'
