SELECT row_id AS request_id, base_points, points, score FROM $scores WHERE origin = 'live'
