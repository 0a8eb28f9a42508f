-- Agent lines with their UTC arrival day, values unchanged.
SELECT line_id, STRFTIME(arrived_at AT TIME ZONE 'UTC', '%Y/%m/%d') AS day, value
FROM stream_lines WHERE channel = 'agent'
