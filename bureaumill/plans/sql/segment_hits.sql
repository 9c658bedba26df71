SELECT id, file_date, family, segment_code, order_in_segment, hit_offset, segment_text
FROM hits
