-- Counted rows.
with {{_scan}}
select folder, file_id, row_seq, object_id from scan
where lower(regexp_replace(counted, '^\s+|\s+$', '', 'g')) in ('true', '1', '1.0')
