-- Recording files and their names.
with {{_scan}}
select distinct folder, file_id, name from scan
