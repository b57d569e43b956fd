-- Recording rows of both folders.
with {{_scan}}
select * from scan
