-- Recording rows of the pending folder.
scan_all as (
    {{_scan_select}}
),
scan as (select * from scan_all where folder = 'pending')
