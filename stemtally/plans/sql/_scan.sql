-- Recording rows of both folders: *.csv names directly in the folder, NaN as
-- null, landed copies of a line collapsed.
scan as (
    {{_scan_select}}
)
