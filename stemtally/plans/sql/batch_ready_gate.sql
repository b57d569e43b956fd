-- Pending recording count and readiness.
select count(*) as n_files, count(*) >= 15 as ready
from recordings where folder = 'pending' and file_id like '%.csv' and file_id not like '%/%'
