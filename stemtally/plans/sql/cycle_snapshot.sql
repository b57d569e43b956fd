-- Pending files of the cycle at 2026-12-20 02:00.
select r.path, r.file_id, r.landed_at, coalesce(d.n, 0) as n_rows
from recordings r
left join (select file_id, count(*) as n from detections where folder = 'pending' group by file_id) d using (file_id)
where r.folder = 'pending' and r.file_id like '%.csv' and r.file_id not like '%/%'
  and r.landed_at <= timestamp '2026-12-20 02:00:00'
