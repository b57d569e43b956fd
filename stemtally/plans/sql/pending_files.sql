-- Pending recordings not already in history with the same modification time.
select p.path, p.file_id, p.landed_at, p.modified_at,
       exists (select 1 from recordings h where h.folder = 'history' and h.file_id = p.file_id) as redelivery
from recordings p
where p.folder = 'pending' and p.file_id like '%.csv' and p.file_id not like '%/%'
  and not exists (select 1 from recordings h where h.folder = 'history' and h.file_id = p.file_id
                  and h.modified_at is not distinct from p.modified_at)
