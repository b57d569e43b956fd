-- Listed files the scan skips.
select r.path, r.folder, r.file_id,
       case when r.file_id like '%/%' then 'subfolder' else 'extension' end as reason,
       coalesce(d.n, 0) as n_rows
from recordings r
left join (select folder, file_id, count(distinct row_seq) as n from detections group by folder, file_id) d
  using (folder, file_id)
where r.file_id like '%/%' or r.file_id not like '%.csv'
