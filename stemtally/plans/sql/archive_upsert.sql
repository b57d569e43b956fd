-- New history after moving every pending recording (header-only ones too).
-- History files keep their rows whatever their names are.
with moved as (
    select file_id from recordings
    where folder = 'pending' and file_id like '%.csv' and file_id not like '%/%'
)
select distinct file_id, row_seq, folder as source, object_id,
       case when isnan(centroids_x) then null else centroids_x end as centroids_x,
       case when isnan(centroids_y) then null else centroids_y end as centroids_y,
       case when isnan(aspect_ratio) then null else aspect_ratio end as aspect_ratio,
       case when isnan(area) then null else area end as area,
       frames,
       case when isnan(scores) then null else scores end as scores,
       counted, ground_truth
from detections
where (folder = 'pending' and file_id like '%.csv' and file_id not like '%/%')
   or (folder = 'history' and file_id not in (select file_id from moved))
