-- History plus pending, pending files replacing their history namesakes.
with {{_scan}}
select file_id, row_seq, folder as source, object_id, centroids_x, centroids_y, aspect_ratio, area,
       frames, scores, counted, ground_truth
from scan
where folder = 'pending'
   or (folder = 'history' and file_id not in (select file_id from scan where folder = 'pending'))
