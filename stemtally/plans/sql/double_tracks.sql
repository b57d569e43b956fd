-- Pairs of tracks whose boxes overlap by half in most of their common frames.
with {{_scan}},
sized as (
    select folder, file_id, object_id, frames, row_seq, centroids_x as x, centroids_y as y,
           sqrt(area * aspect_ratio) as w, sqrt(area / aspect_ratio) as h
    from scan
    where isfinite(centroids_x) and isfinite(centroids_y) and isfinite(area) and isfinite(aspect_ratio)
      and area > 0 and aspect_ratio > 0 and frames is not null
),
boxes as (
    select * from sized
    qualify row_number() over (partition by folder, file_id, object_id, frames order by row_seq, x, y, w, h) = 1
),
shared as (
    select a.folder, a.file_id, a.object_id, b.object_id as other_id, a.w * a.h + b.w * b.h as areas,
           greatest(least(a.w, b.w, (a.w + b.w) / 2 - abs(a.x - b.x)), 0)
           * greatest(least(a.h, b.h, (a.h + b.h) / 2 - abs(a.y - b.y)), 0) as common
    from boxes a join boxes b
      on a.folder = b.folder and a.file_id = b.file_id and a.frames = b.frames and a.object_id < b.object_id
),
counted_tracks as (
    select distinct folder, file_id, object_id from scan
    where lower(regexp_replace(counted, '^\s+|\s+$', '', 'g')) in ('true', '1', '1.0')
)
select folder, file_id, object_id, other_id, count(*) as n_shared,
       count(*) filter (common / (areas - common) >= 0.5) as n_overlap,
       avg(common / (areas - common)) as mean_overlap,
       (folder, file_id, object_id) in (select (folder, file_id, object_id) from counted_tracks)
       and (folder, file_id, other_id) in (select (folder, file_id, object_id) from counted_tracks) as both_counted
from shared
group by folder, file_id, object_id, other_id
having 2 * count(*) filter (common / (areas - common) >= 0.5) > count(*)
