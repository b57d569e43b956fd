-- Rows repeating the previous frame number of their track.
with {{_scan}},
p as (
    select *, lag(frames) over w as pf,
           (object_id is not distinct from lag(object_id) over w)
           and (centroids_x is not distinct from lag(centroids_x) over w)
           and (centroids_y is not distinct from lag(centroids_y) over w)
           and (aspect_ratio is not distinct from lag(aspect_ratio) over w)
           and (area is not distinct from lag(area) over w)
           and (frames is not distinct from lag(frames) over w)
           and (scores is not distinct from lag(scores) over w)
           and (counted is not distinct from lag(counted) over w)
           and (ground_truth is not distinct from lag(ground_truth) over w) as exact_repeat
    from scan
    window w as (partition by folder, file_id, object_id order by row_seq)
)
select folder, file_id, row_seq, object_id, frames, exact_repeat from p
where frames is not null and frames = pf
