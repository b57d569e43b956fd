-- Class balancing of feat: positives once (draw_id null), then P draws of the
-- negatives numbered in (file_id, row_seq) order; draw i takes negative
-- number (first 15 hex digits of md5('42:' || i)) mod N. Defines balanced.
neg as (
    select *, row_number() over (order by file_id, row_seq) - 1 as neg_index
    from feat where not ground_truth
),
counts as (
    select cast(sum(case when ground_truth then 1 else 0 end) as bigint) as p,
           cast(sum(case when ground_truth then 0 else 1 end) as bigint) as n
    from feat
),
draws as (
    select i as draw_id, ('0x' || substr(md5('42:' || cast(i as varchar)), 1, 15))::bigint % c.n as neg_index
    from counts c, range(c.p) t(i)
),
balanced as (
    select file_id, row_seq, cast(null as bigint) as draw_id, name, object_id, ground_truth,
           centroids_x, centroids_y, aspect_ratio, area, frames, scores, velocity,
           mean_velocity_fps, std_area, adj_std_area, dist_between_apps, adjusted_frames
    from feat where ground_truth
    union all
    select n.file_id, n.row_seq, d.draw_id, n.name, n.object_id, n.ground_truth,
           n.centroids_x, n.centroids_y, n.aspect_ratio, n.area, n.frames, n.scores, n.velocity,
           n.mean_velocity_fps, n.std_area, n.adj_std_area, n.dist_between_apps, n.adjusted_frames
    from draws d join neg n using (neg_index)
)
