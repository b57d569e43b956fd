-- Feature CTEs over a CTE named scan (folder, file_id, name, row_seq and the nine
-- fields); defines feat, the scaled feature rows.
vel as (
    select *,
           (centroids_x - lag(centroids_x) over w)
             / nullif(cast(frames - lag(frames) over w as double), 0) as v_raw
    from scan
    window w as (partition by folder, file_id, object_id order by row_seq)
),
dir as (
    select folder, file_id, coalesce(avg(v_raw) < 0, false) as flipped
    from vel group by folder, file_id
),
trk as (
    select folder, file_id, object_id,
           min(frames) as first_frame,
           cast(max(frames) - min(frames) as double) as span,
           avg(v_raw) as mean_raw,
           stddev_samp(area) as std_area
    from vel group by folder, file_id, object_id
),
rowsx as (
    select v.folder, v.file_id, v.name, v.row_seq, v.object_id,
           v.ground_truth not in ('False Positive', '0', '0.0') or v.ground_truth is null as gt,
           v.centroids_x, v.centroids_y, v.aspect_ratio, v.area, t.span, v.scores,
           case when d.flipped then -v.v_raw else v.v_raw end as velocity,
           case when d.flipped then -t.mean_raw else t.mean_raw end as mean_velocity_fps,
           t.std_area,
           t.std_area / nullif(t.span, 0) as adj_std_area,
           t.first_frame
    from vel v
    join dir d using (folder, file_id)
    join trk t using (folder, file_id, object_id)
    where lower(regexp_replace(v.counted, '^\s+|\s+$', '', 'g')) in ('true', '1', '1.0')
),
ctrk as (
    select distinct folder, file_id, object_id, first_frame from rowsx
),
gap as (
    select folder, file_id, object_id,
           cast(case when lag(object_id) over w is null then first_frame
                     else first_frame - lag(first_frame) over w end as double) as dist_between_apps
    from ctrk
    window w as (partition by folder, file_id order by object_id)
),
mm as (
    select folder, file_id, min(mean_velocity_fps) as lo, max(mean_velocity_fps) as hi
    from rowsx group by folder, file_id
),
unscaled as (
    select r.folder, r.file_id, r.name, r.row_seq, r.object_id, r.gt as ground_truth,
           r.centroids_x, r.centroids_y, r.aspect_ratio, r.area, r.span as frames, r.scores,
           r.velocity, r.mean_velocity_fps, r.std_area, r.adj_std_area, g.dist_between_apps,
           r.span * ((r.mean_velocity_fps - m.lo)
                     / case when m.hi - m.lo < 2.22e-15 then 1 else m.hi - m.lo end) as adjusted_frames
    from rowsx r
    join gap g using (folder, file_id, object_id)
    join mm m using (folder, file_id)
),
q as (
    select folder, file_id,
        quantile_cont(centroids_x, [0.25, 0.5, 0.75]) as q_centroids_x,
        quantile_cont(centroids_y, [0.25, 0.5, 0.75]) as q_centroids_y,
        quantile_cont(aspect_ratio, [0.25, 0.5, 0.75]) as q_aspect_ratio,
        quantile_cont(area, [0.25, 0.5, 0.75]) as q_area,
        quantile_cont(frames, [0.25, 0.5, 0.75]) as q_frames,
        quantile_cont(scores, [0.25, 0.5, 0.75]) as q_scores,
        quantile_cont(velocity, [0.25, 0.5, 0.75]) as q_velocity,
        quantile_cont(mean_velocity_fps, [0.25, 0.5, 0.75]) as q_mean_velocity_fps,
        quantile_cont(std_area, [0.25, 0.5, 0.75]) as q_std_area,
        quantile_cont(adj_std_area, [0.25, 0.5, 0.75]) as q_adj_std_area,
        quantile_cont(dist_between_apps, [0.25, 0.5, 0.75]) as q_dist_between_apps,
        quantile_cont(adjusted_frames, [0.25, 0.5, 0.75]) as q_adjusted_frames
    from unscaled group by folder, file_id
),
scaled as (
    select u.folder, u.file_id, u.name, u.row_seq, u.object_id, u.ground_truth,
        (u.centroids_x - q.q_centroids_x[2]) / coalesce(case when q.q_centroids_x[3] - q.q_centroids_x[1] < 2.22e-15 then 1 else q.q_centroids_x[3] - q.q_centroids_x[1] end, 1) as centroids_x,
        (u.centroids_y - q.q_centroids_y[2]) / coalesce(case when q.q_centroids_y[3] - q.q_centroids_y[1] < 2.22e-15 then 1 else q.q_centroids_y[3] - q.q_centroids_y[1] end, 1) as centroids_y,
        (u.aspect_ratio - q.q_aspect_ratio[2]) / coalesce(case when q.q_aspect_ratio[3] - q.q_aspect_ratio[1] < 2.22e-15 then 1 else q.q_aspect_ratio[3] - q.q_aspect_ratio[1] end, 1) as aspect_ratio,
        (u.area - q.q_area[2]) / coalesce(case when q.q_area[3] - q.q_area[1] < 2.22e-15 then 1 else q.q_area[3] - q.q_area[1] end, 1) as area,
        (u.frames - q.q_frames[2]) / coalesce(case when q.q_frames[3] - q.q_frames[1] < 2.22e-15 then 1 else q.q_frames[3] - q.q_frames[1] end, 1) as frames,
        (u.scores - q.q_scores[2]) / coalesce(case when q.q_scores[3] - q.q_scores[1] < 2.22e-15 then 1 else q.q_scores[3] - q.q_scores[1] end, 1) as scores,
        (u.velocity - q.q_velocity[2]) / coalesce(case when q.q_velocity[3] - q.q_velocity[1] < 2.22e-15 then 1 else q.q_velocity[3] - q.q_velocity[1] end, 1) as velocity,
        (u.mean_velocity_fps - q.q_mean_velocity_fps[2]) / coalesce(case when q.q_mean_velocity_fps[3] - q.q_mean_velocity_fps[1] < 2.22e-15 then 1 else q.q_mean_velocity_fps[3] - q.q_mean_velocity_fps[1] end, 1) as mean_velocity_fps,
        (u.std_area - q.q_std_area[2]) / coalesce(case when q.q_std_area[3] - q.q_std_area[1] < 2.22e-15 then 1 else q.q_std_area[3] - q.q_std_area[1] end, 1) as std_area,
        (u.adj_std_area - q.q_adj_std_area[2]) / coalesce(case when q.q_adj_std_area[3] - q.q_adj_std_area[1] < 2.22e-15 then 1 else q.q_adj_std_area[3] - q.q_adj_std_area[1] end, 1) as adj_std_area,
        (u.dist_between_apps - q.q_dist_between_apps[2]) / coalesce(case when q.q_dist_between_apps[3] - q.q_dist_between_apps[1] < 2.22e-15 then 1 else q.q_dist_between_apps[3] - q.q_dist_between_apps[1] end, 1) as dist_between_apps,
        (u.adjusted_frames - q.q_adjusted_frames[2]) / coalesce(case when q.q_adjusted_frames[3] - q.q_adjusted_frames[1] < 2.22e-15 then 1 else q.q_adjusted_frames[3] - q.q_adjusted_frames[1] end, 1) as adjusted_frames
    from unscaled u join q using (folder, file_id)
),
feat as (select * from scaled
where centroids_x is not null and centroids_y is not null and aspect_ratio is not null
  and area is not null and frames is not null and scores is not null and velocity is not null
  and mean_velocity_fps is not null and std_area is not null and adj_std_area is not null
  and dist_between_apps is not null and adjusted_frames is not null)
