-- A registered stand-in rule (a CTE named rule: rule_feature, rule_cutoff)
-- applied to the rows of a CTE named rule_input: y_pred when the scaled rule
-- feature exceeds the cut-off.
scored as (
    select r.*,
           coalesce(case m.rule_feature
               when 'centroids_x' then r.centroids_x when 'centroids_y' then r.centroids_y
               when 'aspect_ratio' then r.aspect_ratio when 'area' then r.area
               when 'frames' then r.frames when 'scores' then r.scores
               when 'velocity' then r.velocity when 'mean_velocity_fps' then r.mean_velocity_fps
               when 'std_area' then r.std_area when 'adj_std_area' then r.adj_std_area
               when 'dist_between_apps' then r.dist_between_apps
               when 'adjusted_frames' then r.adjusted_frames end > m.rule_cutoff, false) as y_pred
    from rule_input r, rule m
)
