-- Annotated objects per folder and name from the unbalanced feature rows.
with {{_scan}},
{{_features}},
o as (select folder, name, object_id, count(*) as n, avg(case when ground_truth then 1.0 else 0.0 end) as y
      from feat group by folder, name, object_id)
select folder, name, count(*) as n_objects, sum(n) as n_rows, sum(y) as y from o group by folder, name
