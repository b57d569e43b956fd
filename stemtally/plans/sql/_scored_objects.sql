-- Per folder and object of the production model's unbalanced predictions.
objects as (
    select folder, name, object_id, count(*) as n_rows,
           sum(case when y_pred then 1 else 0 end) as n_positive,
           avg(case when ground_truth then 1.0 else 0.0 end) as y,
           case when 2 * sum(case when y_pred then 1 else 0 end) > count(*) then 1 else 0 end as y_pred
    from scored group by folder, name, object_id
)
