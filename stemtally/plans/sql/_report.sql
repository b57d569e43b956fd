-- Vote scored rows up to objects and count per name; defines report.
objects as (
    select name, object_id, avg(case when ground_truth then 1.0 else 0.0 end) as y,
           case when 2 * sum(case when y_pred then 1 else 0 end) > count(*) then 1.0 else 0.0 end as y_pred
    from scored group by name, object_id
),
counts_by_name as (
    select name, sum(y) as y, sum(y_pred) as y_pred from objects group by name
),
report as (
    select name, y, y_pred, y - y_pred as diff,
           case when y <> 0 then 100 * abs(y - y_pred) / y
                when y - y_pred <> 0 then 'Infinity'::double end as error
    from counts_by_name
)
