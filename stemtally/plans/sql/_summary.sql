-- The error summary of a CTE named report; defines summary.
summary as (
    select count(*) as n_names, max(abs(diff)) as max_diff, avg(abs(diff)) as mean_diff,
           max(error) as max_error, avg(error) as mean_error
    from report
)
