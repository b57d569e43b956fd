-- Class counts and balancing weights of the unbalanced training rows.
with {{_scan_merged}},
{{_features}}
select ground_truth, count(*) as n_rows,
       cast(sum(count(*)) over () as double) / (2.0 * count(*)) as weight
from feat group by ground_truth
