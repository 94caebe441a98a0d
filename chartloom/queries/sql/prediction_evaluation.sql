with known as (
    select model_name, model_version, predicted_probability as p, actual_outcome as hit,
           rank() over (partition by model_name, model_version order by predicted_probability)
               + (count(*) over (partition by model_name, model_version, predicted_probability) - 1) / 2 as mid_rank
    from predictions
    where predicted_probability is not null and actual_outcome is not null
),
counts as (
    select model_name, model_version, count(*) as n, count(*) filter (hit) as yes,
           sum(mid_rank) filter (hit) as rank_sum,
           count(*) filter (hit and p >= 0.5) as tp, count(*) filter (not hit and p >= 0.5) as fp,
           count(*) filter (hit and p < 0.5) as fn, sqrt(avg((p - hit::int) ^ 2)) as rmse
    from known
    group by all
)
select model_name, model_version, logged as predictions,
       coalesce(n, 0) as evaluated, coalesce(yes, 0) as hits,
       (rank_sum - yes * (yes + 1) / 2) / nullif(yes * (n - yes), 0) as auc_score,
       tp / nullif(tp + fp, 0) as "precision", tp / nullif(tp + fn, 0) as recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) as f1_score, rmse
from (select model_name, model_version, count(*) as logged from predictions group by all)
left join counts using (model_name, model_version)
