select p.id, p.track_id, p.prediction_date,
       coalesce(p.actual_outcome, l.is_hit) as actual_outcome, l.label_date as filled_from
from predictions p
left join popularity_labels l
    on p.actual_outcome is null and l.track_id = p.track_id and l.label_date >= p.prediction_date
qualify row_number() over (partition by p.id order by l.label_date, l.id) = 1
