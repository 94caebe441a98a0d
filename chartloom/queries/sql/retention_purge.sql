select 'predictions' as table_name, id as row_id, track_id, prediction_date as row_date, count(*) as copies
from predictions
where prediction_date >= date '2025-06-30' - 365
group by id, track_id, prediction_date
union all
select 'social_readings', reading_id, track_id, collected_date, count(*)
from social_readings
where collected_date >= date '2025-06-30' - 90
group by reading_id, track_id, collected_date
