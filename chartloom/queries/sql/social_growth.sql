with daily as (
    select track_id, platform, collected_date, coalesce(view_count, 0) as view_count
    from social_readings
    qualify row_number() over (
        partition by track_id, platform, collected_date order by created_at desc, reading_id desc) = 1
)
select *, lag(collected_date) over series as previous_date,
       view_count - lag(view_count) over series as view_gain,
       (view_count - lag(view_count) over series) / nullif(lag(view_count) over series, 0) as growth_rate
from daily
window series as (partition by track_id, platform order by collected_date)
