with entries as (
    select * from chart_entries
    qualify row_number() over (partition by track_id, chart_name, chart_date, region_code order by id) = 1
),
records as (
    select track_id,
           coalesce(sum(streams) filter (chart_date - release_date between 0 and 6), 0)::bigint as streams_first_week,
           coalesce(sum(streams) filter (chart_date - release_date between 0 and 29), 0)::bigint as streams_first_month,
           min(position) as peak_chart_position,
           count(distinct date_trunc('week', chart_date)) as chart_weeks
    from entries
    join tracks on tracks.id = track_id
    where release_date is not null
    group by track_id
),
threshold as (
    select streams_first_week from records
    qualify row_number() over (order by streams_first_week) = ceil(0.95 * count(*) over ())
)
select *, (select * from threshold) as hit_threshold,
       streams_first_week >= greatest((select * from threshold), 1000000) as is_hit
from records
