with days as (
    select collected_date as day,
           count(distinct (track_id, platform)) as daily_rows,
           count(distinct created_at >= timestamp '2025-06-11') as loads,
           collected_date < date '2025-06-30' - 90 as expired
    from social_readings
    group by collected_date)
select day,
       if(expired, 0, daily_rows) as stored_rows,
       if(expired, 0, 1)::bigint as folders,
       (if(loads = 2, 2, 0) + expired::int)::bigint as superseded,
       case when expired then 'expired' when loads = 2 then 'compacted' else 'as written' end as state
from days
