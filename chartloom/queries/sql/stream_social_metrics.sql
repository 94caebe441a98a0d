with ranked as (
    select *, time_bucket(interval 6 hours, created_at) as window_start,
           row_number() over (partition by time_bucket(interval 6 hours, created_at), platform, track_id
                              order by created_at desc, reading_id desc) = 1 as is_last
    from (select distinct * from social_readings)
)
select window_start, platform, count(*) as readings, count(distinct track_id) as tracks,
       coalesce(sum(view_count) filter (is_last), 0)::bigint as total_views,
       coalesce(sum(like_count) filter (is_last), 0)::bigint as total_likes
from ranked
group by all
