with daily as (
    select track_id, platform, collected_date, coalesce(view_count, 0) as views,
           greatest(view_count, 0) + 5 * greatest(like_count, 0) + 10 * greatest(comment_count, 0)
               + 20 * greatest(share_count, 0) + 50 * greatest(video_count, 0) as engagement
    from social_readings
    qualify row_number() over (
        partition by track_id, platform, collected_date order by created_at desc, reading_id desc) = 1
),
days as (select track_id, collected_date, count(*) as platforms_read from daily group by all),
latest as (
    select d.*, m.platform, arg_max(m.engagement, m.collected_date) as engagement
    from days d
    join daily m on m.track_id = d.track_id and m.collected_date <= d.collected_date
    group by all
),
buzz as (
    select track_id, collected_date, platforms_read, ln(1 + sum(engagement)) as buzz_score
    from latest
    group by all
)
select collected_date,
       row_number() over (partition by collected_date order by buzz_score desc, track_id) as buzz_rank,
       track_id, t.name as track_name, buzz_score,
       buzz_score - lag(buzz_score, 1, 0) over (partition by track_id order by collected_date) as buzz_change,
       platforms_read
from buzz
left join tracks t on t.id = track_id
