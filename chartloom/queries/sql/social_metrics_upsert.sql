select track_id, platform, collected_date, platform_track_id,
       coalesce(view_count, 0) as view_count, coalesce(like_count, 0) as like_count,
       coalesce(comment_count, 0) as comment_count, coalesce(share_count, 0) as share_count,
       coalesce(video_count, 0) as video_count, engagement_rate,
       coalesce(additional_data, '{}') as additional_data, created_at,
       count(distinct reading_id) over (partition by track_id, platform, collected_date) as readings
from social_readings
qualify row_number() over (
    partition by track_id, platform, collected_date order by created_at desc, reading_id desc) = 1
