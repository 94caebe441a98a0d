select count(*) as total_videos,
       coalesce(avg(view_count), 0) as avg_views,
       coalesce(max(view_count), 0) as max_views,
       coalesce(avg(like_count), 0) as avg_likes,
       count(distinct channel_title) as unique_channels,
       min(published_at) as earliest_video,
       max(published_at) as latest_video
from youtube_videos
