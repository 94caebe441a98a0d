with key_values(table_name, key_columns, n, has_null) as (
    select 'youtube_videos', 'video_id', count(*),
           video_id is null
    from youtube_videos group by video_id
    union all
    select 'artists', 'spotify_id', count(*),
           spotify_id is null
    from artists group by spotify_id
    union all
    select 'artists', 'normalized_name', count(*),
           normalized_name is null
    from artists group by normalized_name
    union all
    select 'tracks', 'spotify_id', count(*),
           spotify_id is null
    from tracks group by spotify_id
    union all
    select 'audio_features', 'track_id', count(*),
           track_id is null
    from audio_features group by track_id
    union all
    select 'chart_entries', 'track_id,chart_name,chart_date,region_code', count(*),
           track_id is null or chart_name is null or chart_date is null or region_code is null
    from chart_entries group by track_id, chart_name, chart_date, region_code
    union all
    select 'social_readings', 'track_id,platform,collected_date', count(*),
           track_id is null or platform is null or collected_date is null
    from social_readings group by track_id, platform, collected_date
    union all
    select 'popularity_labels', 'track_id,label_date', count(*),
           track_id is null or label_date is null
    from popularity_labels group by track_id, label_date
)
select table_name, key_columns,
       sum(n)::bigint as row_count,
       sum(if(has_null, n, 0))::bigint as null_key_rows,
       count(*) filter (not has_null and n > 1) as duplicate_keys,
       sum(if(has_null, 0, n - 1))::bigint as surplus_rows,
       count(*) filter (not has_null and n > 1) = 0 as passed
from key_values
group by table_name, key_columns
