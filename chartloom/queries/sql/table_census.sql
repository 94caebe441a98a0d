with counts as (
    select 'chart_payloads' as table_name, count(*) as row_count, count(columns(*)) from chart_payloads
    union all by name
    select 'video_payloads' as table_name, count(*) as row_count, count(columns(*)) from video_payloads
    union all by name
    select 'catalog_payloads' as table_name, count(*) as row_count, count(columns(*)) from catalog_payloads
    union all by name
    select 'chart_data' as table_name, count(*) as row_count, count(columns(*)) from chart_data
    union all by name
    select 'youtube_videos' as table_name, count(*) as row_count, count(columns(*)) from youtube_videos
    union all by name
    select 'artists' as table_name, count(*) as row_count, count(columns(*)) from artists
    union all by name
    select 'tracks' as table_name, count(*) as row_count, count(columns(*)) from tracks
    union all by name
    select 'audio_features' as table_name, count(*) as row_count, count(columns(*)) from audio_features
    union all by name
    select 'chart_entries' as table_name, count(*) as row_count, count(columns(*)) from chart_entries
    union all by name
    select 'social_readings' as table_name, count(*) as row_count, count(columns(*)) from social_readings
    union all by name
    select 'popularity_labels' as table_name, count(*) as row_count, count(columns(*)) from popularity_labels
    union all by name
    select 'predictions' as table_name, count(*) as row_count, count(columns(*)) from predictions
)
select table_name, column_name, row_count, filled_count,
       100 * filled_count / nullif(row_count, 0) as completeness
from (unpivot counts on columns(* exclude (table_name, row_count)) into name column_name value filled_count)
