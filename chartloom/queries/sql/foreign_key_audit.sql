with pointing(table_name, track_id) as (
    select 'audio_features', track_id from audio_features
    union all select 'chart_entries', track_id from chart_entries
    union all select 'social_readings', track_id from social_readings
    union all select 'popularity_labels', track_id from popularity_labels
    union all select 'predictions', track_id from predictions
)
select table_name, 'track_id' as column_name, track_id as missing_id, count(*) as orphan_rows
from pointing
where track_id not in (select id from tracks)
group by all
union all
select 'tracks', 'artist_id', artist_id, count(*)
from tracks
where artist_id not in (select id from artists)
group by artist_id
