select (select count(*) from artists) as artists_count,
       (select count(*) from tracks) as tracks_count,
       (select count(*) from audio_features) as audio_features_count,
       (select count(*) from chart_entries) as chart_entries_count,
       (select count(distinct (track_id, platform, collected_date)) from social_readings) as social_metrics_count,
       (select count(*) from popularity_labels) as popularity_labels_count,
       (select count(*) from predictions) as predictions_count,
       (select count(*) from tracks where popularity > 70) as high_popularity_tracks,
       (select count(distinct artist_id) from tracks) as unique_artists_with_tracks,
       (select count(*) from popularity_labels where is_hit) as labeled_hits,
       (select coalesce(avg(streams_first_week), 0) from popularity_labels) as avg_first_week_streams
