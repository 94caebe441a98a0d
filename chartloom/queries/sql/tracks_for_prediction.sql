select t.id as track_id, t.spotify_id, t.name as track_name, t.popularity as spotify_popularity,
       t.release_date, t.duration_ms, t.explicit,
       a.name as artist_name, a.followers as artist_followers,
       a.popularity as artist_popularity, a.genres as artist_genres,
       f.danceability, f.energy, f.key_signature, f.loudness, f.mode, f.speechiness,
       f.acousticness, f.instrumentalness, f.liveness, f.valence, f.tempo, f.time_signature,
       l.label_date, l.is_hit, l.popularity_score, l.streams_first_week
from tracks t
join artists a on a.id = t.artist_id
join audio_features f on f.track_id = t.id
left join popularity_labels l on l.track_id = t.id
order by t.created_at desc nulls last, t.id, l.label_date
limit 100
