with dates(track_id, feature_date) as (
    select track_id, label_date from popularity_labels union select id, date '2025-06-30' from tracks
),
profiles as (
    select id, followers, popularity,
           coalesce(list_distinct(try_cast(if(json_valid(genres), genres, null)::json as varchar[])), []) as genres
    from artists
)
select d.track_id, d.feature_date, a.followers as artist_follower_count,
       (select count(distinct o.id)
        from tracks o
        join popularity_labels l on l.track_id = o.id
        where o.artist_id = t.artist_id and o.id != t.id and l.is_hit and l.label_date < d.feature_date
       ) as artist_past_hits,
       len(a.genres)::double as artist_genre_diversity
from dates d
join tracks t on t.id = d.track_id
left join profiles a on a.id = t.artist_id
