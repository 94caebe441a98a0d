with profiles as (
    select id, followers, popularity,
           coalesce(list_distinct(try_cast(if(json_valid(genres), genres, null)::json as varchar[])), []) as genres
    from artists
),
releases as (
    select t.id, t.release_date, a.genres, 100 + least(greatest(a.popularity, 0), 100) as weight
    from tracks t
    left join profiles a on a.id = t.artist_id
),
rivals as (
    select t.id, count(*) as n, sum(r.weight) / 100 as score
    from releases t
    join releases r on r.release_date between t.release_date - 6 and t.release_date
    where r.id != t.id and list_has_any(r.genres, t.genres)
    group by t.id
)
select id as track_id,
       if(release_date is null, null, coalesce(n, 0)) as same_genre_releases_week,
       if(release_date is null, null, coalesce(score, 0)) as artist_competition_score
from tracks
left join rivals using (id)
