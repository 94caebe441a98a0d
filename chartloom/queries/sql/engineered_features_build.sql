with daily as (
    select track_id, platform, collected_date, coalesce(view_count, 0) as views,
           greatest(view_count, 0) + 5 * greatest(like_count, 0) + 10 * greatest(comment_count, 0)
               + 20 * greatest(share_count, 0) + 50 * greatest(video_count, 0) as engagement
    from social_readings
    qualify row_number() over (
        partition by track_id, platform, collected_date order by created_at desc, reading_id desc) = 1
),
growth as (
    select *, (views - lag(views) over series) / nullif(lag(views) over series, 0) as rate
    from daily
    window series as (partition by track_id, platform order by collected_date)
),
dates(track_id, feature_date) as (
    select track_id, label_date from popularity_labels union select id, date '2025-06-30' from tracks
),
latest as (
    select d.*, g.platform, g.rate, g.engagement
    from dates d
    join growth g on g.track_id = d.track_id and g.collected_date <= d.feature_date
    qualify row_number() over (
        partition by d.track_id, d.feature_date, g.platform order by g.collected_date desc) = 1
),
social as (
    select track_id, feature_date,
           max(rate) filter (platform = 'tiktok') as tiktok_growth_rate,
           max(rate) filter (platform = 'youtube') as youtube_growth_rate,
           ln(1 + sum(engagement)) as social_buzz_score
    from latest
    group by all
),
profiles as (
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
select d.track_id, d.feature_date, d.feature_date - t.release_date as days_since_release,
       isodow(t.release_date) - 1 as release_day_of_week, month(t.release_date) as release_month,
       a.followers as artist_follower_count,
       (select count(distinct o.id)
        from tracks o
        join popularity_labels l on l.track_id = o.id
        where o.artist_id = t.artist_id and o.id != t.id and l.is_hit and l.label_date < d.feature_date
       ) as artist_past_hits,
       len(a.genres)::double as artist_genre_diversity,
       s.tiktok_growth_rate, s.youtube_growth_rate, s.social_buzz_score,
       f.energy / nullif(f.valence, 0) as energy_valence_ratio,
       f.danceability * f.energy as danceability_energy_product,
       case when f.tempo >= 150 then 'very_fast' when f.tempo >= 120 then 'fast'
            when f.tempo >= 90 then 'moderate' when f.tempo > 0 then 'slow' end as tempo_category,
       if(t.release_date is null, null, coalesce(r.n, 0)) as same_genre_releases_week,
       if(t.release_date is null, null, coalesce(r.score, 0)) as artist_competition_score
from dates d
join tracks t on t.id = d.track_id
left join profiles a on a.id = t.artist_id
left join social s on s.track_id = d.track_id and s.feature_date = d.feature_date
left join audio_features f on f.track_id = t.id
left join rivals r on r.id = t.id
