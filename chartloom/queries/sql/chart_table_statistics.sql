with dated as (
    select *, if(regexp_full_match(chart_date, '\d{4}-\d\d-\d\d') and chart_date >= '0001',
                 try_cast(chart_date as date), null) as chart_day
    from chart_data
)
select count(*) as chart_entries,
       count(distinct chart_name) as unique_charts,
       count(distinct nullif(regexp_extract(chart_name, '^iTunes Top [0-9]+ (.+)', 1), '')) as store_markets,
       count(distinct chart_day) as chart_days,
       min(chart_day) as first_chart_date,
       max(chart_day) as last_chart_date,
       max(position) as deepest_position,
       count(*) filter (chart_name like 'iTunes%') as itunes_entries,
       count(*) filter (chart_name like 'Last.fm%') as lastfm_entries,
       count(*) filter (chart_name like 'MusicBrainz%') as musicbrainz_entries
from dated
