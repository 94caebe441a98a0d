with marked as (select *, if(chart_name is null or chart_date is null, id, null) as apart from chart_data)
select * exclude (apart), count(*) over entry - 1 as duplicates_removed
from marked
window entry as (partition by track_name, artist_name, chart_name, chart_date, apart)
qualify id = min(id) over entry
