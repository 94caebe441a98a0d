select chart_name, count(*) as entry_count, min(position) as top_position,
       max(position) as bottom_position, max(chart_date) as latest_date
from chart_data
group by all
order by entry_count desc
