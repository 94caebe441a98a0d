select chart_name, chart_date, count(*) as entry_count,
       min(created_at) as first_collected, max(created_at) as last_collected
from chart_data
group by all
order by last_collected desc nulls last
