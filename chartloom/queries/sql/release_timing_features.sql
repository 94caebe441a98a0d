with dates(track_id, feature_date) as (
    select track_id, label_date from popularity_labels union select id, date '2025-06-30' from tracks
)
select track_id, feature_date, feature_date - release_date as days_since_release,
       isodow(release_date) - 1 as release_day_of_week, month(release_date) as release_month
from dates
join tracks on id = track_id
