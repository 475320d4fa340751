select session_id, cast(min(event_timestamp) as date) as start_date, cast(max(event_timestamp) as date) as end_date,
       cast(date_diff('day', cast(min(event_timestamp) as date), cast(max(event_timestamp) as date)) + 1 as integer) as days,
       count(*) as events
from website_activity where session_id is not null group by session_id
having cast(min(event_timestamp) as date) <> cast(max(event_timestamp) as date)
