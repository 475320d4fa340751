select session_id, event_id, event_timestamp,
       cast(row_number() over (partition by session_id order by event_timestamp, event_id) as integer) as event_order,
       cast(event_timestamp as date) as event_date
from website_activity
