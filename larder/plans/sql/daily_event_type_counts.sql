select cast(event_timestamp as date) as activity_date,
       case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event_name,
       count(*) as events, count(distinct event_id) as distinct_events, count(distinct session_id) as sessions
from website_activity group by 1, 2
