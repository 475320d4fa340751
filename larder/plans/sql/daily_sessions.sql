select cast(s as date) as activity_date, count(*) as total_unique_sessions
from (select session_id, min(event_timestamp) as s from website_activity group by session_id) group by 1
