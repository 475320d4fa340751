select session_id, min(event_timestamp) as session_start, max(event_timestamp) as session_end, count(*) as events
from website_activity group by session_id
