select cast(s as date) as activity_date, avg(epoch(date_trunc('second', e)) - epoch(date_trunc('second', s))) as avg_session_length_seconds
from (select session_id, min(event_timestamp) as s, max(event_timestamp) as e from website_activity group by session_id) group by 1
