select distinct on (event_id) event_id, session_id, event_timestamp, received_at, cast(event_timestamp as date) as event_date,
       json_extract_string(event_details, '$.event') as event_name,
       json_extract_string(event_details, '$.recipe_id') as recipe_id,
       json_extract_string(event_details, '$.query') as search_query
from website_activity where event_details is null or json_valid(event_details)
