with v as (select session_id, event_id, event_timestamp, json_extract_string(event_details, '$.recipe_id') as r
           from website_activity
           where session_id is not null and json_valid(event_details)
             and json_extract_string(event_details, '$.event') = 'view_recipe')
select session_id, arg_min(r, (event_timestamp, event_id)) as recipe_id, min(event_timestamp) as viewed_at, count(*) as views
from v group by session_id
