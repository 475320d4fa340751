select cast(event_timestamp as date) as activity_date, json_extract_string(event_details, '$.recipe_id') as recipe_id,
       count(distinct session_id) as sessions, count(*) as views
from website_activity
where session_id is not null and json_valid(event_details)
  and json_extract_string(event_details, '$.event') = 'view_recipe'
  and json_extract_string(event_details, '$.recipe_id') is not null
group by 1, 2
