select cast(event_timestamp as date) as activity_date,
       json_extract_string(event_details, '$.recipe_id') as recipe_id, count(*) as recipe_views
from website_activity
where json_valid(event_details) and json_extract_string(event_details, '$.event') = 'view_recipe'
group by 1, 2
