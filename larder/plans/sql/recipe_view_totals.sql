with d as (select distinct on (event_id) * from website_activity),
v as (select session_id, json_extract_string(event_details, '$.recipe_id') as recipe_id from d
      where json_valid(event_details) and json_extract_string(event_details, '$.event') = 'view_recipe')
select v.recipe_id, count(*) as views, count(distinct v.session_id) as sessions,
       (select min(r.recipe_name) from recipe r where cast(r.recipe_id as varchar) = v.recipe_id) as recipe_name
from v where v.recipe_id is not null group by v.recipe_id
