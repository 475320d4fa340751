with d as (select distinct on (event_id) * from website_activity),
v as (select cast(event_timestamp as date) as activity_date, json_extract_string(event_details, '$.recipe_id') as rid
      from d where json_valid(event_details) and json_extract_string(event_details, '$.event') = 'view_recipe'),
t as (select distinct r.recipe_id, cast(r.recipe_id as varchar) as rid, x.tag
      from recipe r, unnest(r.tag_list) as x(tag) where x.tag is not null)
select v.activity_date, t.tag, count(*) as views, count(distinct t.recipe_id) as recipes
from v join t on v.rid = t.rid group by 1, 2
