with d as (select distinct on (event_id) * from website_activity),
v as (select json_extract_string(event_details, '$.recipe_id') as rid, count(*) as views
      from d where json_valid(event_details) and json_extract_string(event_details, '$.event') = 'view_recipe'
      group by 1),
t as (select distinct r.recipe_id, r.recipe_name, cast(r.recipe_id as varchar) as rid, x.tag
      from recipe r, unnest(r.tag_list) as x(tag) where x.tag is not null),
j as (select t.tag, t.recipe_id, t.recipe_name, v.views,
             row_number() over (partition by t.tag order by v.views desc, t.recipe_id) as rn
      from t join v on v.rid = t.rid)
select tag, recipe_id, recipe_name, views from j where rn = 1
