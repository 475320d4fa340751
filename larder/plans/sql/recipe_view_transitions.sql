with d as (select distinct on (event_id) * from website_activity),
v as (select session_id, json_extract_string(event_details, '$.recipe_id') as r,
             row_number() over (partition by session_id order by event_timestamp, event_id) as n
      from d where session_id is not null and json_valid(event_details)
        and json_extract_string(event_details, '$.event') = 'view_recipe'
        and json_extract_string(event_details, '$.recipe_id') is not null),
p as (select a.session_id, a.r as from_recipe, b.r as to_recipe from v a join v b on a.session_id = b.session_id and b.n = a.n + 1
      where a.r <> b.r)
select from_recipe, to_recipe, count(*) as transitions, count(distinct session_id) as sessions from p group by 1, 2
