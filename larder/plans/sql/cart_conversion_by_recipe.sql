with e as (select session_id, json_extract_string(event_details, '$.event') as ev,
                  json_extract_string(event_details, '$.recipe_id') as recipe_id
           from website_activity where session_id is not null and json_valid(event_details)),
p as (select recipe_id, session_id, bool_or(ev = 'view_recipe') as viewed, bool_or(ev = 'add_to_cart') as added
      from e where ev in ('view_recipe', 'add_to_cart') and recipe_id is not null group by 1, 2)
select recipe_id, count(*) filter (where viewed) as viewing_sessions, count(*) filter (where added) as adding_sessions,
       count(*) filter (where viewed and added) as converted_sessions,
       case when count(*) filter (where viewed) > 0
            then (count(*) filter (where viewed and added)) / (count(*) filter (where viewed)) end as conversion
from p group by recipe_id
