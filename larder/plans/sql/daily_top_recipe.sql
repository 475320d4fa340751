with v as (select cast(event_timestamp as date) as d, json_extract_string(event_details, '$.recipe_id') as r, count(*) as n
           from website_activity
           where json_valid(event_details) and json_extract_string(event_details, '$.event') = 'view_recipe' group by 1, 2)
select d as activity_date, r as recipe_id, n as recipe_views from (
    select *, row_number() over (partition by d order by n desc, r asc nulls last) as rn from v) where rn = 1
