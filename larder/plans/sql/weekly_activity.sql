-- The daily report grouped by ISO week (Monday).
with ev as (select session_id, event_id, event_timestamp,
                   case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
                   case when json_valid(event_details) then json_extract_string(event_details, '$.recipe_id') end as recipe_id,
                   row_number() over (partition by session_id order by event_timestamp, event_id) as o
            from website_activity),
b as (select session_id, min(event_timestamp) as s, max(event_timestamp) as e from ev group by session_id),
ses as (select cast(date_trunc('week', s) as date) as w, count(*) as total_unique_sessions,
               avg(epoch(date_trunc('second', e)) - epoch(date_trunc('second', s))) as avg_session_length_seconds
        from b group by 1),
f as (select session_id, min(o) filter (where event = 'search') as fs, min(o) filter (where event = 'view_recipe') as fv,
             arg_min(event_timestamp, o) filter (where event = 'view_recipe') as ts from ev group by session_id),
st as (select cast(date_trunc('week', ts) as date) as w, avg(fv - fs) as avg_search_count
       from f where fs is not null and fv is not null group by 1),
v as (select cast(date_trunc('week', event_timestamp) as date) as w, recipe_id, count(*) as n
      from ev where event = 'view_recipe' group by 1, 2),
top as (select w, recipe_id from (select *, row_number() over (partition by w order by n desc, recipe_id asc nulls last) as rn from v) where rn = 1)
select ses.w as week_start, total_unique_sessions, avg_session_length_seconds, avg_search_count, top.recipe_id as most_viewed_recipe_id
from ses left join st on ses.w = st.w left join top on ses.w = top.w
