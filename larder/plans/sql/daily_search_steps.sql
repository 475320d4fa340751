with ev as (select session_id, event_timestamp,
                   case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as event,
                   row_number() over (partition by session_id order by event_timestamp, event_id) as o
            from website_activity),
f as (select session_id, min(o) filter (where event = 'search') as fs, min(o) filter (where event = 'view_recipe') as fv,
             arg_min(event_timestamp, o) filter (where event = 'view_recipe') as ts
      from ev group by session_id)
select cast(ts as date) as activity_date, avg(fv - fs) as avg_search_count, count(*) as sessions
from f where fs is not null and fv is not null group by 1
