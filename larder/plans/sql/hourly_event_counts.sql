with d as (select distinct on (event_id) * from website_activity),
e as (select date_trunc('hour', event_timestamp) as h, event_id, session_id,
             case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as ev from d)
select h as hour_start, count(*) as events, count(distinct session_id) as sessions,
       count(*) filter (where ev = 'search') as searches, count(*) filter (where ev = 'view_recipe') as views
from e group by 1
