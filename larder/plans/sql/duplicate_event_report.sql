with r as (select cast(event_timestamp as date) as activity_date, * from website_activity),
ids as (select activity_date, event_id, count(*) as n from r group by 1, 2),
variants as (select activity_date, event_id, count(*) as k from (select distinct * from r) group by 1, 2)
select ids.activity_date, sum(n) as rows, count(*) as distinct_events, sum(n) - count(*) as repeated_rows,
       count(*) filter (where k > 1) as conflicting_ids
from ids join variants using (activity_date, event_id) group by 1
