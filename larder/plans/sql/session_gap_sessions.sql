with e as (
  select any_value(w.session_id) session_id, any_value(w.event_timestamp) ts, v.visitor_id, v.event_id
  from website_activity w join event_visitor v using (event_id) where v.visitor_id is not null group by all),
s as (
  select *, sum(begins) over (partition by visitor_id order by ts, event_id) number from (
    select *, case when ts - lag(ts) over (partition by visitor_id order by ts, event_id) > interval 30 minute
              then 1 else 0 end begins from e)),
d as (select session_id, count(*) n, count(distinct (visitor_id, number)) places from s group by session_id)
select visitor_id, min(ts), max(ts), count(*), count(distinct session_id),
       count(distinct session_id) = 1 and count(session_id) = count(*) and max(places) = 1
from s left join d using (session_id) group by visitor_id, number
