with e as (select distinct on (event_id) event_id, session_id s, event_timestamp ts from website_activity),
o as (select e.*, visitor_id, customer_id own from e left join event_visitor using (event_id)),
n as (select *, case when s is not null then coalesce(
          first_value(own ignore nulls) over (partition by s order by ts, event_id rows between 1 following and unbounded following),
          last_value(own ignore nulls) over (partition by s order by ts, event_id rows between unbounded preceding and 1 preceding))
        end near from o),
b as (select visitor_id, min(customer_id) sole from event_visitor where visitor_id is not null
      group by 1 having count(distinct customer_id) = 1)
select event_id, n.visitor_id, coalesce(own, near, sole),
  case when own is not null then 'own' when near is not null then 'session' when sole is not null then 'browser' else 'none' end
from n left join b on b.visitor_id = n.visitor_id
