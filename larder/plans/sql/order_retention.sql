with o as (select distinct a.event_id, customer_id c, date_trunc('week', event_timestamp)::date w
           from website_activity a join event_visitor v on v.event_id = a.event_id
           where customer_id is not null
             and json_extract_string(case when json_valid(event_details) then event_details end, '$.event') = 'checkout'),
f as (select c, min(w) first from o group by c),
s as (select first, count(*) n from f group by first),
g as (select *, unnest(range(0, 1 + ((select max(w) from o) - first) // 7)) later from s)
select g.first, later, n, count(distinct o.c), count(o.c), count(distinct o.c) / n
from g join f on f.first = g.first left join o on o.c = f.c and o.w = g.first + 7 * later::int
group by g.first, later, n
