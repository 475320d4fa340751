with recursive p as (select distinct visitor_id v, customer_id c from event_visitor where customer_id is not null),
l as (select distinct a.c a, b.c b from p a join p b on a.v = b.v),
r as (select distinct c, c other from p union select r.c, l.b from r join l on r.other = l.a),
h as (select c, min(other) home, count(*) size from r group by c)
select c, home, size, (select count(distinct v) from p join h x on x.c = p.c where x.home = h.home) from h
