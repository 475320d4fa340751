with c as (select distinct customer_id from customer_data),
s as (select customer_id, min(upper(trim(customer_state))) as state from customer_address group by 1),
a as (select customer_id, bool_or(coalesce(is_active, false)) as act from customer_survey group by 1)
select s.state, count(*) as customers, count(a.customer_id) as surveyed, count(*) filter (where a.act) as active
from c left join s on c.customer_id = s.customer_id left join a on c.customer_id = a.customer_id group by 1
