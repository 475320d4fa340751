with c as (select distinct on (customer_id) customer_id, trim(first_name) as first_name, trim(last_name) as last_name,
                  lower(trim(email)) as email from customer_data),
p as (select distinct customer_id, upper(trim(customer_city)) as city, upper(trim(customer_state)) as state
      from customer_address where customer_city is not null and customer_state is not null),
k as (select distinct upper(trim(city_name)) as city, upper(trim(state_abbr)) as state from us_cities),
a as (select p.customer_id, count(*) as addresses, bool_or(k.city is not null) as located
      from p left join k on p.city = k.city and p.state = k.state group by 1),
t as (select customer_id, count(distinct tag_id) as liked_tags, count(distinct tag_id) filter (where is_active) as active_tags
      from customer_survey group by 1)
select c.customer_id, c.first_name, c.last_name, c.email, coalesce(a.addresses, 0) as addresses,
       coalesce(a.located, false) as located, coalesce(t.liked_tags, 0) as liked_tags, coalesce(t.active_tags, 0) as active_tags
from c left join a on c.customer_id = a.customer_id left join t on c.customer_id = t.customer_id
