with c as (select upper(trim(city_name)) city, upper(trim(state_abbr)) state, min(city_id) id from us_cities group by all),
a as (select upper(trim(customer_city)) city, upper(trim(customer_state)) state, count(distinct customer_id) n
      from customer_address where customer_city is not null and customer_state is not null group by 1, 2)
select a.city, a.state, a.n, c.city, cast(levenshtein(a.city, c.city) as int), c.id
from a left join c on a.state = c.state
where not exists (select 1 from c where c.city = a.city and c.state = a.state)
qualify row_number() over (partition by a.city, a.state order by levenshtein(a.city, c.city), c.city) = 1
