with a as (select distinct customer_id, upper(trim(customer_city)) as cleaned_city, upper(trim(customer_state)) as cleaned_state
           from (select distinct * from customer_address)),
u as (select upper(trim(city_name)) as c, upper(trim(state_abbr)) as s, min(city_id) as city_id,
             arg_min(geo_location.lat, city_id) as lat, arg_min(geo_location.lon, city_id) as lon
      from us_cities group by 1, 2)
select a.customer_id, a.cleaned_city, a.cleaned_state, u.city_id, u.lat, u.lon
from a join u on a.cleaned_city = u.c and a.cleaned_state = u.s
