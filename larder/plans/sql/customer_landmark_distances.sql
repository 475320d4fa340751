with a as (select distinct customer_id, upper(trim(customer_city)) as cc, upper(trim(customer_state)) as cs from customer_address),
u as (select upper(trim(city_name)) as c, upper(trim(state_abbr)) as s,
             arg_min(geo_location.lat, city_id) as lat, arg_min(geo_location.lon, city_id) as lon from us_cities group by 1, 2),
l as (select city_name, state_abbr, city_id, geo_location.lat as lat, geo_location.lon as lon from us_cities
      where (city_name = 'CHICAGO' and state_abbr = 'IL') or (city_name = 'GARY' and state_abbr = 'IN')),
h as (select a.customer_id, a.cc, a.cs, l.city_name, l.state_abbr, l.city_id,
             pow(sin(radians(l.lat - u.lat) / 2), 2) + cos(radians(u.lat)) * cos(radians(l.lat)) * pow(sin(radians(l.lon - u.lon) / 2), 2) as hh
      from a join u on a.cc = u.c and a.cs = u.s cross join l)
select customer_id, cc as cleaned_city, cs as cleaned_state, city_name as landmark_city, state_abbr as landmark_state,
       city_id as landmark_city_id, 2 * 6371008.8 * asin(sqrt(case when hh > 1 then 1.0 else hh end)) / 1609 as miles from h
