with u as (select upper(trim(city_name)) as c, upper(trim(state_abbr)) as s,
                  arg_min(geo_location.lat, city_id) as lat, arg_min(geo_location.lon, city_id) as lon from us_cities group by 1, 2),
p as (select si.supplier_id, u.lat, u.lon from supplier_info si join u on upper(trim(si.supplier_city)) = u.c and upper(trim(si.supplier_state)) = u.s
      where u.lat is not null and u.lon is not null),
h as (select a.supplier_id as supplier_a, b.supplier_id as supplier_b,
             pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) as hh
      from p a cross join p b where a.supplier_id <> b.supplier_id),
d as (select supplier_a, supplier_b, 2 * 6371008.8 * asin(sqrt(case when hh > 1 then 1.0 else hh end)) / 1609 as miles from h)
select * from d where miles <= 25
