-- Nearest other supplier location at a positive distance, ties kept, brute force.
with rows as (
    select si.supplier_id, si.supplier_name,
           si.supplier_city || ', ' || si.supplier_state as location,
           uc.geo_location.lat as lat, uc.geo_location.lon as lon
    from supplier_info si
    left join us_cities uc on upper(trim(uc.city_name)) = upper(trim(si.supplier_city))
                          and upper(trim(uc.state_abbr)) = upper(trim(si.supplier_state))
),
hav as (
    select a.supplier_id, a.supplier_name, a.location as location_main, b.location as location_backup,
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) as h
    from rows a cross join rows b
),
pairs as (
    select supplier_id, supplier_name, location_main, location_backup,
           2 * 6371008.8 * asin(sqrt(case when h > 1 then 1.0 else h end)) as d
    from hav
),
closest as (select supplier_id, min(d) as m from pairs where d > 0 group by supplier_id)
select p.supplier_id, p.supplier_name, p.location_main, p.location_backup,
       round(p.d / 1609) as travel_miles
from pairs p join closest c on p.supplier_id = c.supplier_id and p.d = c.m
order by p.supplier_name
