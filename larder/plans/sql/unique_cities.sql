-- One row per stored city name and state with the smallest id and its point.
select city_name, state_abbr, min(city_id) as city_id,
       arg_min(geo_location.lat, city_id) as lat, arg_min(geo_location.lon, city_id) as lon, count(*) as copies
from us_cities group by city_name, state_abbr
