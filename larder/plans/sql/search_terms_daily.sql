with d as (select distinct on (event_id) * from website_activity),
s as (select cast(event_timestamp as date) as activity_date, lower(trim(json_extract_string(event_details, '$.query'))) as term
      from d where json_valid(event_details) and json_extract_string(event_details, '$.event') = 'search'
        and json_type(event_details, '$.query') = 'VARCHAR'),
c as (select activity_date, term, count(*) as searches from s group by 1, 2)
select activity_date, term, searches, cast(rank as integer) as rank from (
    select *, row_number() over (partition by activity_date order by searches desc, term) as rank from c) where rank <= 10
