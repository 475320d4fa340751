with l as (select epoch(date_trunc('second', max(event_timestamp))) - epoch(date_trunc('second', min(event_timestamp))) as len
           from website_activity group by session_id),
b as (select case when len >= 3600 then 3600 when len >= 1800 then 1800 when len >= 300 then 300
                  when len >= 60 then 60 when len >= 1 then 1 else 0 end as bucket_start_seconds from l)
select cast(bucket_start_seconds as bigint) as bucket_start_seconds, count(*) as sessions,
       count(*) / sum(count(*)) over () as share from b group by 1
