with d as (select distinct on (event_id) * from website_activity)
select cast(event_timestamp as date) as activity_date, count(*) as events,
       count(*) filter (where epoch_us(received_at) - epoch_us(event_timestamp) > 3600000000) as late_events,
       cast(floor(max(epoch_us(received_at) - epoch_us(event_timestamp)) / 1000000) as bigint) as max_delay_seconds
from d group by 1
