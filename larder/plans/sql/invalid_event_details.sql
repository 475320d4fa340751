with d as (select distinct on (event_id) * from website_activity),
r as (select event_id, session_id, event_timestamp, event_details,
             case when event_details is null then 'null'
                  when not json_valid(event_details) then 'invalid'
                  when coalesce(case when json_valid(event_details) then json_type(event_details, '$.event') end, '') <> 'VARCHAR' then 'no_event'
                  when (case when json_valid(event_details) then json_extract_string(event_details, '$.event') end) not in
                       ('search', 'view_recipe', 'add_to_cart', 'rate_recipe', 'login', 'checkout') then 'unknown_event'
             end as reason from d)
select * from r where reason is not null
