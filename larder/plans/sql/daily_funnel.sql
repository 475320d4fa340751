with e as (select session_id, event_timestamp,
                  case when json_valid(event_details) then json_extract_string(event_details, '$.event') end as ev
           from website_activity where session_id is not null),
s as (select session_id, cast(min(event_timestamp) as date) as d,
             bool_or(coalesce(ev = 'search', false)) as se, bool_or(coalesce(ev = 'view_recipe', false)) as vi,
             bool_or(coalesce(ev = 'add_to_cart', false)) as ca, bool_or(coalesce(ev = 'checkout', false)) as ch
      from e group by session_id)
select d as activity_date, count(*) as sessions, count(*) filter (where se) as with_search,
       count(*) filter (where vi) as with_view, count(*) filter (where se and vi) as with_search_and_view,
       count(*) filter (where ca) as with_cart, count(*) filter (where ch) as with_checkout,
       (count(*) filter (where vi)) / count(*) as view_rate
from s group by d
