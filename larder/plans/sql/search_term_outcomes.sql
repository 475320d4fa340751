with e as (
  select distinct on (event_id) event_id, session_id, event_timestamp ts, json_extract_string(event_details, '$.event') ev,
    case when json_type(event_details, '$.query') = 'VARCHAR'
         then lower(trim(json_extract_string(event_details, '$.query'))) end term
  from website_activity where json_valid(event_details) and session_id is not null),
s as (select *, count(*) filter (ev = 'search') over (partition by session_id order by ts, event_id) number
      from e where ev in ('search', 'view_recipe', 'add_to_cart')),
q as (select session_id, number, max(term) filter (ev = 'search') term, count(*) filter (ev = 'view_recipe') v,
        count(*) filter (ev = 'add_to_cart') c
      from s where number > 0 group by all)
select term, count(*), count(*) filter (v > 0), count(*) filter (c > 0), sum(v)::bigint, sum(c)::bigint from q group by term
