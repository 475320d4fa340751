with terms as (
  select distinct lower(trim(json_extract_string(event_details, '$.query'))) term
  from website_activity
  where json_valid(event_details) and json_extract_string(event_details, '$.event') = 'search'
    and json_type(event_details, '$.query') = 'VARCHAR'),
asked as (select distinct term, unnest(regexp_extract_all(term, '[\p{L}\p{M}\p{Nd}]+')) word from terms),
texts as (
  select recipe_id, recipe_name x from recipe union all select recipe_id, description from recipe
  union all select recipe_id, unnest(tag_list) from recipe union all select recipe_id, unnest(ingredients) from recipe),
words as (select recipe_id, unnest(regexp_extract_all(lower(x), '[\p{L}\p{M}\p{Nd}]+')) word from texts),
lengths as (select recipe_id, count(word) l from recipe left join words using (recipe_id) group by recipe_id),
counts as (select recipe_id, word, count(*) f from words group by all),
scores as (
  select term, recipe_id, round(sum(ln(1 + (r - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / a)), 6) score
  from asked join counts using (word) join lengths using (recipe_id)
    join (select word, count(*) n from counts group by word) using (word),
    (select count(*) r, avg(l) a from lengths)
  group by all)
select term, row_number() over (partition by term order by score desc, recipe_id) as rank, recipe_id, score
from scores where score > 0
qualify rank <= 10
