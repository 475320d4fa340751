-- Tag-list elements with position and matching tag id.
with el as (select r.recipe_id, p.pos, r.tag_list[p.pos] as tag
            from recipe r, unnest(generate_series(1, len(r.tag_list))) as p(pos))
select el.recipe_id, cast(el.pos - 1 as integer) as position, el.tag, lower(trim(el.tag)) as tag_clean,
       (select min(rt.tag_id) from recipe_tags rt where rt.tag_property = el.tag) as tag_id
from el
