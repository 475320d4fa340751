with el as (select r.recipe_id, r.recipe_name, p.pos, r.ingredients[p.pos] as raw
            from recipe r, unnest(generate_series(1, len(r.ingredients))) as p(pos))
select recipe_id, recipe_name, cast(pos - 1 as integer) as position, raw, trim(upper(replace(raw, '"', ''))) as ingredient from el
