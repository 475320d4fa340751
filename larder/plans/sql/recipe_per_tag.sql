-- First recipe name and recipe count per listed tag text.
select t.tag, min(r.recipe_name) as suggested_recipe, count(distinct r.recipe_id) as recipes
from recipe r, unnest(r.tag_list) as t(tag) where t.tag is not null group by t.tag
