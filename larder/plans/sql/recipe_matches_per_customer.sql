with ranked as (select cs.customer_id, rt.tag_property,
                       row_number() over (partition by cs.customer_id order by rt.tag_property) as rn
                from customer_survey cs join recipe_tags rt on cs.tag_id = rt.tag_id),
prefs as (select distinct customer_id, tag_property from ranked where rn <= 3),
hits as (select p.customer_id, count(distinct r.recipe_id) as n
         from prefs p join recipe r on list_contains(r.tag_list, p.tag_property) group by 1)
select c.customer_id, coalesce(h.n, 0) as matching_recipes
from (select distinct customer_id from ranked) c left join hits h on c.customer_id = h.customer_id
