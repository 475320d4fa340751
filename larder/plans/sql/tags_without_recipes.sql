-- Liked tags no recipe lists exactly.
select rt.tag_id, rt.tag_property, count(distinct cs.customer_id) as customers
from recipe_tags rt join customer_survey cs on cs.tag_id = rt.tag_id
where not exists (select 1 from recipe r where list_contains(r.tag_list, rt.tag_property))
group by rt.tag_id, rt.tag_property
