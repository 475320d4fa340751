-- Customers, active customers and recipes per tag.
select rt.tag_id, rt.tag_property,
       (select count(distinct customer_id) from customer_survey cs where cs.tag_id = rt.tag_id) as customers,
       (select count(distinct customer_id) from customer_survey cs where cs.tag_id = rt.tag_id and cs.is_active) as active_customers,
       (select count(distinct r.recipe_id) from recipe r where list_contains(r.tag_list, rt.tag_property)) as recipes
from recipe_tags rt
