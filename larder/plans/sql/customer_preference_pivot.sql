-- First three liked tags as columns.
select customer_id, max(case when rn = 1 then tag_property end) as preference_1,
       max(case when rn = 2 then tag_property end) as preference_2,
       max(case when rn = 3 then tag_property end) as preference_3
from (select cs.customer_id, rt.tag_property,
             row_number() over (partition by cs.customer_id order by rt.tag_property) as rn
      from customer_survey cs join recipe_tags rt on cs.tag_id = rt.tag_id)
group by customer_id
