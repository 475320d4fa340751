-- Liked tags numbered alphabetically per customer, first three kept.
select customer_id, rank, tag_property from (
    select cs.customer_id, rt.tag_property,
           cast(row_number() over (partition by cs.customer_id order by rt.tag_property) as integer) as rank
    from customer_survey cs join recipe_tags rt on cs.tag_id = rt.tag_id) where rank <= 3
