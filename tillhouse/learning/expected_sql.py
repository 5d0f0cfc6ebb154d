"""Independent, brute-force DuckDB SQL reference implementation of frequent itemset mining."""

from tillhouse.registry import WALK_IN_CUSTOMER
from tillhouse.star.expected_sql import FACTS

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, sale_date) AS basket, product_id
    FROM ({FACTS}) WHERE customer_id <> '{WALK_IN_CUSTOMER}'
),
shares AS (SELECT *, count(*) OVER (PARTITION BY product_id) / max(basket) OVER () AS share FROM contents),
subsets(basket, members, chance) AS (
    SELECT basket, [product_id], share FROM shares
    UNION ALL
    SELECT basket, list_append(members, product_id), chance * share
    FROM subsets JOIN shares USING (basket) WHERE len(members) < 4 AND product_id > members[-1]
)
SELECT array_to_string(members, '|') AS product_ids, len(members) AS set_size, count(*) AS basket_count,
    count(*) / (SELECT max(basket) FROM contents) / max(chance) AS lift
FROM subsets WHERE len(members) > 1 GROUP BY members HAVING count(*) >= 5
"""
