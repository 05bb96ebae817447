"""DuckDB SQL for the connected components of listings that share a title or an image."""

from shelfmill.queries.shared_sql import PRODUCTS, TITLE_KEY

SAME_PRODUCT_GROUPS = f"""
WITH RECURSIVE
traits AS (SELECT * FROM (SELECT id, unnest(['title', 'image']) AS kind,
                                 unnest([{TITLE_KEY}, img_url]) AS trait FROM products)
           WHERE trait <> '' QUALIFY count(*) OVER (PARTITION BY kind, trait) <= 100),
links AS (SELECT DISTINCT a.id, b.id AS other FROM traits a JOIN traits b USING (kind, trait)),
reach(id, other) AS (SELECT id, id FROM products
                     UNION SELECT r.id, l.other FROM reach r JOIN links l ON l.id = r.other)
SELECT id, group_id, count(*) OVER members AS group_size,
       count(DISTINCT source) OVER members AS sources,
       min(price) FILTER (price > 0) OVER members AS best_price
FROM {PRODUCTS} JOIN (SELECT id, min(other) AS group_id FROM reach GROUP BY id) USING (id)
WINDOW members AS (PARTITION BY group_id)"""
