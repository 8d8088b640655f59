-- Reference result of dim_products_scd2: Dim products scd2.
WITH versions AS (
    SELECT DISTINCT product_id, name, category, price, effective_date FROM stg_products WHERE effective_date IS NOT NULL
)
SELECT md5(CAST(product_id AS VARCHAR) || '-' || md5(concat_ws('', CAST(name AS VARCHAR), CAST(category AS VARCHAR), CAST(CAST(price AS DECIMAL(18,2)) AS VARCHAR)))) AS product_key, product_id, name, category, price, effective_date,
       coalesce(lead(effective_date) OVER w, DATE '9999-12-31') AS expiry_date,
       lead(effective_date) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY product_id ORDER BY effective_date ASC, name ASC NULLS FIRST, category ASC NULLS FIRST, price ASC NULLS FIRST)
