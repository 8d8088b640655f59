-- Reference result of dim_customers_scd2: Dim customers scd2.
WITH versions AS (
    SELECT DISTINCT customer_id, name, email, address, effective_date FROM stg_customers WHERE effective_date IS NOT NULL
)
SELECT md5(CAST(customer_id AS VARCHAR) || '-' || md5(concat_ws('', CAST(name AS VARCHAR), CAST(email AS VARCHAR), CAST(address AS VARCHAR)))) AS customer_key, customer_id, name, email, address, effective_date,
       coalesce(lead(effective_date) OVER w, DATE '9999-12-31') AS expiry_date,
       lead(effective_date) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date ASC, name ASC NULLS FIRST, email ASC NULLS FIRST, address ASC NULLS FIRST)
