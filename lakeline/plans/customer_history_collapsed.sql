-- Reference result of customer_history_collapsed: Customer history collapsed.
WITH versions AS (
    SELECT DISTINCT customer_id, name, email, address, effective_date FROM stg_customers
    WHERE effective_date IS NOT NULL
),
ordered AS (
    SELECT *, lag(name) OVER w AS p_name, lag(email) OVER w AS p_email, lag(address) OVER w AS p_address,
           row_number() OVER w AS rn
    FROM versions
    WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date ASC, name ASC NULLS FIRST,
                 email ASC NULLS FIRST, address ASC NULLS FIRST)
),
kept AS (
    SELECT customer_id, name, email, address, effective_date FROM ordered
    WHERE rn = 1 OR NOT (name IS NOT DISTINCT FROM p_name AND email IS NOT DISTINCT FROM p_email
                         AND address IS NOT DISTINCT FROM p_address)
)
SELECT md5(CAST(customer_id AS VARCHAR) || '-' || md5(concat_ws('', name, email, address)) || '-' ||
           strftime(effective_date, '%Y-%m-%d')) AS version_key,
       customer_id, name, email, address, effective_date,
       coalesce(lead(effective_date) OVER w, DATE '9999-12-31') AS expiry_date,
       lead(effective_date) OVER w IS NULL AS is_current
FROM kept
WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date ASC, name ASC NULLS FIRST,
             email ASC NULLS FIRST, address ASC NULLS FIRST)
