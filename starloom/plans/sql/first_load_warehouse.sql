-- The first load at run date {as_of} (run timestamp 06:00 that day),
-- written as DuckDB common table expressions over the eight source views.
-- Each report's SQL selects from these; surrogates are row numbers over the
-- natural key, as a first load issues them.
ord_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY customer_id NULLS LAST, employee_id NULLS LAST, order_date NULLS LAST,
                 required_date NULLS LAST, shipped_date NULLS LAST, ship_via NULLS LAST,
                 freight NULLS LAST, ship_name NULLS LAST, ship_address NULLS LAST,
                 ship_city NULLS LAST, ship_region NULLS LAST, ship_postal_code NULLS LAST,
                 ship_country NULLS LAST) AS rn
    FROM src_orders
),
ord_surv AS (SELECT * EXCLUDE (rn) FROM ord_ranked WHERE rn = 1),
lines_dated AS (
    SELECT d.order_id, d.product_id, d.unit_price, d.quantity, d.discount,
           CASE WHEN o.order_id IS NOT NULL THEN o.order_date ELSE d.order_date END AS order_date
    FROM src_order_details d LEFT JOIN ord_surv o ON d.order_id = o.order_id
),
line_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, product_id
        ORDER BY unit_price NULLS LAST, quantity NULLS LAST, discount NULLS LAST,
                 order_date NULLS LAST) AS rn
    FROM lines_dated
),
cust_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY last_update DESC NULLS LAST, company_name NULLS LAST, contact_name NULLS LAST,
                 contact_title NULLS LAST, address NULLS LAST, city NULLS LAST,
                 region NULLS LAST, postal_code NULLS LAST, country NULLS LAST,
                 phone NULLS LAST, fax NULLS LAST) AS rn
    FROM src_customers WHERE last_update IS NULL OR last_update <= DATE '{as_of}'
),
emp_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY employee_id
        ORDER BY last_update DESC NULLS LAST, last_name NULLS LAST, first_name NULLS LAST,
                 title NULLS LAST, title_of_courtesy NULLS LAST, birth_date NULLS LAST,
                 hire_date NULLS LAST, address NULLS LAST, city NULLS LAST, region NULLS LAST,
                 postal_code NULLS LAST, country NULLS LAST, home_phone NULLS LAST,
                 extension NULLS LAST, photo NULLS LAST, notes NULLS LAST,
                 reports_to NULLS LAST, photo_path NULLS LAST) AS rn
    FROM src_employees WHERE last_update IS NULL OR last_update <= DATE '{as_of}'
),
cat_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY category_id
        ORDER BY category_name NULLS LAST, description NULLS LAST, picture NULLS LAST) AS rn
    FROM src_categories
),
prod_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY last_update DESC NULLS LAST, product_name NULLS LAST, supplier_id NULLS LAST,
                 category_id NULLS LAST, quantity_per_unit NULLS LAST, unit_price NULLS LAST,
                 units_in_stock NULLS LAST, units_on_order NULLS LAST,
                 reorder_level NULLS LAST, discontinued NULLS LAST) AS rn
    FROM src_products WHERE last_update IS NULL OR last_update <= DATE '{as_of}'
),
ship_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY shipper_id
        ORDER BY last_update DESC NULLS LAST, company_name NULLS LAST, phone NULLS LAST) AS rn
    FROM src_shippers WHERE last_update IS NULL OR last_update <= DATE '{as_of}'
),
sup_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY supplier_id
        ORDER BY last_update DESC NULLS LAST, company_name NULLS LAST, contact_name NULLS LAST,
                 contact_title NULLS LAST, address NULLS LAST, city NULLS LAST,
                 region NULLS LAST, postal_code NULLS LAST, country NULLS LAST,
                 phone NULLS LAST, fax NULLS LAST, homepage NULLS LAST) AS rn
    FROM src_suppliers WHERE last_update IS NULL OR last_update <= DATE '{as_of}'
),
silver_orders AS (
    SELECT order_id, customer_id, employee_id, order_date, required_date,
           coalesce(shipped_date, DATE '2099-12-31') AS shipped_date, ship_via, freight,
           ship_name, ship_address, ship_city, coalesce(ship_region, 'NA') AS ship_region,
           ship_postal_code, ship_country, order_date AS valid_from,
           DATE '2099-12-31' AS valid_to, true AS valid_flag
    FROM ord_surv WHERE order_date <= DATE '{as_of}'
),
silver_order_details AS (
    SELECT order_id, product_id, unit_price, quantity,
           coalesce(discount, 0)::DECIMAL(4,2) AS discount, order_date,
           order_date AS valid_from, DATE '2099-12-31' AS valid_to, true AS valid_flag
    FROM line_ranked WHERE rn = 1
),
silver_customers AS (
    SELECT customer_id, company_name, contact_name, contact_title, address, city,
           CASE WHEN region IS NULL OR region = 'IncorrectRegion' THEN 'NA' ELSE region END AS region,
           coalesce(postal_code, 'NA') AS postal_code, country,
           coalesce(translate(phone, '. ', '--'), 'NA') AS phone,
           coalesce(translate(fax, '. ', '--'), 'NA') AS fax,
           coalesce(last_update, DATE '1937-01-01') AS valid_from,
           DATE '2099-12-31' AS valid_to, true AS valid_flag
    FROM cust_ranked WHERE rn = 1
),
silver_employees AS (
    SELECT employee_id, last_name, first_name, title, title_of_courtesy, birth_date, hire_date,
           address, city, coalesce(region, 'NA') AS region, postal_code, country, home_phone,
           extension, photo, notes, reports_to, photo_path,
           coalesce(last_update, hire_date) AS valid_from,
           DATE '2099-12-31' AS valid_to, true AS valid_flag
    FROM emp_ranked WHERE rn = 1
),
silver_categories AS (
    SELECT category_id, category_name, description, picture FROM cat_ranked WHERE rn = 1
),
silver_products AS (
    SELECT product_id, product_name, supplier_id, category_id, quantity_per_unit, unit_price,
           units_in_stock, units_on_order, reorder_level, discontinued,
           coalesce(last_update, DATE '1937-01-01') AS valid_from,
           DATE '2099-12-31' AS valid_to, true AS valid_flag
    FROM prod_ranked WHERE rn = 1
),
silver_shippers AS (
    SELECT shipper_id, company_name, phone,
           coalesce(last_update, DATE '1937-01-01') AS valid_from,
           DATE '2099-12-31' AS valid_to, true AS valid_flag
    FROM ship_ranked WHERE rn = 1
),
silver_suppliers AS (
    SELECT supplier_id, company_name, contact_name, contact_title, address, city,
           coalesce(region, 'NA') AS region, postal_code, country,
           coalesce(translate(phone, '. ', '--'), 'NA') AS phone,
           coalesce(translate(fax, '. ', '--'), 'NA') AS fax,
           coalesce(homepage, 'NA') AS homepage,
           coalesce(last_update, DATE '1937-01-01') AS valid_from,
           DATE '2099-12-31' AS valid_to, true AS valid_flag
    FROM sup_ranked WHERE rn = 1
),
country_groups AS (
    SELECT upper(c) AS cu, min(c) AS country_name
    FROM (SELECT country AS c FROM silver_customers
          UNION ALL SELECT country FROM silver_employees
          UNION ALL SELECT country FROM silver_suppliers
          UNION ALL SELECT ship_country FROM silver_orders)
    WHERE c IS NOT NULL GROUP BY upper(c)
),
country_dim AS (
    SELECT row_number() OVER (ORDER BY country_name) AS country_dim_key, country_name
    FROM country_groups
),
customers_dim AS (
    SELECT row_number() OVER (ORDER BY s.customer_id) AS dwh_cust_key, s.customer_id,
           s.contact_name AS customer_name, s.contact_title AS customer_title,
           s.company_name AS customer_company, s.address, s.city,
           k.country_dim_key AS country_id, s.region, s.phone, s.fax, s.postal_code,
           s.valid_from, DATE '2099-12-31' AS valid_to, true AS valid_flag
    FROM silver_customers s JOIN country_dim k ON upper(s.country) = upper(k.country_name)
),
employees_dim AS (
    SELECT row_number() OVER (ORDER BY s.employee_id) AS dwh_emp_key, s.employee_id,
           concat(s.first_name, ' ', s.last_name) AS emp_name, s.title,
           datediff('day', DATE '1937-01-01', s.birth_date) + 1 AS birth_date,
           datediff('day', DATE '1937-01-01', s.hire_date) + 1 AS hire_date,
           s.address, s.city, k.country_dim_key AS country_id, s.region, s.postal_code,
           s.home_phone AS phone, s.extension, coalesce(s.reports_to, 0) AS manager,
           s.valid_from, DATE '2099-12-31' AS valid_to, true AS valid_flag
    FROM silver_employees s JOIN country_dim k ON upper(s.country) = upper(k.country_name)
    WHERE s.birth_date BETWEEN DATE '1937-01-01' AND DATE '2100-01-01'
      AND s.hire_date BETWEEN DATE '1937-01-01' AND DATE '2100-01-01'
    UNION ALL
    SELECT 0, 0, 'NE', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
           NULL, NULL, NULL
),
suppliers_dim AS (
    SELECT row_number() OVER (ORDER BY s.supplier_id) AS dwh_sup_key, s.supplier_id,
           s.contact_name AS supplier_name, s.company_name AS supplier_company,
           s.contact_title AS supplier_title, s.address, s.city, s.region,
           k.country_dim_key AS country_id, s.postal_code, s.phone, s.fax,
           s.valid_from, DATE '2099-12-31' AS valid_to, true AS valid_flag
    FROM silver_suppliers s JOIN country_dim k ON upper(s.country) = upper(k.country_name)
),
products_dim AS (
    SELECT row_number() OVER (ORDER BY p.product_id) AS dwh_pro_key, p.product_id,
           p.product_name, p.supplier_id, p.quantity_per_unit, p.unit_price,
           p.units_in_stock, p.units_on_order, p.reorder_level, p.discontinued,
           CASE WHEN c.category_id IS NULL THEN 0 ELSE c.category_id END AS category_id,
           CASE WHEN c.category_id IS NULL THEN 'No Category' ELSE c.category_name END
               AS category_name,
           p.valid_from, DATE '2099-12-31' AS valid_to, true AS valid_flag
    FROM silver_products p
    JOIN (SELECT DISTINCT supplier_id FROM suppliers_dim) s ON p.supplier_id = s.supplier_id
    LEFT JOIN silver_categories c ON p.category_id = c.category_id
    UNION ALL
    SELECT 0, 0, 'NP', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
),
shippers_dim AS (
    SELECT row_number() OVER (ORDER BY shipper_id) AS dwh_ship_key, shipper_id, company_name,
           phone, valid_from, DATE '2099-12-31' AS valid_to, true AS valid_flag
    FROM silver_shippers
),
fact_rows AS (
    SELECT o.order_id, c.dwh_cust_key AS customer_id, coalesce(e.dwh_emp_key, 0) AS employee_id,
           datediff('day', DATE '1937-01-01', o.order_date) + 1 AS order_date,
           datediff('day', DATE '1937-01-01', o.required_date) + 1 AS required_date,
           s.dwh_ship_key AS shipper_id,
           datediff('day', DATE '1937-01-01', o.shipped_date) + 1 AS shipped_date,
           o.freight AS shipping_cost, k.country_dim_key AS country_id,
           CASE WHEN l.order_id IS NULL THEN 0 ELSE coalesce(p.dwh_pro_key, 0) END AS product_id,
           coalesce(l.product_id, 0) AS source_product_id,
           coalesce(l.unit_price, 0)::DECIMAL(12,2) AS unit_price,
           coalesce(l.quantity, 0) AS quantity,
           coalesce(l.discount, 0)::DECIMAL(4,2) AS discount,
           CASE WHEN l.order_id IS NULL THEN 0
                ELSE round(l.unit_price * l.quantity * (1 - l.discount), 2) END::DECIMAL(18,2)
               AS revenue,
           CASE WHEN o.shipped_date <= o.required_date THEN 'On Time'
                WHEN o.shipped_date = DATE '2099-12-31' THEN 'Not Delivered'
                ELSE 'Delayed' END AS delivery_status,
           o.valid_from, DATE '2099-12-31' AS valid_to, true AS is_valid,
           o.order_date AS order_day, o.required_date AS required_day,
           o.shipped_date AS shipped_day
    FROM silver_orders o
    JOIN customers_dim c ON o.customer_id = c.customer_id
    JOIN shippers_dim s ON o.ship_via = s.shipper_id
    LEFT JOIN employees_dim e ON o.employee_id = e.employee_id AND e.valid_flag
    LEFT JOIN country_dim k ON upper(o.ship_country) = upper(k.country_name)
    LEFT JOIN silver_order_details l ON l.order_id = o.order_id
    LEFT JOIN products_dim p ON p.product_id = l.product_id AND p.valid_flag
    WHERE o.required_date IS NOT NULL
      AND o.order_date BETWEEN DATE '1937-01-01' AND DATE '2100-01-01'
      AND o.required_date BETWEEN DATE '1937-01-01' AND DATE '2100-01-01'
),
orders_fact AS (
    SELECT row_number() OVER (ORDER BY order_id, source_product_id) AS dwh_order_key, *
    FROM fact_rows
),
valid_fact AS (SELECT * FROM orders_fact WHERE is_valid),
scores AS (
    SELECT c.customer_id,
           datediff('day', max(f.order_day), DATE '{as_of}')::INTEGER AS recency,
           count(*)::BIGINT AS frequency, sum(f.revenue)::DECIMAL(28,2) AS monetary
    FROM valid_fact f JOIN customers_dim c ON f.customer_id = c.dwh_cust_key AND c.valid_flag
    GROUP BY c.customer_id
),
thresholds AS (
    SELECT ceil(sum(recency)::HUGEINT / count(recency))::BIGINT AS recency_limit,
           ceil(sum(frequency)::HUGEINT / count(frequency))::BIGINT AS frequency_limit,
           ceil(sum(monetary)::DECIMAL(38,2) / count(monetary))::BIGINT AS monetary_limit
    FROM scores
),
segments AS (
    SELECT s.customer_id,
           CASE WHEN s.recency <= t.recency_limit AND s.frequency >= t.frequency_limit
                     AND s.monetary >= t.monetary_limit THEN 'Loyal Top Spenders'
                WHEN NOT s.recency <= t.recency_limit AND s.frequency >= t.frequency_limit
                     AND NOT s.monetary >= t.monetary_limit THEN 'Frequent Buyers'
                WHEN NOT s.recency <= t.recency_limit AND NOT s.frequency >= t.frequency_limit
                     AND NOT s.monetary >= t.monetary_limit THEN 'Occasional Buyers'
                WHEN NOT s.recency <= t.recency_limit THEN 'Dormant Customers'
                ELSE 'Other' END AS segment_name
    FROM scores s CROSS JOIN thresholds t
),
last_orders AS (
    SELECT c.customer_id, max(f.order_day) AS last_order_date
    FROM valid_fact f JOIN customers_dim c ON f.customer_id = c.dwh_cust_key AND c.valid_flag
    GROUP BY c.customer_id
),
churn_status AS (
    SELECT customer_id, last_order_date,
           CASE WHEN last_order_date <= DATE '{churn_cutoff}' THEN 'Churned' ELSE 'Active' END
               AS churn_status
    FROM last_orders
),
monthly AS (
    SELECT year(order_day)::INTEGER AS year, month(order_day)::INTEGER AS month,
           sum(revenue)::DECIMAL(28,2) AS revenue
    FROM orders_fact GROUP BY 1, 2
),
yearly AS (
    SELECT year(order_day)::INTEGER AS year, sum(revenue)::DECIMAL(28,2) AS revenue
    FROM orders_fact GROUP BY 1
)
