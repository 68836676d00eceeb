"""Independent DuckDB statements of what the jobs return at their default run dates.

Each constant is a complete DuckDB query over the eight source tables
registered as views under their source names (``src_orders`` ...).  Reports
over the first load share the common table expressions in
``sql/first_load_warehouse.sql``.  Ratios use integer arithmetic so their
rounding (half away from zero) is exact.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
FIRST_LOAD_CTES = (_SQL_DIR / "first_load_warehouse.sql").read_text()


def first_load_ctes(as_of: dt.date = dt.date(2024, 12, 31)) -> str:
    """The shared first-load CTEs for one run date (churn cutoff twelve months earlier)."""
    cutoff = as_of.replace(year=as_of.year - 1) if not (as_of.month == 2 and as_of.day == 29) \
        else dt.date(as_of.year - 1, 2, 28)
    return (FIRST_LOAD_CTES.replace("{as_of}", as_of.isoformat())
            .replace("{churn_cutoff}", cutoff.isoformat()))


def over_first_load(select: str, as_of: dt.date = dt.date(2024, 12, 31)) -> str:
    """A query over the first-load tables defined in the shared CTEs."""
    return f"WITH {first_load_ctes(as_of)}\n{select}"


def _half_away(num: str, den: str, scale: int = 2) -> str:
    """SQL text for num / den rounded half away from zero, whole-number inputs."""
    unit = 10 ** scale
    mag = f"((2 * {unit} * abs(({num})::HUGEINT) + abs(({den})::HUGEINT)) // (2 * abs(({den})::HUGEINT)))"
    signed = f"(CASE WHEN ({num}) < 0 THEN -{mag} ELSE {mag} END)"
    return (f"(CASE WHEN ({den}) = 0 THEN NULL "
            f"ELSE ({signed}::DECIMAL(38,0) / {unit})::DECIMAL(38,{scale}) END)")


def _pct_text(value: str) -> str:
    return f"(CASE WHEN ({value}) IS NULL THEN NULL ELSE ({value})::VARCHAR || '%' END)"


RUN_TS = "TIMESTAMP '2024-12-31 06:00:00'"

ORDER_DUPLICATE_REJECTS = over_first_load(f"""
SELECT order_id, customer_id, employee_id, order_date, shipped_date,
       'Duplicated Order' AS rejection_reason, {RUN_TS} AS rejection_timestamp
FROM ord_ranked WHERE rn > 1""")

ORDER_LINE_DUPLICATE_REJECTS = over_first_load(f"""
SELECT order_id, product_id, unit_price, quantity, discount, order_date,
       'Duplicated Order' AS rejection_reason, {RUN_TS} AS rejection_timestamp
FROM line_ranked WHERE rn > 1""")

INVALID_ORDER_REJECTS = over_first_load(f"""
SELECT order_id, customer_id, employee_id, order_date, shipped_date,
       CASE WHEN order_date > DATE '2024-12-31' THEN 'Invalid future date'
            ELSE 'Uncompleted Order' END AS rejection_reason,
       {RUN_TS} AS rejection_timestamp
FROM ord_surv
WHERE order_date > DATE '2024-12-31' OR shipped_date IS NULL""")

MASTER_DUPLICATE_REJECTS = over_first_load(f"""
SELECT 'src_customers' AS entity, customer_id AS natural_key,
       'Duplicated Customer' AS rejection_reason, {RUN_TS} AS rejection_timestamp
FROM cust_ranked WHERE rn > 1
UNION ALL SELECT 'src_employees', employee_id::VARCHAR, 'Duplicated Employee', {RUN_TS}
FROM emp_ranked WHERE rn > 1
UNION ALL SELECT 'src_categories', category_id::VARCHAR, 'Duplicated Category', {RUN_TS}
FROM cat_ranked WHERE rn > 1
UNION ALL SELECT 'src_products', product_id::VARCHAR, 'Duplicated Product', {RUN_TS}
FROM prod_ranked WHERE rn > 1
UNION ALL SELECT 'src_shippers', shipper_id::VARCHAR, 'Duplicated Shipper', {RUN_TS}
FROM ship_ranked WHERE rn > 1
UNION ALL SELECT 'src_suppliers', supplier_id::VARCHAR, 'Duplicated Supplier', {RUN_TS}
FROM sup_ranked WHERE rn > 1""")

ORDER_LINE_DATE_BACKFILL = over_first_load("SELECT * FROM lines_dated")

FUTURE_ORDER_DATE_AUDIT = """
SELECT order_id, order_date FROM src_orders WHERE order_date > DATE '2024-12-31'"""

REJECT_LOOKUP = over_first_load(f"""
SELECT order_id, customer_id, employee_id, order_date, shipped_date,
       'Duplicated Order' AS rejection_reason, {RUN_TS} AS rejection_timestamp
FROM ord_ranked WHERE rn > 1
UNION ALL
SELECT order_id, customer_id, employee_id, order_date, shipped_date,
       CASE WHEN order_date > DATE '2024-12-31' THEN 'Invalid future date'
            ELSE 'Uncompleted Order' END, {RUN_TS}
FROM ord_surv WHERE order_date > DATE '2024-12-31' OR shipped_date IS NULL""")

REJECT_COUNTS = over_first_load("""
SELECT table_name, rejection_reason, count(*)::BIGINT AS reject_count FROM (
    SELECT 'src_orders' AS table_name, 'Duplicated Order' AS rejection_reason
    FROM ord_ranked WHERE rn > 1
    UNION ALL SELECT 'src_orders', CASE WHEN order_date > DATE '2024-12-31'
        THEN 'Invalid future date' ELSE 'Uncompleted Order' END
    FROM ord_surv WHERE order_date > DATE '2024-12-31' OR shipped_date IS NULL
    UNION ALL SELECT 'src_order_details', 'Duplicated Order' FROM line_ranked WHERE rn > 1
    UNION ALL SELECT 'src_customers', 'Duplicated Customer' FROM cust_ranked WHERE rn > 1
    UNION ALL SELECT 'src_employees', 'Duplicated Employee' FROM emp_ranked WHERE rn > 1
    UNION ALL SELECT 'src_categories', 'Duplicated Category' FROM cat_ranked WHERE rn > 1
    UNION ALL SELECT 'src_products', 'Duplicated Product' FROM prod_ranked WHERE rn > 1
    UNION ALL SELECT 'src_shippers', 'Duplicated Shipper' FROM ship_ranked WHERE rn > 1
    UNION ALL SELECT 'src_suppliers', 'Duplicated Supplier' FROM sup_ranked WHERE rn > 1)
GROUP BY 1, 2""")

BRONZE_FULL_EXTRACT = """
SELECT 'src_orders' AS table_name, count(*)::BIGINT AS rows FROM src_orders
UNION ALL SELECT 'src_order_details', count(*) FROM src_order_details
UNION ALL SELECT 'src_customers', count(*) FROM src_customers
    WHERE last_update IS NULL OR last_update <= DATE '2024-12-31'
UNION ALL SELECT 'src_employees', count(*) FROM src_employees
    WHERE last_update IS NULL OR last_update <= DATE '2024-12-31'
UNION ALL SELECT 'src_categories', count(*) FROM src_categories
UNION ALL SELECT 'src_products', count(*) FROM src_products
    WHERE last_update IS NULL OR last_update <= DATE '2024-12-31'
UNION ALL SELECT 'src_shippers', count(*) FROM src_shippers
    WHERE last_update IS NULL OR last_update <= DATE '2024-12-31'
UNION ALL SELECT 'src_suppliers', count(*) FROM src_suppliers
    WHERE last_update IS NULL OR last_update <= DATE '2024-12-31'"""

BRONZE_DAILY_EXTRACT = over_first_load("""
SELECT 'src_orders' AS table_name, count(*)::BIGINT AS rows FROM src_orders
    WHERE order_date = DATE '2024-12-30'
UNION ALL SELECT 'src_order_details', count(*) FROM lines_dated
    WHERE order_date = DATE '2024-12-30'
UNION ALL SELECT 'src_customers', count(*) FROM src_customers
    WHERE last_update = DATE '2024-12-30'
UNION ALL SELECT 'src_employees', count(*) FROM src_employees
    WHERE last_update = DATE '2024-12-30'
UNION ALL SELECT 'src_categories', count(*) FROM src_categories
UNION ALL SELECT 'src_products', count(*) FROM src_products
    WHERE last_update = DATE '2024-12-30'
UNION ALL SELECT 'src_shippers', count(*) FROM src_shippers
    WHERE last_update = DATE '2024-12-30'
UNION ALL SELECT 'src_suppliers', count(*) FROM src_suppliers
    WHERE last_update = DATE '2024-12-30'""")

LAYER_ROW_COUNTS = over_first_load("""
SELECT 'src_orders' AS table_name, (SELECT count(*) FROM src_orders)::BIGINT AS bronze_rows,
       (SELECT count(*) FROM ord_ranked WHERE rn > 1)::BIGINT AS duplicate_rejects,
       (SELECT count(*) FROM silver_orders)::BIGINT AS silver_rows
UNION ALL SELECT 'src_order_details', (SELECT count(*) FROM src_order_details),
       (SELECT count(*) FROM line_ranked WHERE rn > 1), (SELECT count(*) FROM silver_order_details)
UNION ALL SELECT 'src_customers', (SELECT count(*) FROM cust_ranked),
       (SELECT count(*) FROM cust_ranked WHERE rn > 1), (SELECT count(*) FROM silver_customers)
UNION ALL SELECT 'src_employees', (SELECT count(*) FROM emp_ranked),
       (SELECT count(*) FROM emp_ranked WHERE rn > 1), (SELECT count(*) FROM silver_employees)
UNION ALL SELECT 'src_categories', (SELECT count(*) FROM cat_ranked),
       (SELECT count(*) FROM cat_ranked WHERE rn > 1), (SELECT count(*) FROM silver_categories)
UNION ALL SELECT 'src_products', (SELECT count(*) FROM prod_ranked),
       (SELECT count(*) FROM prod_ranked WHERE rn > 1), (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'src_shippers', (SELECT count(*) FROM ship_ranked),
       (SELECT count(*) FROM ship_ranked WHERE rn > 1), (SELECT count(*) FROM silver_shippers)
UNION ALL SELECT 'src_suppliers', (SELECT count(*) FROM sup_ranked),
       (SELECT count(*) FROM sup_ranked WHERE rn > 1), (SELECT count(*) FROM silver_suppliers)""")

SILVER_ORDERS = over_first_load("SELECT * FROM silver_orders")
SILVER_ORDER_DETAILS = over_first_load("SELECT * FROM silver_order_details")
SILVER_CUSTOMERS = over_first_load("SELECT * FROM silver_customers")
SILVER_EMPLOYEES = over_first_load("SELECT * FROM silver_employees")
SILVER_CATEGORIES = over_first_load("SELECT * FROM silver_categories")
SILVER_PRODUCTS = over_first_load("SELECT * FROM silver_products")
SILVER_SHIPPERS = over_first_load("SELECT * FROM silver_shippers")
SILVER_SUPPLIERS = over_first_load("SELECT * FROM silver_suppliers")

COUNTRY_DIM = over_first_load("SELECT * FROM country_dim")
DATE_DIM = """
SELECT (i + 1)::BIGINT AS dwh_date_key, d AS full_date,
       rpad(dayname(d), 9, ' ') AS week_day,
       ((day(d) - 1) // 7 + 1)::INTEGER AS week_of_month,
       rpad(monthname(d), 9, ' ') AS month, quarter(d)::VARCHAR AS quarter,
       year(d)::INTEGER AS year
FROM (SELECT i, (DATE '1937-01-01' + i::INTEGER) AS d
      FROM range(0, datediff('day', DATE '1937-01-01', DATE '2100-01-01') + 1) t(i))"""
CUSTOMERS_DIM = over_first_load("SELECT * FROM customers_dim")
EMPLOYEES_DIM = over_first_load("SELECT * FROM employees_dim")
SUPPLIERS_DIM = over_first_load("SELECT * FROM suppliers_dim")
PRODUCTS_DIM = over_first_load("SELECT * FROM products_dim")
SHIPPERS_DIM = over_first_load("SELECT * FROM shippers_dim")

_FACT_COLUMNS = """dwh_order_key, order_id, customer_id, employee_id, order_date, required_date,
       shipper_id, shipped_date, shipping_cost, country_id, product_id, source_product_id,
       unit_price, quantity, discount, revenue, delivery_status, valid_from, valid_to, is_valid"""
ORDERS_FACT = over_first_load(f"SELECT {_FACT_COLUMNS} FROM orders_fact")

STAR_SCHEMA_REFRESH = over_first_load("""
SELECT 'country_dim' AS table_name, count(*)::BIGINT AS rows, count(*)::BIGINT AS current_rows
FROM country_dim
UNION ALL SELECT 'date_dim', 59536, 59536
UNION ALL SELECT 'customers_dim', count(*), count(*) FILTER (WHERE valid_flag) FROM customers_dim
UNION ALL SELECT 'employees_dim', count(*), count(*) FILTER (WHERE valid_flag) FROM employees_dim
UNION ALL SELECT 'suppliers_dim', count(*), count(*) FILTER (WHERE valid_flag) FROM suppliers_dim
UNION ALL SELECT 'products_dim', count(*), count(*) FILTER (WHERE valid_flag) FROM products_dim
UNION ALL SELECT 'shippers_dim', count(*), count(*) FILTER (WHERE valid_flag) FROM shippers_dim
UNION ALL SELECT 'orders_fact', count(*), count(*) FILTER (WHERE is_valid) FROM orders_fact""")

PRODUCT_LOOKUP_AUDIT = over_first_load("""
SELECT DISTINCT p.product_id FROM silver_products p
WHERE p.category_id IN (SELECT category_id FROM silver_categories)
  AND p.supplier_id IN (SELECT supplier_id FROM suppliers_dim WHERE valid_flag)""")

ORDERS_MISSING_FROM_FACT = over_first_load("""
SELECT o.order_id,
       CASE WHEN o.customer_id IS NULL
                 OR o.customer_id NOT IN (SELECT customer_id FROM customers_dim WHERE valid_flag)
                 THEN 'Unknown customer'
            WHEN o.required_date IS NULL THEN 'No required date'
            WHEN o.ship_via IS NULL
                 OR o.ship_via NOT IN (SELECT shipper_id FROM shippers_dim WHERE valid_flag)
                 THEN 'Unknown shipper'
            ELSE 'Date outside calendar' END AS reason
FROM silver_orders o
WHERE o.order_id NOT IN (SELECT order_id FROM orders_fact)""")

ORPHAN_KEY_AUDIT = """
SELECT relation, child_key, count(*)::BIGINT AS child_rows FROM (
    SELECT 'src_order_details.order_id' AS relation, order_id::VARCHAR AS child_key
    FROM src_order_details WHERE order_id NOT IN (SELECT order_id FROM src_orders WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'src_order_details.product_id', product_id::VARCHAR FROM src_order_details
    WHERE product_id NOT IN (SELECT product_id FROM src_products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'src_products.supplier_id', supplier_id::VARCHAR FROM src_products
    WHERE supplier_id NOT IN (SELECT supplier_id FROM src_suppliers WHERE supplier_id IS NOT NULL)
    UNION ALL SELECT 'src_products.category_id', category_id::VARCHAR FROM src_products
    WHERE category_id NOT IN (SELECT category_id FROM src_categories WHERE category_id IS NOT NULL)
    UNION ALL SELECT 'src_orders.employee_id', employee_id::VARCHAR FROM src_orders
    WHERE employee_id NOT IN (SELECT employee_id FROM src_employees WHERE employee_id IS NOT NULL)
    UNION ALL SELECT 'src_employees.reports_to', reports_to::VARCHAR FROM src_employees
    WHERE reports_to NOT IN (SELECT employee_id FROM src_employees WHERE employee_id IS NOT NULL)
    UNION ALL SELECT 'src_orders.ship_via', ship_via::VARCHAR FROM src_orders
    WHERE ship_via NOT IN (SELECT shipper_id FROM src_shippers WHERE shipper_id IS NOT NULL)
    UNION ALL SELECT 'src_orders.customer_id', customer_id FROM src_orders
    WHERE customer_id NOT IN (SELECT customer_id FROM src_customers WHERE customer_id IS NOT NULL))
WHERE child_key IS NOT NULL
GROUP BY 1, 2"""

AVERAGE_ORDER_VALUE = over_first_load(f"""
SELECT {_half_away("sum(revenue) * 100", "count(DISTINCT order_id) * 100")}
       AS average_order_value FROM valid_fact""")

CUSTOMER_LIFETIME_VALUE = over_first_load("""
SELECT f.customer_id AS customer_key, c.customer_id, sum(f.revenue)::DECIMAL(28,2) AS lifetime_value
FROM valid_fact f LEFT JOIN customers_dim c ON f.customer_id = c.dwh_cust_key
GROUP BY f.customer_id, c.customer_id ORDER BY lifetime_value DESC""")

ON_TIME_DELIVERY_RATE = over_first_load(f"""
SELECT ({_half_away("count(DISTINCT order_id) FILTER (WHERE delivery_status = 'On Time')",
                    "count(DISTINCT order_id) FILTER (WHERE delivery_status <> 'Not Delivered')")}
        * 100)::DECIMAL(10,2) AS on_time_delivery_rate
FROM valid_fact""")

AVERAGE_DELIVERY_DELAY = over_first_load(f"""
SELECT {_half_away("sum(datediff('day', required_day, shipped_day))",
                   "count(DISTINCT order_id)")}::DECIMAL(20,2) AS average_delivery_delay
FROM valid_fact WHERE delivery_status = 'Delayed'""")

LATE_ORDER_REPORT = over_first_load("""
SELECT order_id, max(datediff('day', required_day, shipped_day))::INTEGER AS days_late,
       count(*)::BIGINT AS lines
FROM valid_fact WHERE delivery_status = 'Delayed' GROUP BY order_id""")

DELIVERY_STATUS_SUMMARY = over_first_load("""
SELECT delivery_status, count(DISTINCT order_id)::BIGINT AS orders
FROM valid_fact GROUP BY delivery_status""")

REVENUE_BY_COUNTRY = over_first_load("""
SELECT k.country_name, sum(f.revenue)::DECIMAL(28,2) AS revenue
FROM valid_fact f JOIN country_dim k ON f.country_id = k.country_dim_key
GROUP BY k.country_name""")

REVENUE_BY_PRODUCT = over_first_load("""
SELECT p.product_name, sum(f.revenue)::DECIMAL(28,2) AS revenue
FROM valid_fact f JOIN products_dim p ON f.product_id = p.dwh_pro_key AND p.valid_flag
GROUP BY p.product_name""")

MONTHLY_REVENUE = over_first_load("SELECT year, month, revenue FROM monthly")
YEARLY_REVENUE = over_first_load("SELECT year, revenue FROM yearly")

_GROWTH = _pct_text(_half_away("(cur.revenue - prev.revenue) * 100 * 100", "prev.revenue * 100"))

MONTHLY_GROWTH_RATE = over_first_load(f"""
SELECT {_GROWTH} AS monthly_growth_rate
FROM (SELECT revenue FROM monthly
      WHERE year = (SELECT max(year) FROM monthly) AND month = 12) cur,
     (SELECT revenue FROM monthly ORDER BY year DESC, month DESC LIMIT 1 OFFSET 1) prev""")

YEARLY_GROWTH_RATE = over_first_load(f"""
SELECT {_GROWTH} AS yearly_growth_rate
FROM (SELECT revenue FROM yearly ORDER BY year DESC LIMIT 1) cur,
     (SELECT revenue FROM yearly ORDER BY year DESC LIMIT 1 OFFSET 1) prev""")

RFM_SCORES = over_first_load("SELECT * FROM scores")

RFM_THRESHOLDS = over_first_load("""
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE ((sum(recency)::HUGEINT + count(*) - 1) // count(*))::BIGINT END AS recency_limit,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE ((sum(frequency)::HUGEINT + count(*) - 1) // count(*))::BIGINT END
           AS frequency_limit,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (((sum(monetary) * 100)::HUGEINT + count(*) * 100 - 1) // (count(*) * 100))::BIGINT
       END AS monetary_limit
FROM scores""")

CUSTOMER_SEGMENTS = over_first_load("SELECT customer_id, segment_name FROM segments")

CUSTOMER_SEGMENT_REFRESH = over_first_load("""
SELECT row_number() OVER (ORDER BY customer_id)::BIGINT AS dwh_custseg_key,
       customer_id AS customerid, segment_name AS segmentname
FROM segments""")

REVENUE_BY_SEGMENT = over_first_load("""
SELECT s.segment_name AS segmentname, sum(f.revenue)::DECIMAL(28,2) AS revenue
FROM valid_fact f
JOIN customers_dim c ON f.customer_id = c.dwh_cust_key AND c.valid_flag
JOIN segments s ON s.customer_id = c.customer_id
GROUP BY s.segment_name""")

CUSTOMER_CHURN_STATUS = over_first_load("SELECT * FROM churn_status")

CHURN_RATE = over_first_load(f"""
SELECT {_pct_text(_half_away(
    "(SELECT count(*) FROM churn_status WHERE churn_status = 'Churned') * 100",
    "(SELECT count(DISTINCT customer_id) FROM customers_dim WHERE valid_flag)"))} AS churn_rate""")

KPI_SCORECARD = over_first_load(f"""
SELECT
  (SELECT {_half_away("sum(revenue) * 100", "count(DISTINCT order_id) * 100")}
   FROM valid_fact)::DECIMAL(38,2) AS average_order_value,
  (SELECT ({_half_away("count(DISTINCT order_id) FILTER (WHERE delivery_status = 'On Time')",
                       "count(DISTINCT order_id) FILTER (WHERE delivery_status <> 'Not Delivered')")}
          * 100) FROM valid_fact)::DECIMAL(10,2) AS on_time_delivery_rate,
  (SELECT {_half_away("sum(datediff('day', required_day, shipped_day))", "count(DISTINCT order_id)")}
   FROM valid_fact WHERE delivery_status = 'Delayed')::DECIMAL(20,2) AS average_delivery_delay,
  (SELECT {_GROWTH}
   FROM (SELECT revenue FROM monthly
         WHERE year = (SELECT max(year) FROM monthly) AND month = 12) cur,
        (SELECT revenue FROM monthly ORDER BY year DESC, month DESC LIMIT 1 OFFSET 1) prev)
      AS monthly_growth_rate,
  (SELECT {_GROWTH}
   FROM (SELECT revenue FROM yearly ORDER BY year DESC LIMIT 1) cur,
        (SELECT revenue FROM yearly ORDER BY year DESC LIMIT 1 OFFSET 1) prev)
      AS yearly_growth_rate,
  {_pct_text(_half_away(
      "(SELECT count(*) FROM churn_status WHERE churn_status = 'Churned') * 100",
      "(SELECT count(DISTINCT customer_id) FROM customers_dim WHERE valid_flag)"))} AS churn_rate""")

CUSTOMER_360 = over_first_load("""
SELECT c.customer_id, c.customer_company, k.country_name,
       coalesce(v.ltv, 0)::DECIMAL(28,2) AS lifetime_value, coalesce(v.n, 0)::BIGINT AS orders,
       s.last_order_date, s.churn_status, g.segment_name
FROM customers_dim c
LEFT JOIN country_dim k ON c.country_id = k.country_dim_key
LEFT JOIN (SELECT customer_id, sum(revenue) AS ltv, count(DISTINCT order_id) AS n
           FROM valid_fact GROUP BY customer_id) v ON v.customer_id = c.dwh_cust_key
LEFT JOIN churn_status s ON s.customer_id = c.customer_id
LEFT JOIN segments g ON g.customer_id = c.customer_id
WHERE c.valid_flag""")

EMPLOYEE_REPORTING_CHAIN = over_first_load("""
SELECT * FROM (
    WITH RECURSIVE walk(start_id, cur, depth, path) AS (
        SELECT employee_id, employee_id, 0, [employee_id] FROM silver_employees
        UNION ALL
        SELECT w.start_id, e.reports_to, w.depth + 1, list_append(w.path, e.reports_to)
        FROM walk w JOIN silver_employees e ON e.employee_id = w.cur
        WHERE e.reports_to IN (SELECT employee_id FROM silver_employees)
          AND NOT list_contains(w.path, e.reports_to)
    ),
    ends AS (
        SELECT w.start_id, w.cur, w.depth, e.reports_to,
               row_number() OVER (PARTITION BY w.start_id ORDER BY w.depth DESC) AS rn
        FROM walk w JOIN silver_employees e ON e.employee_id = w.cur
    )
    SELECT start_id AS employee_id,
           CASE WHEN reports_to IS NULL OR reports_to NOT IN (SELECT employee_id FROM silver_employees)
                THEN depth::INTEGER END AS depth,
           CASE WHEN reports_to IS NULL OR reports_to NOT IN (SELECT employee_id FROM silver_employees)
                THEN cur END AS top_manager_id,
           reports_to IS NULL AS chain_complete
    FROM ends WHERE rn = 1
)""")

STREAMING_MONTHLY_REVENUE = over_first_load("""
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
       sum(round(unit_price * quantity * (1 - discount), 2))::DECIMAL(28,2) AS revenue,
       count(*)::BIGINT AS lines
FROM line_ranked WHERE rn = 1 AND order_date IS NOT NULL GROUP BY 1, 2""")

ORDER_STREAM_TO_SILVER = SILVER_ORDERS

WAREHOUSE_INITIAL_LOAD = ORDERS_FACT
WAREHOUSE_REBUILD = ORDERS_FACT

def _constraint_counts() -> str:
    """One SELECT per declared rule, counting its violations over the source as given."""
    from starloom.sources.schemas import ENTITIES, MAX_LENGTH, NOT_NULL
    parts = []
    for spec in ENTITIES.values():
        t = spec.source
        for c in NOT_NULL[t]:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
                         f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS violations FROM {t}")
        for c, n in MAX_LENGTH[t].items():
            parts.append(f"SELECT '{t}', '{c}', 'max_length', "
                         f"count(*) FILTER (WHERE length({c}) > {n})::BIGINT FROM {t}")
        keys = ", ".join(spec.key)
        nonnull = " AND ".join(f"{k} IS NOT NULL" for k in spec.key)
        parts.append(f"SELECT '{t}', '{','.join(spec.key)}', 'primary_key', "
                     f"(SELECT count(*) - count(DISTINCT ({keys})) FROM {t} WHERE {nonnull})::BIGINT")
    return "\nUNION ALL ".join(parts)


CONSTRAINT_VIOLATION_COUNTS = _constraint_counts()

_ORDER_COLS = ("order_id", "customer_id", "employee_id", "order_date", "required_date",
               "shipped_date", "ship_via", "freight", "ship_name", "ship_address", "ship_city",
               "ship_region", "ship_postal_code", "ship_country", "valid_from", "valid_to",
               "valid_flag")


def _orders_daily(as_of0: dt.date, as_of: dt.date) -> str:
    """Silver order history after a first load at ``as_of0`` and a daily load at ``as_of``."""
    day = as_of - dt.timedelta(days=1)
    cols = ", ".join(f"l.{c}" for c in _ORDER_COLS)
    same = " AND ".join(f"l.{c} IS NOT DISTINCT FROM b.{c}" for c in _ORDER_COLS)
    closed = ", ".join(
        f"l.{c}" if c not in ("valid_to", "valid_flag") else
        ("(b.valid_from - INTERVAL 1 DAY)::DATE AS valid_to" if c == "valid_to"
         else "false AS valid_flag") for c in _ORDER_COLS)
    return over_first_load(f"""
, b_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY customer_id NULLS LAST, employee_id NULLS LAST, order_date NULLS LAST,
                 required_date NULLS LAST, shipped_date NULLS LAST, ship_via NULLS LAST,
                 freight NULLS LAST, ship_name NULLS LAST, ship_address NULLS LAST,
                 ship_city NULLS LAST, ship_region NULLS LAST, ship_postal_code NULLS LAST,
                 ship_country NULLS LAST) AS rn
    FROM src_orders WHERE order_date = DATE '{day}'
),
b AS (
    SELECT order_id, customer_id, employee_id, order_date, required_date,
           coalesce(shipped_date, DATE '2099-12-31') AS shipped_date, ship_via, freight,
           ship_name, ship_address, ship_city, coalesce(ship_region, 'NA') AS ship_region,
           ship_postal_code, ship_country, order_date AS valid_from,
           DATE '2099-12-31' AS valid_to, true AS valid_flag
    FROM b_ranked WHERE rn = 1 AND order_date <= DATE '{as_of}'
),
matched AS (
    SELECT l.order_id, ({same}) AS same FROM silver_orders l JOIN b ON l.order_id = b.order_id
)
SELECT {cols} FROM silver_orders l
WHERE l.order_id NOT IN (SELECT order_id FROM matched WHERE NOT same)
UNION ALL
SELECT {closed} FROM silver_orders l JOIN b ON l.order_id = b.order_id
WHERE l.order_id IN (SELECT order_id FROM matched WHERE NOT same)
UNION ALL
SELECT * FROM b WHERE order_id NOT IN (SELECT order_id FROM matched WHERE same)""", as_of0)


ORDERS_DAILY_TO_SILVER = _orders_daily(dt.date(2024, 12, 29), dt.date(2024, 12, 31))

_CUSTOMER_COLS = ("customer_id", "company_name", "contact_name", "contact_title", "address",
                  "city", "region", "postal_code", "country", "phone", "fax", "valid_from")


def _customer_history(as_of0: dt.date, as_of1: dt.date) -> str:
    """Silver customer versions after daily loads from as_of0 + 1 to as_of1, in closed form.

    Rows dated as_of0 were already in the first load, so that day's batch
    changes nothing; every later day's survivor opens a version (its start
    differs from any live one), and each version ends the day before the next.
    """
    cols = ", ".join(_CUSTOMER_COLS)
    return over_first_load(f"""
, day_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, last_update
        ORDER BY company_name NULLS LAST, contact_name NULLS LAST, contact_title NULLS LAST,
                 address NULLS LAST, city NULLS LAST, region NULLS LAST,
                 postal_code NULLS LAST, country NULLS LAST, phone NULLS LAST,
                 fax NULLS LAST) AS rn
    FROM src_customers
    WHERE last_update > DATE '{as_of0}' AND last_update < DATE '{as_of1}'
),
versions AS (
    SELECT {cols} FROM silver_customers
    UNION ALL
    SELECT customer_id, company_name, contact_name, contact_title, address, city,
           CASE WHEN region IS NULL OR region = 'IncorrectRegion' THEN 'NA' ELSE region END,
           coalesce(postal_code, 'NA'), country,
           coalesce(translate(phone, '. ', '--'), 'NA'), coalesce(translate(fax, '. ', '--'), 'NA'),
           last_update
    FROM day_ranked WHERE rn = 1
)
SELECT {cols},
       coalesce((lead(valid_from) OVER w - INTERVAL 1 DAY)::DATE, DATE '2099-12-31') AS valid_to,
       lead(valid_from) OVER w IS NULL AS valid_flag
FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)""", as_of0)


SILVER_CUSTOMER_HISTORY = _customer_history(dt.date(2024, 12, 24), dt.date(2024, 12, 31))

LIST_PRICE_VARIANCE = over_first_load("""
, line_prices AS (
    SELECT f.source_product_id AS product_id, f.quantity, f.unit_price, f.revenue,
           (SELECT first(p.unit_price ORDER BY p.last_update DESC NULLS LAST, p.product_name NULLS LAST,
                         p.supplier_id NULLS LAST, p.category_id NULLS LAST, p.quantity_per_unit NULLS LAST,
                         p.unit_price NULLS LAST)
            FROM src_products p
            WHERE p.product_id = f.source_product_id
              AND (p.last_update IS NULL OR p.last_update <= DATE '1937-01-01' + (f.order_date - 1)::INTEGER)) AS list_price
    FROM valid_fact f WHERE f.source_product_id <> 0
)
SELECT product_id, count(*) AS lines, count(*) - count(list_price) AS unpriced_lines,
       coalesce(sum(list_price * quantity), 0)::DECIMAL(28,2) AS list_value,
       coalesce(sum(unit_price * quantity) FILTER (list_price IS NOT NULL), 0)::DECIMAL(28,2) AS charged_value,
       coalesce(sum(revenue) FILTER (list_price IS NOT NULL), 0)::DECIMAL(28,2) AS revenue
FROM line_prices GROUP BY product_id""")

# Job name -> independent statement of its result at the default run dates.
BY_JOB = {
    "date_dim": DATE_DIM,
    "list_price_variance": LIST_PRICE_VARIANCE,
    "streaming_monthly_revenue": STREAMING_MONTHLY_REVENUE,
    "order_stream_to_silver": ORDER_STREAM_TO_SILVER,
}
