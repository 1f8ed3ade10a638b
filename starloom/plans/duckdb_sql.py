"""Independent DuckDB statements of what the queries return.

Each statement reads the six raw tables (registered under their feed
names) through the cleansing and star CTEs in ``silver_sql`` and states the
query's result directly in SQL.  Tests run them on the sample tables and
compare the multisets with the Spark jobs.  Exact decimal means are written
with integer arithmetic so both sides round the same way.
"""

from __future__ import annotations

from starloom.plans.silver_sql import with_star
from starloom.sources.feeds import FEED_SCHEMAS, REQUIRED_COLUMNS, SHORT_COLUMNS

AS_OF = "2026-01-01"


def _months(a: str, b: str) -> str:
    return f"(12 * (year({b}) - year({a})) + month({b}) - month({a}))::INTEGER"


def _exact_mean(units_sum: str, n: str, scale: int) -> str:
    """Mean of values given as an integer sum of 10^-scale units, rounded
    half away from zero, as DECIMAL(38, scale)."""
    q = (f"(CASE WHEN ({n}) = 0 THEN NULL ELSE sign({units_sum}) * "
         f"((2 * abs({units_sum}) + ({n})) // (2 * ({n}))) END)")
    return f"({q}::DECIMAL(38,0) * (1 / 10 ** {scale})::DECIMAL(38,{scale}))::DECIMAL(38,{scale})"


DATED = "SELECT * FROM fact_sales WHERE order_date IS NOT NULL"

SALES_BY_YEAR_SQL = f"""
SELECT year(order_date)::INTEGER AS order_year, sum(sales_amount)::BIGINT AS total_sales,
       count(DISTINCT customer_key)::BIGINT AS total_customers,
       sum(quantity)::BIGINT AS total_quantity
FROM ({DATED}) f GROUP BY 1"""

SALES_BY_MONTH_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS order_year,
       sum(sales_amount)::BIGINT AS total_sales,
       count(DISTINCT customer_key)::BIGINT AS total_customers,
       sum(quantity)::BIGINT AS total_quantity
FROM ({DATED}) f GROUP BY 1"""

CUMULATIVE_SALES_SQL = f"""
SELECT order_date, total_sales,
       sum(total_sales) OVER w::BIGINT AS running_total_sales,
       {_exact_mean("sum((avg_price * 1000000)::HUGEINT) OVER w", "count(avg_price) OVER w", 6)}
         AS moving_avg_sales
FROM (
  SELECT date_trunc('month', order_date)::DATE AS order_date,
         sum(sales_amount)::BIGINT AS total_sales,
         {_exact_mean("sum((price * 100)::HUGEINT) * 10000", "count(price)", 6)} AS avg_price
  FROM ({DATED}) f GROUP BY 1) m
WINDOW w AS (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

PRODUCT_YEAR_OVER_YEAR_SQL = f"""
SELECT order_year, product_name, total_sales, avg_sales,
       total_sales - avg_sales AS avg_diff,
       CASE WHEN total_sales - avg_sales > 0 THEN 'Above avg'
            WHEN total_sales - avg_sales < 0 THEN 'Below avg' ELSE 'Avg' END AS avg_change,
       py_sales, total_sales - py_sales AS py_diff,
       CASE WHEN total_sales - py_sales > 0 THEN 'Increase'
            WHEN total_sales - py_sales < 0 THEN 'Decrease' ELSE 'No change' END AS py_change
FROM (
  SELECT order_year, product_name, total_sales,
         (sum(total_sales) OVER (PARTITION BY product_name)
          // count(total_sales) OVER (PARTITION BY product_name))::BIGINT AS avg_sales,
         lag(total_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS py_sales
  FROM (
    SELECT year(f.order_date)::INTEGER AS order_year, p.product_name,
           sum(f.sales_amount)::BIGINT AS total_sales
    FROM ({DATED}) f LEFT JOIN dim_products p ON f.product_key = p.product_key
    GROUP BY 1, 2) y) z"""

ROLLING_THREE_MONTH_SALES_SQL = f"""
SELECT m.month, m.total_sales,
       (SELECT sum(x.total_sales) FROM monthly x
        WHERE x.month BETWEEN (m.month - INTERVAL 2 MONTH)::DATE AND m.month)::BIGINT
         AS rolling_3m_sales,
       (SELECT sum(x.total_sales) FROM monthly x
        WHERE x.month BETWEEN (m.month - INTERVAL 2 MONTH)::DATE AND m.month)::DOUBLE / 3
         AS rolling_3m_avg
FROM monthly m"""

MONTHLY_CTE = f""", monthly AS (
  SELECT date_trunc('month', order_date)::DATE AS month, sum(sales_amount)::BIGINT AS total_sales
  FROM ({DATED}) f GROUP BY 1)"""

MONTH_OVER_MONTH_GROWTH_SQL = """
SELECT m.month, m.total_sales, p.total_sales AS prev_month_sales,
       CASE WHEN p.total_sales IS NULL OR p.total_sales = 0 THEN NULL
            ELSE 100.0 * (m.total_sales - p.total_sales)::DOUBLE / p.total_sales END
         AS growth_pct
FROM monthly m LEFT JOIN monthly p ON p.month = (m.month - INTERVAL 1 MONTH)::DATE"""

CATEGORY_YEAR_OVER_YEAR_SQL = f"""
WITH y AS (
  SELECT p.category, year(f.order_date)::INTEGER AS order_year,
         sum(f.sales_amount)::BIGINT AS total_sales
  FROM ({DATED}) f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY 1, 2)
SELECT a.category, a.order_year, a.total_sales, b.total_sales AS py_sales,
       CASE WHEN b.total_sales IS NULL OR b.total_sales = 0 THEN NULL
            ELSE 100.0 * (a.total_sales - b.total_sales)::DOUBLE / b.total_sales END
         AS yoy_pct
FROM y a LEFT JOIN y b
  ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1"""

SALES_BY_CATEGORY_MONTH_SQL = f"""
SELECT p.category, date_trunc('month', f.order_date)::DATE AS month,
       sum(f.sales_amount)::BIGINT AS total_sales, sum(f.quantity)::BIGINT AS total_quantity,
       count(DISTINCT f.order_number)::BIGINT AS total_orders
FROM ({DATED}) f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1, 2"""

SALES_BY_COUNTRY_YEAR_SQL = f"""
SELECT c.country, year(f.order_date)::INTEGER AS order_year,
       sum(f.sales_amount)::BIGINT AS total_sales,
       count(DISTINCT f.customer_key)::BIGINT AS total_customers,
       count(DISTINCT f.order_number)::BIGINT AS total_orders
FROM ({DATED}) f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2"""

CATEGORY_YEAR_PIVOT_SQL = f"""
SELECT p.category,
""" + ",\n".join(
    f"       sum(CASE WHEN year(f.order_date) = {y} THEN f.sales_amount END)::BIGINT "
    f"AS sales_{y}" for y in range(2016, 2026)) + f""",
       sum(f.sales_amount)::BIGINT AS total_sales
FROM ({DATED}) f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1"""

CUSTOMERS_BY_COUNTRY_SQL = """
SELECT country, count(*)::BIGINT AS totalcustomers FROM dim_customers GROUP BY 1"""

CUSTOMERS_BY_GENDER_SQL = """
SELECT gender, count(*)::BIGINT AS totalcustomers FROM dim_customers GROUP BY 1"""

AGE_GROUP = f"""CASE WHEN year(DATE '{AS_OF}') - year(birthdate) < 20 THEN 'Under 20'
            WHEN year(DATE '{AS_OF}') - year(birthdate) < 30 THEN '20-29'
            WHEN year(DATE '{AS_OF}') - year(birthdate) < 40 THEN '30-39'
            WHEN year(DATE '{AS_OF}') - year(birthdate) < 50 THEN '40-49'
            ELSE '50 and above' END"""

CUSTOMERS_BY_AGE_GROUP_SQL = f"""
SELECT {AGE_GROUP} AS age_group, count(*)::BIGINT AS total_customers
FROM dim_customers GROUP BY 1"""

PRODUCTS_BY_CATEGORY_SQL = """
SELECT category, count(*)::BIGINT AS totalcustomers FROM dim_products GROUP BY 1"""

AVG_COST_BY_CATEGORY_SQL = f"""
SELECT category,
       {_exact_mean("sum((cost * 100)::HUGEINT) * 10000", "count(cost)", 6)}::DECIMAL(14,6)
         AS avg_cost
FROM dim_products GROUP BY 1"""

REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, sum(f.sales_amount)::BIGINT AS total_revenue
FROM dim_products p LEFT JOIN fact_sales f ON p.product_key = f.product_key
GROUP BY 1"""

REVENUE_BY_CUSTOMER_SQL = """
SELECT f.customer_key, c.first_name, c.last_name, sum(f.sales_amount)::BIGINT AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2, 3"""

REVENUE_BY_NAME = """
SELECT p.product_name, sum(f.sales_amount)::BIGINT AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1"""

TOP_PRODUCTS_SQL = f"""
SELECT * FROM ({REVENUE_BY_NAME}) r
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 5"""

RANKED_PRODUCTS_SQL = f"""
SELECT product_name, total_revenue,
       row_number() OVER (ORDER BY total_revenue DESC NULLS LAST,
                          product_name ASC NULLS FIRST)::INTEGER AS ranking
FROM ({REVENUE_BY_NAME}) r QUALIFY ranking <= 5"""

BOTTOM_PRODUCTS_SQL = f"""
SELECT * FROM ({REVENUE_BY_NAME}) r
ORDER BY total_revenue ASC NULLS FIRST, product_name ASC NULLS FIRST LIMIT 5"""

TOP_CUSTOMERS_SQL = f"""
SELECT * FROM ({REVENUE_BY_CUSTOMER_SQL}) r
ORDER BY total_revenue DESC NULLS LAST, customer_key ASC NULLS FIRST LIMIT 10"""

LEAST_ACTIVE_CUSTOMERS_SQL = """
SELECT f.customer_key, c.first_name, c.last_name,
       count(DISTINCT f.order_number)::BIGINT AS total_orders
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2, 3
ORDER BY total_orders ASC, customer_key ASC NULLS FIRST LIMIT 3"""

CATEGORY_SHARE_SQL = """
SELECT category, total_sales, overall_sales,
       CASE WHEN overall_sales IS NULL OR overall_sales = 0 THEN NULL
            ELSE coalesce(regexp_replace(
                   ((sign(total_sales) * sign(overall_sales)
                     * ((2 * abs(total_sales::HUGEINT) * 10000 + abs(overall_sales))
                        // (2 * abs(overall_sales))))::DECIMAL(38,0)
                    * 0.01::DECIMAL(3,2))::DECIMAL(38,2)::VARCHAR, '\\.?0+$', ''), '') || '%'
       END AS percentage_of_total
FROM (SELECT p.category, sum(f.sales_amount)::BIGINT AS total_sales,
             (sum(sum(f.sales_amount)) OVER ())::BIGINT AS overall_sales
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
      GROUP BY 1) a"""

PRODUCT_COST_BANDS_SQL = """
SELECT CASE WHEN cost <= 100 THEN 'Below 100' WHEN cost <= 500 THEN '100-500'
            WHEN cost <= 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range,
       count(*)::BIGINT AS total_products
FROM dim_products GROUP BY 1"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT cust_segment, count(customer_key)::BIGINT AS total_customers
FROM (
  SELECT customer_key,
         CASE WHEN {_months("min(order_date)", "max(order_date)")} >= 12
                   AND sum(sales_amount) > 5000 THEN 'VIP'
              WHEN {_months("min(order_date)", "max(order_date)")} >= 12
                   AND sum(sales_amount) <= 5000 THEN 'Regular'
              ELSE 'New' END AS cust_segment
  FROM fact_sales GROUP BY 1) s
GROUP BY 1"""

CUSTOMER_REPORT_SQL = f"""
SELECT customer_key, customer_number,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
       (year(DATE '{AS_OF}') - year(birthdate))::INTEGER AS age,
       {AGE_GROUP} AS age_groups,
       CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND total_sales <= 5000 THEN 'Regular' ELSE 'New' END
         AS cust_segment,
       {_months("last_order", f"DATE '{AS_OF}'")} AS recency,
       total_orders, total_sales, total_quantity, total_products, lifespan,
       (CASE WHEN total_sales = 0 THEN 0 ELSE total_sales // total_orders END)::BIGINT
         AS avg_sales,
       (CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // lifespan END)::BIGINT
         AS avg_monthly_spend
FROM (
  SELECT f.customer_key, c.customer_number, c.first_name, c.last_name, c.birthdate,
         count(DISTINCT f.order_number)::BIGINT AS total_orders,
         sum(f.sales_amount)::BIGINT AS total_sales,
         sum(f.quantity)::BIGINT AS total_quantity,
         count(DISTINCT f.product_key)::BIGINT AS total_products,
         max(f.order_date) AS last_order,
         {_months("min(f.order_date)", "max(f.order_date)")} AS lifespan
  FROM ({DATED}) f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  GROUP BY 1, 2, 3, 4, 5) a"""

PRODUCT_REPORT_SQL = f"""
SELECT product_key, product_name, category, subcategory, cost,
       {_months("last_sale_date", f"DATE '{AS_OF}'")} AS recency_in_months,
       CASE WHEN total_sales > 50000 THEN 'High-Performers'
            WHEN total_sales >= 10000 THEN 'Mid-Range' ELSE 'Low-Performers' END
         AS product_segment,
       lifespan, last_sale_date, total_orders, total_customers, total_sales, total_quantity,
       avg_selling_price,
       (CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // total_orders END)::BIGINT
         AS avg_order_revenue,
       (CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // lifespan END)::BIGINT
         AS avg_monthly_revenue
FROM (
  SELECT f.product_key, p.product_name, p.category, p.subcategory, p.cost,
         max(f.order_date) AS last_sale_date,
         {_months("min(f.order_date)", "max(f.order_date)")} AS lifespan,
         count(DISTINCT f.order_number)::BIGINT AS total_orders,
         count(DISTINCT f.customer_key)::BIGINT AS total_customers,
         sum(f.sales_amount)::BIGINT AS total_sales,
         sum(f.quantity)::BIGINT AS total_quantity,
         round(avg(CASE WHEN f.quantity <> 0 AND f.sales_amount IS NOT NULL
                   THEN f.sales_amount::DECIMAL(20,0)::DECIMAL(38,12) / f.quantity END)::DECIMAL(38,12), 1)::DOUBLE
           AS avg_selling_price
  FROM ({DATED}) f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY 1, 2, 3, 4, 5) a"""

PRODUCT_SEGMENTS_SQL = f"""
SELECT product_segment, count(*)::BIGINT AS total_products
FROM ({PRODUCT_REPORT_SQL}) r WHERE product_key IS NOT NULL GROUP BY 1"""

REVENUE_BY_PRODUCT_LINE_SQL = """
SELECT product_line, total_revenue, total_quantity,
       CASE WHEN sum(total_revenue) OVER () IS NULL OR sum(total_revenue) OVER () = 0 THEN NULL
            ELSE total_revenue * 100.0 / (sum(total_revenue) OVER ())::DOUBLE END AS share_pct
FROM (SELECT p.product_line, sum(f.sales_amount)::BIGINT AS total_revenue,
             sum(f.quantity)::BIGINT AS total_quantity
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
      GROUP BY 1) a"""

AVG_ORDER_VALUE_BY_MONTH_SQL = f"""
SELECT month, total_orders, total_sales,
       CASE WHEN total_orders = 0 THEN NULL ELSE total_sales::DOUBLE / total_orders END
         AS avg_order_value
FROM (SELECT date_trunc('month', order_date)::DATE AS month,
             count(DISTINCT order_number)::BIGINT AS total_orders,
             sum(sales_amount)::BIGINT AS total_sales
      FROM ({DATED}) f GROUP BY 1) a"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, ranking, product_key, product_name, total_revenue FROM (
  SELECT p.category, p.product_key, p.product_name, r.total_revenue,
         row_number() OVER (PARTITION BY p.category
                            ORDER BY r.total_revenue DESC NULLS LAST, p.product_key)::INTEGER
           AS ranking
  FROM (SELECT product_key, sum(sales_amount)::BIGINT AS total_revenue FROM fact_sales
        WHERE product_key IS NOT NULL GROUP BY 1) r
  JOIN dim_products p ON p.product_key = r.product_key) x
WHERE ranking <= 3"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = """
SELECT country, ranking, customer_key, customer_number, total_revenue FROM (
  SELECT c.country, c.customer_key, c.customer_number, r.total_revenue,
         row_number() OVER (PARTITION BY c.country
                            ORDER BY r.total_revenue DESC NULLS LAST, c.customer_key)::INTEGER
           AS ranking
  FROM (SELECT customer_key, sum(sales_amount)::BIGINT AS total_revenue FROM fact_sales
        WHERE customer_key IS NOT NULL GROUP BY 1) r
  JOIN dim_customers c ON c.customer_key = r.customer_key) x
WHERE ranking <= 3"""

CUSTOMER_REVENUE_DECILES_SQL = """
SELECT customer_key, total_revenue,
       ntile(10) OVER (ORDER BY total_revenue DESC NULLS LAST, customer_key)::INTEGER AS decile
FROM (SELECT customer_key, sum(sales_amount)::BIGINT AS total_revenue FROM fact_sales
      WHERE customer_key IS NOT NULL GROUP BY 1) r"""

PARETO_PRODUCTS_SQL = """
SELECT product_key, total_revenue, revenue_rank,
       cum::DOUBLE / total::DOUBLE AS cumulative_share,
       coalesce((cum - total_revenue)::DOUBLE / total::DOUBLE, 0) < 0.8 AS in_top_80
FROM (
  SELECT product_key, total_revenue,
         row_number() OVER (ORDER BY total_revenue DESC, product_key)::INTEGER AS revenue_rank,
         sum(total_revenue) OVER (ORDER BY total_revenue DESC, product_key
                                  ROWS UNBOUNDED PRECEDING) AS cum,
         sum(total_revenue) OVER () AS total
  FROM (SELECT product_key, sum(sales_amount)::BIGINT AS total_revenue FROM fact_sales
        WHERE product_key IS NOT NULL GROUP BY 1) r
  WHERE total_revenue IS NOT NULL) x"""

SALES_ROLLUP_COUNTRY_CATEGORY_SQL = """
SELECT CASE grouping(c.country, p.category) WHEN 0 THEN 'detail' WHEN 1 THEN 'country'
            ELSE 'total' END AS level,
       c.country, p.category, sum(f.sales_amount)::BIGINT AS total_sales,
       count(DISTINCT f.order_number)::BIGINT AS total_orders
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY ROLLUP (c.country, p.category)"""

PRODUCT_HISTORY_SQL = """
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_name AS product_name,
       p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory,
       p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS valid_from,
       p.prd_end_dt AS valid_to, p.prd_end_dt IS NULL AS is_current
FROM clean_products p LEFT JOIN clean_categories c ON p.cat_id = c.id"""

ORDER_TOTALS_SQL = """
SELECT sls_ord_num AS order_number, min(sls_cust_id) AS customer_id,
       min(sls_order_dt) AS order_date, count(*)::BIGINT AS lines,
       sum(sls_sales)::BIGINT AS total_sales, sum(sls_quantity)::BIGINT AS total_quantity
FROM clean_sales GROUP BY 1"""

SALES_WITH_PRODUCT_VERSION_SQL = """
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number,
       s.sls_order_dt AS order_date, v.prd_id AS product_id, v.prd_cost AS cost,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity,
       (s.sls_sales - s.sls_quantity * v.prd_cost)::DECIMAL(22,2) AS margin
FROM clean_sales s LEFT JOIN clean_products v
  ON s.sls_prd_key = v.prd_key AND v.prd_start_dt IS NOT NULL
 AND v.prd_start_dt <= s.sls_order_dt
 AND (v.prd_end_dt IS NULL OR v.prd_end_dt >= s.sls_order_dt)"""

UNSOLD_PRODUCTS_SQL = """
SELECT product_key, product_number, product_name, category, start_date FROM dim_products p
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.product_key = p.product_key)"""

SHIPPING_DELAYS_SQL = """
SELECT date_trunc('month', sls_order_dt)::DATE AS month, count(*)::BIGINT AS lines,
       count(sls_ship_dt)::BIGINT AS shipped_lines,
       avg(CASE WHEN sls_ship_dt IS NOT NULL THEN sls_ship_dt - sls_order_dt END)::DOUBLE
         AS avg_ship_days,
       count(*) FILTER (WHERE sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL
                        AND sls_ship_dt > sls_due_dt)::BIGINT AS late_lines,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt)::BIGINT AS early_anomalies
FROM clean_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1"""

INVALID_ORDER_DATES_SQL = """
SELECT r.sls_order_dt AS order_dt_text, count(*)::BIGINT AS lines
FROM crm_sales_details r
WHERE NOT coalesce(regexp_full_match(rtrim(r.sls_order_dt), '[0-9]{8}')
                   AND try_strptime(rtrim(r.sls_order_dt), '%Y%m%d') IS NOT NULL, FALSE)
GROUP BY 1"""

DUPLICATE_SALES_LINES_SQL = """
SELECT *, count(*)::BIGINT AS copies FROM crm_sales_details
GROUP BY ALL HAVING count(*) >= 2"""

CUSTOMER_COHORTS_SQL = f"""
WITH act AS (SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS month
             FROM ({DATED}) f WHERE customer_key IS NOT NULL),
     firsts AS (SELECT customer_key, min(month) AS cohort_month FROM act GROUP BY 1),
     sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM firsts GROUP BY 1)
SELECT f.cohort_month, {_months("f.cohort_month", "a.month")} AS months_since,
       count(*)::BIGINT AS active_customers, s.cohort_size,
       count(*)::DOUBLE / s.cohort_size AS retention
FROM act a JOIN firsts f USING (customer_key) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2, 4"""

NEW_VS_RETURNING_BY_MONTH_SQL = f"""
WITH act AS (SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS month
             FROM ({DATED}) f WHERE customer_key IS NOT NULL),
     firsts AS (SELECT customer_key, min(month) AS cohort_month FROM act GROUP BY 1)
SELECT month, count(*)::BIGINT AS active_customers,
       count(*) FILTER (WHERE month = cohort_month)::BIGINT AS new_customers,
       (count(*) - count(*) FILTER (WHERE month = cohort_month))::BIGINT
         AS returning_customers
FROM act JOIN firsts USING (customer_key) GROUP BY 1"""

CUSTOMER_PURCHASE_GAPS_SQL = f"""
SELECT customer_key, count(*)::BIGINT AS order_days, avg(gap)::DOUBLE AS avg_gap_days,
       max(gap)::INTEGER AS max_gap_days
FROM (SELECT customer_key, order_date - lag(order_date) OVER (PARTITION BY customer_key
                                                              ORDER BY order_date) AS gap
      FROM (SELECT DISTINCT customer_key, order_date FROM ({DATED}) f
            WHERE customer_key IS NOT NULL) d) g
GROUP BY 1 HAVING count(*) >= 2"""

INACTIVE_CUSTOMERS_SQL = f"""
SELECT c.customer_key, c.customer_number, l.last_order_date,
       {_months("l.last_order_date", f"DATE '{AS_OF}'")} AS months_inactive
FROM dim_customers c
LEFT JOIN (SELECT customer_key, max(order_date) AS last_order_date,
                  count(*) FILTER (WHERE order_date BETWEEN DATE '{AS_OF}' - INTERVAL 12 MONTH
                                                       AND DATE '{AS_OF}') AS recent
           FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1) l
  ON c.customer_key = l.customer_key
WHERE coalesce(l.recent, 0) = 0"""

CUSTOMER_RFM_SQL = f"""
SELECT customer_key, recency_days, frequency, monetary,
       ntile(5) OVER (ORDER BY recency_days DESC, customer_key)::INTEGER AS r_score,
       ntile(5) OVER (ORDER BY frequency ASC, customer_key)::INTEGER AS f_score,
       ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_key)::INTEGER AS m_score
FROM (SELECT customer_key, (DATE '{AS_OF}' - max(order_date))::INTEGER AS recency_days,
             count(DISTINCT order_number)::BIGINT AS frequency,
             sum(sales_amount)::BIGINT AS monetary
      FROM ({DATED}) f WHERE customer_key IS NOT NULL GROUP BY 1) b"""

ORPHAN_SALES_SQL = """
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number,
       s.sls_cust_id AS customer_id, s.sls_order_dt AS order_date,
       NOT EXISTS (SELECT 1 FROM dim_products p
                   WHERE upper(rtrim(p.product_number)) = upper(rtrim(s.sls_prd_key)))
         AS missing_product,
       NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.sls_cust_id)
         AS missing_customer
FROM clean_sales s
WHERE NOT EXISTS (SELECT 1 FROM dim_products p
                  WHERE upper(rtrim(p.product_number)) = upper(rtrim(s.sls_prd_key)))
   OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.sls_cust_id)"""

UNMATCHED_ERP_CUSTOMERS_SQL = """
SELECT feed, cid, count(*)::BIGINT AS rows FROM (
  SELECT 'erp_cust_az12' AS feed, cid FROM clean_demographics
  UNION ALL SELECT 'erp_loc_a101', cid FROM clean_locations) e
WHERE NOT EXISTS (SELECT 1 FROM clean_customers c
                  WHERE upper(rtrim(c.cst_key)) = upper(rtrim(e.cid)))
GROUP BY 1, 2"""

SALES_AMOUNT_MISMATCHES_SQL = """
SELECT order_number, product_number, issue, sales, quantity, price FROM (
  SELECT sls_ord_num AS order_number, sls_prd_key AS product_number,
         unnest([CASE WHEN sls_sales IS NULL THEN 'amount_missing' END,
                 CASE WHEN sls_sales <= 0 THEN 'amount_not_positive' END,
                 CASE WHEN sls_sales <> sls_quantity * sls_price THEN 'amount_mismatch' END,
                 CASE WHEN sls_price IS NULL THEN 'price_missing' END,
                 CASE WHEN sls_price <= 0 THEN 'price_not_positive' END]) AS issue,
         sls_sales AS sales, sls_quantity AS quantity, sls_price AS price
  FROM crm_sales_details) x
WHERE issue IS NOT NULL"""

ORDER_DATE_SEQUENCE_VIOLATIONS_SQL = """
SELECT 'order_after_ship' AS check_name,
       count(*) FILTER (WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL)::BIGINT
         AS checked,
       count(*) FILTER (WHERE sls_order_dt > sls_ship_dt)::BIGINT AS violations
FROM clean_sales
UNION ALL
SELECT 'order_after_due',
       count(*) FILTER (WHERE sls_order_dt IS NOT NULL AND sls_due_dt IS NOT NULL)::BIGINT,
       count(*) FILTER (WHERE sls_order_dt > sls_due_dt)::BIGINT
FROM clean_sales
UNION ALL
SELECT 'ship_after_due',
       count(*) FILTER (WHERE sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL)::BIGINT,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt)::BIGINT
FROM clean_sales"""

PRODUCT_VERSION_CHECKS_SQL = """
SELECT * FROM (
  SELECT prd_key, count(*)::BIGINT AS versions,
         count(*) FILTER (WHERE prd_end_dt < prd_start_dt)::BIGINT AS bad_delivered_end,
         count(*) FILTER (WHERE prd_start_dt IS NULL)::BIGINT AS null_starts,
         count(*) FILTER (WHERE prd_start_dt IS NOT NULL AND (
             SELECT count(*) FROM crm_prd_info o
             WHERE o.prd_key IS NOT DISTINCT FROM r.prd_key
               AND o.prd_start_dt = r.prd_start_dt) >= 2)::BIGINT AS tied_starts
  FROM crm_prd_info r GROUP BY 1) k
WHERE bad_delivered_end > 0 OR null_starts > 0 OR tied_starts > 0"""

DUPLICATE_CUSTOMER_RECORDS_SQL = """
WITH d AS (SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
                  cst_create_date, count(*) AS n
           FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY ALL),
     k AS (SELECT cst_id, sum(n)::BIGINT AS records, count(*)::BIGINT AS distinct_records,
                  max(cst_create_date) AS latest_create_date
           FROM d GROUP BY 1)
SELECT k.cst_id, k.records, k.distinct_records, k.latest_create_date,
       (SELECT count(*) FROM d WHERE d.cst_id = k.cst_id
          AND d.cst_create_date IS NOT DISTINCT FROM k.latest_create_date) >= 2 AS tied_latest
FROM k WHERE k.records >= 2"""

CHECK_SILVER_SQL = """
WITH closed AS (
  SELECT prd_key, (lead(prd_start_dt) OVER (PARTITION BY prd_key
                   ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST)) AS nxt
  FROM crm_prd_info),
checks AS (
  SELECT 'customer_id_unique' AS check_name,
         (SELECT count(*) FROM (SELECT cst_id FROM clean_customers GROUP BY 1
                                HAVING count(*) > 1) x) AS failures
  UNION ALL SELECT 'names_trimmed', (SELECT count(*) FROM clean_customers
      WHERE cst_firstname LIKE ' %' OR cst_firstname LIKE '% '
         OR cst_lastname LIKE ' %' OR cst_lastname LIKE '% ')
  UNION ALL SELECT 'codes_standard', (SELECT count(*) FROM clean_customers
      WHERE NOT coalesce(cst_marital_status IN ('Single', 'Married', 'Unknown'), FALSE)
         OR NOT coalesce(cst_gndr IN ('Male', 'Female', 'Unknown'), FALSE))
  UNION ALL SELECT 'cost_nonnegative', (SELECT count(*) FROM clean_products WHERE prd_cost < 0)
  UNION ALL SELECT 'one_open_version', (SELECT count(*) FROM (
      SELECT prd_key FROM closed GROUP BY 1 HAVING count(*) FILTER (WHERE nxt IS NULL) <> 1) y)
  UNION ALL SELECT 'amount_consistent', (SELECT count(*) FROM clean_sales
      WHERE sls_sales <> sls_quantity * sls_price)
  UNION ALL SELECT 'order_before_ship', (SELECT count(*) FROM clean_sales
      WHERE sls_order_dt > sls_ship_dt)
  UNION ALL SELECT 'birthdate_plausible', (SELECT count(*) FROM clean_demographics
      WHERE bdate < DATE '1924-01-01' OR bdate > DATE '{AS_OF}'))
SELECT check_name, failures::BIGINT AS failures, failures = 0 AS passed FROM checks"""


def _validate_feeds_sql() -> str:
    parts = []
    for feed, schema in FEED_SCHEMAS.items():
        for col in REQUIRED_COLUMNS.get(feed, ()):
            parts.append(f"SELECT '{feed}' AS feed, '{col}' AS column_name, "
                         f"'required' AS rule, count(*) FILTER (WHERE {col} IS NULL)::BIGINT "
                         f"AS violations FROM {feed}")
        for f in schema.fields:
            if f.dataType.typeName() == "string":
                limit = SHORT_COLUMNS.get(f.name, 50)
                parts.append(f"SELECT '{feed}' AS feed, '{f.name}' AS column_name, "
                             f"'max_length' AS rule, "
                             f"count(*) FILTER (WHERE length({f.name}) > {limit})::BIGINT "
                             f"AS violations FROM {feed}")
    return "\nUNION ALL\n".join(parts)


def _profile_feeds_sql() -> str:
    parts = []
    for feed, schema in FEED_SCHEMAS.items():
        for f in schema.fields:
            c = f.name
            if f.dataType.typeName() == "string":
                extra = (f"min(length({c}))::INTEGER, max(length({c}))::INTEGER, "
                         f"count(*) FILTER (WHERE {c} LIKE ' %' OR {c} LIKE '% ')::BIGINT")
            else:
                extra = "NULL::INTEGER, NULL::INTEGER, NULL::BIGINT"
            parts.append(
                f"SELECT '{feed}' AS feed, '{c}' AS column_name, count(*)::BIGINT AS row_count, "
                f"(count(*) - count({c}))::BIGINT AS null_count, "
                f"count(DISTINCT {c})::BIGINT AS distinct_count, {extra} FROM {feed}")
    first = parts[0].replace("NULL::INTEGER, NULL::INTEGER, NULL::BIGINT",
                             "NULL::INTEGER AS min_length, NULL::INTEGER AS max_length, "
                             "NULL::BIGINT AS padded_count")
    return "\nUNION ALL\n".join([first] + parts[1:])


VALIDATE_FEEDS_SQL = _validate_feeds_sql()
PROFILE_FEEDS_SQL = _profile_feeds_sql()

PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM clean_sales),
     per AS (SELECT p, count(*) AS n FROM b GROUP BY 1),
     total AS (SELECT count(DISTINCT o) AS n FROM b)
SELECT a.p AS product_a, c.p AS product_b, count(*)::BIGINT AS orders,
       count(*)::DOUBLE * (SELECT n FROM total) / (pa.n::DOUBLE * pc.n::DOUBLE) AS lift
FROM b a JOIN b c ON a.o = c.o AND a.p < c.p
JOIN per pa ON pa.p = a.p JOIN per pc ON pc.p = c.p
GROUP BY a.p, c.p, pa.n, pc.n HAVING count(*) >= 10"""

APPROX_TOP_PRODUCTS_SQL = """
SELECT sls_prd_key AS product_number, count(*)::BIGINT AS approx_lines
FROM crm_sales_details GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM crm_sales_details)"""

PRICE_HISTORY_SQL = """
SELECT prd_key AS product_number, cat_id AS category_id, prd_id AS product_id,
       prd_start_dt AS valid_from, prd_end_dt AS valid_to, prd_cost AS cost, previous_cost,
       (prd_cost - previous_cost)::DECIMAL(11,2) AS cost_change,
       CASE WHEN previous_cost <> 0
            THEN (prd_cost - previous_cost)::DOUBLE * 100.0 / previous_cost::DOUBLE END
         AS cost_change_pct
FROM (SELECT *, lag(prd_cost) OVER (PARTITION BY cat_id, prd_key
                 ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST,
                          prd_end_dt ASC NULLS LAST) AS previous_cost
      FROM clean_products) p"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT customer_key, orders, total_sales,
       CASE WHEN orders = 0 THEN NULL ELSE total_sales::DOUBLE / orders END AS avg_order_value,
       tenure_months,
       total_sales::DOUBLE / tenure_months AS monthly_value,
       total_sales::DOUBLE / tenure_months * 12.0 AS projected_value
FROM (SELECT customer_key, count(DISTINCT order_number)::BIGINT AS orders,
             sum(sales_amount)::BIGINT AS total_sales,
             ({_months("min(order_date)", f"DATE '{AS_OF}'")} + 1)::INTEGER AS tenure_months
      FROM ({DATED}) f WHERE customer_key IS NOT NULL GROUP BY 1) c"""

STREAM_MONTHLY_SALES_SQL = """
SELECT date_trunc('month', sls_order_dt)::DATE AS month, count(*)::BIGINT AS lines,
       sum(sls_sales)::BIGINT AS total_sales, sum(sls_quantity)::BIGINT AS total_quantity,
       count(DISTINCT sls_cust_id)::BIGINT AS customers
FROM clean_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1"""

_FEEDS = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
          "erp_loc_a101", "erp_px_cat_g1v2")
_CLEAN = ("clean_customers", "clean_products", "clean_sales", "clean_demographics",
          "clean_locations", "clean_categories")

LOAD_BRONZE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feed, count(*)::BIGINT AS rows FROM {f}" for f in _FEEDS)

LOAD_SILVER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS table_name, count(*)::BIGINT AS rows FROM {c}"
    for f, c in zip(_FEEDS, _CLEAN))

PUBLISH_GOLD_SQL = f"""
SELECT 'dim_customers' AS object_name, count(*)::BIGINT AS rows FROM dim_customers
UNION ALL SELECT 'dim_products', count(*)::BIGINT FROM dim_products
UNION ALL SELECT 'fact_sales', count(*)::BIGINT FROM fact_sales
UNION ALL SELECT 'report_customers', count(*)::BIGINT FROM ({CUSTOMER_REPORT_SQL}) r
UNION ALL SELECT 'report_products', count(*)::BIGINT FROM ({PRODUCT_REPORT_SQL}) r"""

REFRESH_WAREHOUSE_SQL = f"""
SELECT 'bronze' AS layer, feed AS object_name, rows FROM ({LOAD_BRONZE_SQL}) b
UNION ALL SELECT 'silver', table_name, rows FROM ({LOAD_SILVER_SQL}) s
UNION ALL SELECT 'gold', object_name, rows FROM ({PUBLISH_GOLD_SQL}) g"""

# Queries over the star: name -> statement tail.
_STAR_QUERIES = {
    "clean_sales": "SELECT * FROM clean_sales",
    "clean_demographics": "SELECT * FROM clean_demographics",
    "clean_locations": "SELECT * FROM clean_locations",
    "clean_categories": "SELECT * FROM clean_categories",
    "dim_customers": "SELECT * FROM dim_customers",
    "dim_products": "SELECT * FROM dim_products",
    "fact_sales": "SELECT * FROM fact_sales",
    "product_history": PRODUCT_HISTORY_SQL,
    "order_totals": ORDER_TOTALS_SQL,
    "sales_with_product_version": SALES_WITH_PRODUCT_VERSION_SQL,
    "sales_by_year": SALES_BY_YEAR_SQL,
    "sales_by_month": SALES_BY_MONTH_SQL,
    "cumulative_sales": CUMULATIVE_SALES_SQL,
    "product_year_over_year": PRODUCT_YEAR_OVER_YEAR_SQL,
    "category_year_over_year": CATEGORY_YEAR_OVER_YEAR_SQL,
    "sales_by_category_month": SALES_BY_CATEGORY_MONTH_SQL,
    "sales_by_country_year": SALES_BY_COUNTRY_YEAR_SQL,
    "category_year_pivot": CATEGORY_YEAR_PIVOT_SQL,
    "customers_by_country": CUSTOMERS_BY_COUNTRY_SQL,
    "customers_by_gender": CUSTOMERS_BY_GENDER_SQL,
    "customers_by_age_group": CUSTOMERS_BY_AGE_GROUP_SQL,
    "products_by_category": PRODUCTS_BY_CATEGORY_SQL,
    "avg_cost_by_category": AVG_COST_BY_CATEGORY_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "revenue_by_customer": REVENUE_BY_CUSTOMER_SQL,
    "revenue_by_product_line": REVENUE_BY_PRODUCT_LINE_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "ranked_products": RANKED_PRODUCTS_SQL,
    "bottom_products": BOTTOM_PRODUCTS_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "least_active_customers": LEAST_ACTIVE_CUSTOMERS_SQL,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "top_customers_per_country": TOP_CUSTOMERS_PER_COUNTRY_SQL,
    "customer_revenue_deciles": CUSTOMER_REVENUE_DECILES_SQL,
    "pareto_products": PARETO_PRODUCTS_SQL,
    "product_cost_bands": PRODUCT_COST_BANDS_SQL,
    "category_share": CATEGORY_SHARE_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "customer_report": CUSTOMER_REPORT_SQL,
    "product_report": PRODUCT_REPORT_SQL,
    "product_segments": PRODUCT_SEGMENTS_SQL,
    "sales_rollup_country_category": SALES_ROLLUP_COUNTRY_CATEGORY_SQL,
    "avg_order_value_by_month": AVG_ORDER_VALUE_BY_MONTH_SQL,
    "unsold_products": UNSOLD_PRODUCTS_SQL,
    "shipping_delays": SHIPPING_DELAYS_SQL,
    "customer_cohorts": CUSTOMER_COHORTS_SQL,
    "new_vs_returning_by_month": NEW_VS_RETURNING_BY_MONTH_SQL,
    "customer_purchase_gaps": CUSTOMER_PURCHASE_GAPS_SQL,
    "inactive_customers": INACTIVE_CUSTOMERS_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
    "orphan_sales": ORPHAN_SALES_SQL,
    "unmatched_erp_customers": UNMATCHED_ERP_CUSTOMERS_SQL,
    "order_date_sequence_violations": ORDER_DATE_SEQUENCE_VIOLATIONS_SQL,
    "check_silver": CHECK_SILVER_SQL,
    "product_pairs": PRODUCT_PAIRS_SQL,
    "price_history": PRICE_HISTORY_SQL,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
    "stream_clean_sales": "SELECT * FROM clean_sales",
    "stream_monthly_sales": STREAM_MONTHLY_SALES_SQL,
    "load_bronze": LOAD_BRONZE_SQL,
    "load_silver": LOAD_SILVER_SQL,
    "publish_gold": PUBLISH_GOLD_SQL,
    "refresh_warehouse": REFRESH_WAREHOUSE_SQL,
}

# Raw-table queries that need no CTEs.
_RAW_QUERIES = {
    "invalid_order_dates": INVALID_ORDER_DATES_SQL,
    "duplicate_sales_lines": DUPLICATE_SALES_LINES_SQL,
    "sales_amount_mismatches": SALES_AMOUNT_MISMATCHES_SQL,
    "product_version_checks": PRODUCT_VERSION_CHECKS_SQL,
    "duplicate_customer_records": DUPLICATE_CUSTOMER_RECORDS_SQL,
    "validate_feeds": VALIDATE_FEEDS_SQL,
    "profile_feeds": PROFILE_FEEDS_SQL,
    "approx_top_products": APPROX_TOP_PRODUCTS_SQL,
}

_NEEDS_MONTHLY = {"rolling_three_month_sales": ROLLING_THREE_MONTH_SALES_SQL,
                  "month_over_month_growth": MONTH_OVER_MONTH_GROWTH_SQL}


def raw_statements() -> dict[str, str]:
    """Statements that need nothing but the raw tables."""
    return dict(_RAW_QUERIES)


def statements(as_of: str = AS_OF) -> dict[str, str]:
    """Full DuckDB statements keyed by query name."""
    out = {name: with_star(sql, as_of) for name, sql in _STAR_QUERIES.items()}
    for name, sql in _NEEDS_MONTHLY.items():
        out[name] = with_star("", as_of).rstrip() + MONTHLY_CTE + "\n" + sql
    out.update(_RAW_QUERIES)
    return out
