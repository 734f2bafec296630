"""The same queries written independently as DuckDB SQL, used to cross-check the Spark plans.

Each constant is a complete query over the landed tables registered as views
named ``order_lines``, ``deliveries`` and ``city_regions``.  They share the
cleaning steps below (current deliveries, header check, cell parsing, rule
violations, accepted deliveries and the cleaned sales), written in SQL rather
than derived from the Spark code, so a disagreement points at a real bug.
Queries whose answers are approximate or learned have no SQL here.
"""

from __future__ import annotations

from ..functions.cells import MAX_DATE_SERIAL, MONTH_ABBREVIATIONS, SERIAL_EPOCH, WHITESPACE
from ..schema import REQUIRED_COLUMNS, RULE_NAMES

# Trim set as a SQL expression: the same white space characters as the Spark trim.
_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
_MONTHS = "[" + ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS) + "]"
_REQUIRED = "[" + ", ".join(f"'{c}'" for c in REQUIRED_COLUMNS) + "]"
_RULES = "[" + ", ".join(f"'{r}'" for r in RULE_NAMES) + "]"


def _t(col: str) -> str:
    return f"trim({col}, {_WS})"


_TEXT = ["Store", "City", "Category", "Product", "Size", "PaymentMethod", "CustomerType"]
_MONEY = ["UnitPrice", "Discount", "Revenue", "Cost", "Profit"]


def _money_ok(col: str) -> str:
    return f"({col} IS NOT NULL AND isfinite({col}) AND abs({col}) < 1e16)"


_RULE_FAILS = {
    "order_date": "p_date IS NULL",
    "order_time": "p_secs IS NULL",
    "quantity": "p_qty IS NULL",
    "order_id": "OrderID IS NULL",
    "unit_price": f"NOT {_money_ok('UnitPrice')}",
    "discount": f"NOT {_money_ok('Discount')}",
    "revenue": f"NOT {_money_ok('Revenue')}",
    "cost": f"NOT {_money_ok('Cost')}",
    "profit": f"NOT {_money_ok('Profit')}",
    "store": "coalesce(t_Store, '') = ''",
    "city": "coalesce(t_City, '') = ''",
    "category": "coalesce(t_Category, '') = ''",
    "product": "coalesce(t_Product, '') = ''",
    "size": "coalesce(t_Size, '') = ''",
    "payment_method": "coalesce(t_PaymentMethod, '') = ''",
    "customer_type": "coalesce(t_CustomerType, '') = ''",
}
_FAILED_LIST = (
    "list_filter(["
    + ", ".join(f"CASE WHEN {_RULE_FAILS[r]} THEN '{r}' END" for r in RULE_NAMES)
    + "], lambda x: x IS NOT NULL)"
)

# Shared cleaning steps, ending in the view ``clean_sales``.
CLEANING_CTES = f"""
WITH
ranked_deliveries AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, delivery_id DESC) AS rn,
         count(*) OVER (PARTITION BY file_name) AS n_same_name
  FROM deliveries
),
current_d AS (SELECT * FROM ranked_deliveries WHERE rn = 1),
line_counts AS (SELECT delivery_id, count(*) AS n FROM order_lines GROUP BY delivery_id),
header_check AS (
  SELECT c.delivery_id, c.file_name, c.period_start, c.received_at,
         list_transform(c.header, lambda h: trim(h, {_WS})) AS th,
         coalesce(lc.n, 0) AS data_rows, c.sheet_names
  FROM current_d c LEFT JOIN line_counts lc USING (delivery_id)
),
header_status AS (
  SELECT *,
    list_filter({_REQUIRED}, lambda r: NOT list_contains(th, r)) AS missing_all,
    CASE
      WHEN NOT coalesce(list_contains(sheet_names, 'SalesData'), false) THEN 'missing_sheet'
      WHEN len(list_distinct(th)) < len(th) THEN 'duplicate_header'
      WHEN len(list_filter({_REQUIRED}, lambda r: NOT list_contains(th, r))) > 0 THEN 'missing_columns'
      WHEN data_rows = 0 THEN 'empty'
      ELSE 'ok'
    END AS status
  FROM header_check
),
parsed0 AS (
  SELECT ol.*,
    {_t('OrderDate')} AS d, {_t('OrderTime')} AS t, {_t('Quantity')} AS q, {_t('Hour')} AS h,
    {", ".join(f"{_t(c)} AS t_{c}" for c in _TEXT)}
  FROM order_lines ol
),
parsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(d, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?')
        THEN CAST(try_cast(d AS TIMESTAMP) AS DATE)
      WHEN regexp_full_match(d, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN (
        SELECT try_cast(y || '-' || lpad(CAST(CASE WHEN a > 12 THEN b ELSE a END AS VARCHAR), 2, '0') || '-'
                        || lpad(CAST(CASE WHEN a > 12 THEN a ELSE b END AS VARCHAR), 2, '0') AS DATE)
        FROM (SELECT try_cast(split_part(d, '/', 1) AS INT) AS a, try_cast(split_part(d, '/', 2) AS INT) AS b,
                     split_part(d, '/', 3) AS y))
      WHEN regexp_full_match(d, '[A-Za-z]{{3}} \\d{{1,2}}, \\d{{4}}') THEN (
        SELECT CASE WHEN coalesce(mo, 0) > 0 THEN try_cast(y || '-' || lpad(CAST(mo AS VARCHAR), 2, '0') || '-' || lpad(dd, 2, '0') AS DATE) END
        FROM (SELECT list_position({_MONTHS}, substr(d, 1, 3)) AS mo,
                     regexp_extract(d, ' (\\d{{1,2}}),', 1) AS dd, right(d, 4) AS y))
      WHEN regexp_full_match(d, '\\d+(\\.\\d*)?|\\.\\d+') THEN (
        SELECT CASE WHEN n <= {MAX_DATE_SERIAL} THEN CAST(DATE '{SERIAL_EPOCH}' + CAST(n AS INT) AS DATE)
                    WHEN n = try_cast(d AS DECIMAL(38, 10)) AND n BETWEEN 10000101 AND 99991231
                      THEN try_cast(try_strptime(CAST(CAST(n AS BIGINT) AS VARCHAR), '%Y%m%d') AS DATE) END
        FROM (SELECT floor(try_cast(d AS DECIMAL(38, 10))) AS n))
    END AS p_date,
    CASE
      WHEN regexp_full_match(t, '\\d{{1,2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?') THEN (
        SELECT CASE WHEN hh <= 23 AND mi <= 59 AND ss <= 59 THEN hh * 3600 + mi * 60 + ss END
        FROM (SELECT try_cast(split_part(t, ':', 1) AS INT) AS hh, try_cast(split_part(t, ':', 2) AS INT) AS mi,
                     coalesce(try_cast(substr(split_part(t, ':', 3), 1, 2) AS INT), 0) AS ss))
      WHEN regexp_full_match(t, '\\d{{1,2}}:\\d{{2}}(:\\d{{2}})? ?[AaPp][Mm]') THEN (
        SELECT CASE WHEN hh BETWEEN 1 AND 12 AND mi <= 59 AND ss <= 59
                    THEN (hh % 12 + CASE WHEN upper(right(t, 2)) = 'PM' THEN 12 ELSE 0 END) * 3600 + mi * 60 + ss END
        FROM (SELECT try_cast(split_part(core, ':', 1) AS INT) AS hh, try_cast(split_part(core, ':', 2) AS INT) AS mi,
                     coalesce(try_cast(split_part(core, ':', 3) AS INT), 0) AS ss
              FROM (SELECT trim(left(t, greatest(length(t) - 2, 0))) AS core)))
      WHEN regexp_full_match(t, '\\d+(\\.\\d*)?|\\.\\d+') AND try_cast(t AS DOUBLE) BETWEEN 0 AND 1
        THEN CAST(round_even(try_cast(t AS DOUBLE) * 86400, 0) AS INT) % 86400
    END AS p_secs,
    CASE WHEN regexp_full_match(q, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') AND length(q) <= 28
         THEN try_cast(q AS DECIMAL(38, 10)) END AS q_num,
    CASE WHEN q_num >= 0 AND q_num = floor(q_num) THEN CAST(q_num AS BIGINT) END AS p_qty,
    CASE WHEN regexp_full_match(h, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') AND length(h) <= 28
         THEN try_cast(h AS DECIMAL(38, 10)) END AS h_num,
    CASE WHEN h_num = floor(h_num) THEN CAST(h_num AS INT) END AS p_hour_key
  FROM parsed0
),
flagged AS (SELECT *, {_FAILED_LIST} AS failed FROM parsed),
delivery_lines AS (
  SELECT delivery_id, count(*) AS data_rows, count(*) FILTER (WHERE len(failed) > 0) AS failing_lines
  FROM flagged GROUP BY delivery_id
),
status AS (
  SELECT hs.*, coalesce(dl.failing_lines, 0) AS failing_lines,
         hs.status = 'ok' AND coalesce(dl.failing_lines, 0) = 0 AS accepted
  FROM header_status hs LEFT JOIN delivery_lines dl USING (delivery_id)
),
violating AS (
  SELECT f.delivery_id, f.row_no, unnest(f.failed) AS rule
  FROM flagged f JOIN status s ON s.delivery_id = f.delivery_id AND s.status = 'ok'
),
violations AS (
  SELECT delivery_id, rule, count(*) AS failures, list_sort(list(row_no))[1:5] AS first_rows,
         list_position({_RULES}, rule) AS rule_order
  FROM violating GROUP BY delivery_id, rule
),
clean_sales AS (
  SELECT f.delivery_id, f.row_no, CAST(f.OrderID AS BIGINT) AS OrderID, f.p_date AS OrderDate,
    printf('%02d:%02d:%02d', f.p_secs // 3600, (f.p_secs % 3600) // 60, f.p_secs % 60) AS OrderTime,
    CAST(f.p_secs // 3600 AS INT) AS Hour,
    f.t_Store AS Store, f.t_City AS City, f.t_Category AS Category, f.t_Product AS Product, f.t_Size AS Size,
    f.p_qty AS Quantity,
    {", ".join(f"CAST(round_even(f.{c} * 100, 0) / 100 AS DECIMAL(18, 2)) AS {c}" for c in _MONEY)},
    f.t_PaymentMethod AS PaymentMethod, f.t_CustomerType AS CustomerType
  FROM flagged f JOIN status s ON s.delivery_id = f.delivery_id AND s.accepted
),
mapping AS (
  SELECT DISTINCT trim(City, {_WS}) AS City, Province, Region FROM city_regions
),
dim_store AS (
  SELECT printf('STR_%03d', row_number() OVER (ORDER BY Store, City)) AS StoreID, Store, City
  FROM (SELECT DISTINCT Store, City FROM clean_sales)
),
dim_product AS (
  SELECT printf('PRD_%04d', row_number() OVER (ORDER BY Product, Category, Size)) AS ProductID,
         Product, Category, Size
  FROM (SELECT DISTINCT Product, Category, Size FROM clean_sales)
),
dim_location AS (
  SELECT c.City, m.Province, m.Region
  FROM (SELECT DISTINCT City FROM clean_sales) c LEFT JOIN mapping m USING (City)
),
fact_sales AS (
  SELECT c.OrderID, c.OrderDate, c.OrderTime, c.Hour, s.StoreID, p.ProductID, c.Quantity,
         c.UnitPrice, c.Discount, c.Revenue, c.Cost, c.Profit, c.PaymentMethod, c.CustomerType
  FROM clean_sales c
  JOIN dim_store s USING (Store, City)
  JOIN dim_product p USING (Product, Category, Size)
),
geo AS (
  SELECT c.*, l.Province, l.Region FROM clean_sales c LEFT JOIN dim_location l USING (City)
)
"""


def _q(body: str) -> str:
    return CLEANING_CTES + body


CURRENT_DELIVERIES = _q("""
SELECT file_name, delivery_id, CAST(received_at AS TIMESTAMP) AS received_at, CAST(n_same_name AS BIGINT) AS deliveries,
  coalesce((SELECT list_sort(list(r.delivery_id)) FROM ranked_deliveries r
            WHERE r.file_name = c.file_name AND r.rn > 1), []) AS replaced_ids
FROM current_d c
""")

DELIVERY_HEADER_CHECK = _q("""
SELECT delivery_id, file_name, status,
  CASE WHEN status = 'missing_columns' THEN missing_all ELSE [] END AS missing,
  CAST(data_rows AS BIGINT) AS data_rows
FROM header_status
""")

SALES_RULE_VIOLATIONS = _q("""
SELECT delivery_id, rule, CAST(failures AS BIGINT) AS failures, first_rows,
  rule_order = min(rule_order) OVER (PARTITION BY delivery_id) AS first_rule
FROM violations
""")

CLEAN_SALES = _q("SELECT * FROM clean_sales")

DIM_STORE = _q("SELECT * FROM dim_store")
DIM_PRODUCT = _q("SELECT * FROM dim_product")
DIM_DATE = _q("""
SELECT OrderDate, CAST(year(OrderDate) AS INT) AS Year, CAST(quarter(OrderDate) AS INT) AS Quarter,
  strftime(OrderDate, '%b') AS Month, CAST(day(OrderDate) AS INT) AS Day, dayname(OrderDate) AS DayName
FROM (SELECT DISTINCT OrderDate FROM clean_sales)
""")
DIM_LOCATION = _q("SELECT * FROM dim_location")
FACT_SALES = _q("SELECT * FROM fact_sales")

STAR_JOIN = _q("""
SELECT f.*, s.Store, s.City, p.Product, p.Category, p.Size,
  CAST(year(f.OrderDate) AS INT) AS Year, CAST(quarter(f.OrderDate) AS INT) AS Quarter,
  strftime(f.OrderDate, '%b') AS Month, CAST(day(f.OrderDate) AS INT) AS Day, dayname(f.OrderDate) AS DayName,
  l.Province, l.Region
FROM fact_sales f JOIN dim_store s USING (StoreID) JOIN dim_product p USING (ProductID)
LEFT JOIN dim_location l ON l.City = s.City
""")

STAR_INTEGRITY_CHECK = _q("""
SELECT * FROM (VALUES
  ('store_lookup_unique', (SELECT count(*) FROM (SELECT Store, City FROM dim_store GROUP BY ALL HAVING count(*) > 1))),
  ('product_lookup_unique', (SELECT count(*) FROM (SELECT Product, Category, Size FROM dim_product GROUP BY ALL HAVING count(*) > 1))),
  ('fact_row_count', (SELECT abs((SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM clean_sales)))),
  ('fact_store_fk', (SELECT count(*) FROM fact_sales WHERE StoreID IS NULL OR StoreID NOT IN (SELECT StoreID FROM dim_store))),
  ('fact_product_fk', (SELECT count(*) FROM fact_sales WHERE ProductID IS NULL OR ProductID NOT IN (SELECT ProductID FROM dim_product))),
  ('store_pk', (SELECT count(*) - count(DISTINCT StoreID) FROM dim_store)),
  ('product_pk', (SELECT count(*) - count(DISTINCT ProductID) FROM dim_product)),
  ('date_pk', (SELECT count(*) - count(DISTINCT OrderDate) FROM (SELECT DISTINCT OrderDate FROM clean_sales)))
) AS t(check_name, violations)
""")

_MEASURES = """
SELECT
  sum(Revenue) FILTER (WHERE ins) AS total_revenue,
  sum(Profit) FILTER (WHERE ins) AS total_profit,
  CAST(sum(Quantity) FILTER (WHERE ins) AS BIGINT) AS total_units,
  count(DISTINCT OrderID) FILTER (WHERE ins) AS total_orders,
  CASE WHEN coalesce(count(DISTINCT OrderID) FILTER (WHERE ins), 0) = 0 THEN 0
       ELSE CAST(sum(Revenue) FILTER (WHERE ins) AS DOUBLE) / count(DISTINCT OrderID) FILTER (WHERE ins) END AS aov,
  CASE WHEN coalesce(sum(Quantity) FILTER (WHERE ins), 0) = 0 THEN 0
       ELSE CAST(sum(Revenue) FILTER (WHERE ins) AS DOUBLE) / sum(Quantity) FILTER (WHERE ins) END AS average_price,
  CASE WHEN count(*) FILTER (WHERE ins) = 0 THEN 0
       ELSE CAST(sum(Revenue) FILTER (WHERE ins) AS DOUBLE) / count(*) FILTER (WHERE ins) END AS avg_customer_spend,
  CASE WHEN coalesce(count(DISTINCT OrderID) FILTER (WHERE ins), 0) = 0 THEN 1
       ELSE CAST(count(*) FILTER (WHERE ins) AS DOUBLE) / count(DISTINCT OrderID) FILTER (WHERE ins) END AS lines_per_order,
  CASE WHEN coalesce(sum(Revenue) FILTER (WHERE ins), 0) = 0 THEN 0
       ELSE CAST(coalesce(sum(Revenue) FILTER (WHERE CustomerType = 'New'), 0) AS DOUBLE) / sum(Revenue) FILTER (WHERE ins) END AS new_rev_pct,
  CASE WHEN coalesce(sum(Revenue) FILTER (WHERE ins), 0) = 0 THEN 0
       ELSE CAST(coalesce(sum(Revenue) FILTER (WHERE CustomerType = 'Returning'), 0) AS DOUBLE) / sum(Revenue) FILTER (WHERE ins) END AS returning_rev_pct,
  CASE WHEN coalesce(sum(Revenue) FILTER (WHERE ins), 0) = 0 THEN 0
       ELSE CAST(sum(Profit) FILTER (WHERE ins) AS DOUBLE) / sum(Revenue) FILTER (WHERE ins) END AS profit_margin,
  (SELECT min(Store) FROM per_store WHERE r = (SELECT max(r) FROM per_store)) AS top_store_name,
  (SELECT sum(r) FROM per_store WHERE r = (SELECT max(r) FROM per_store)) AS top_store_sales
FROM base
"""

MEASURE_CARD = _q(
    ", base AS (SELECT *, true AS ins FROM clean_sales),"
    " per_store AS (SELECT Store, sum(Revenue) AS r FROM base WHERE ins GROUP BY Store)" + _MEASURES
)

SLICED_MEASURES = _q(
    ", base AS (SELECT *, CustomerType IN ('Returning') AS ins FROM geo WHERE Region IN ('Central', 'Eastern')),"
    " per_store AS (SELECT Store, sum(Revenue) AS r FROM base WHERE ins GROUP BY Store)" + _MEASURES
)

TOP_STORE = _q("""
, per_store AS (SELECT Store, sum(Revenue) AS revenue FROM clean_sales GROUP BY Store)
SELECT Store, revenue FROM per_store WHERE revenue = (SELECT max(revenue) FROM per_store)
""")

SUMMARY_KPIS = _q("""
SELECT sum(Revenue) AS revenue, sum(Profit) AS profit, count(DISTINCT OrderID) AS orders,
  CAST(sum(Quantity) AS BIGINT) AS units,
  CASE WHEN coalesce(sum(Revenue), 0) = 0 THEN 0 ELSE CAST(sum(Profit) AS DOUBLE) / sum(Revenue) END AS margin
FROM clean_sales
""")

MONTHLY_TREND = _q("""
SELECT CAST(year(OrderDate) AS INT) AS year, CAST(month(OrderDate) AS INT) AS month,
  strftime(min(OrderDate), '%b') AS month_name, sum(Revenue) AS revenue, sum(Profit) AS profit
FROM clean_sales GROUP BY 1, 2
""")

TOP_OUTLETS = _q("""
SELECT Store, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INT) AS rank
FROM (SELECT Store, sum(Revenue) AS revenue FROM clean_sales GROUP BY Store)
""")

CATEGORY_REVENUE = _q("SELECT Category, sum(Revenue) AS revenue FROM clean_sales GROUP BY Category")

TOP_PRODUCTS = _q("""
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY revenue DESC) AS INT) AS rank, Product, revenue, profit, units
  FROM (SELECT Product, sum(Revenue) AS revenue, sum(Profit) AS profit, CAST(sum(Quantity) AS BIGINT) AS units
        FROM clean_sales GROUP BY Product)
) WHERE rank <= 10
""")

PRODUCT_KPIS = _q("""
SELECT sum(Revenue) AS revenue, sum(Profit) AS profit, count(DISTINCT OrderID) AS orders,
  CASE WHEN count(DISTINCT OrderID) = 0 THEN 0 ELSE CAST(sum(Revenue) AS DOUBLE) / count(DISTINCT OrderID) END AS aov,
  CASE WHEN coalesce(sum(Quantity), 0) = 0 THEN 0 ELSE CAST(sum(Revenue) AS DOUBLE) / sum(Quantity) END AS average_price
FROM clean_sales
""")

CATEGORY_PROFIT = _q("SELECT Category, Product, sum(Profit) AS profit FROM clean_sales GROUP BY Category, Product")

CATEGORY_CONTRIBUTION = _q("""
SELECT Category, revenue,
  CASE WHEN sum(revenue) OVER () = 0 THEN 0 ELSE CAST(revenue AS DOUBLE) / sum(revenue) OVER () END AS share
FROM (SELECT Category, sum(Revenue) AS revenue FROM clean_sales GROUP BY Category)
""")

CATEGORY_SALES_PROFIT = _q(
    "SELECT Category, sum(Revenue) AS revenue, sum(Profit) AS profit FROM clean_sales GROUP BY Category"
)

PERFORMANCE_MATRIX = _q("""
SELECT CASE grouping(Category, Product) WHEN 0 THEN 'product' WHEN 1 THEN 'category' ELSE 'total' END AS level,
  Category, Product, sum(Revenue) AS revenue, sum(Profit) AS profit, count(DISTINCT OrderID) AS orders,
  CASE WHEN coalesce(sum(Quantity), 0) = 0 THEN 0 ELSE CAST(sum(Revenue) AS DOUBLE) / sum(Quantity) END AS avg_price,
  CASE WHEN coalesce(sum(Revenue), 0) = 0 THEN 0 ELSE CAST(sum(Profit) AS DOUBLE) / sum(Revenue) END AS margin
FROM clean_sales GROUP BY ROLLUP (Category, Product)
""")

CUSTOMER_KPIS = _q("""
SELECT count(DISTINCT OrderID) AS total_customers,
  count(DISTINCT OrderID) FILTER (WHERE CustomerType = 'Returning') AS retained,
  count(DISTINCT OrderID) FILTER (WHERE CustomerType = 'New') AS acquired,
  CASE WHEN count(DISTINCT OrderID) = 0 THEN 1 ELSE CAST(count(*) AS DOUBLE) / count(DISTINCT OrderID) END AS frequency,
  CASE WHEN count(*) = 0 THEN 0 ELSE CAST(sum(Revenue) AS DOUBLE) / count(*) END AS avg_spend
FROM clean_sales
""")

CUSTOMER_SEGMENT_MIX = _q("""
SELECT CustomerType, revenue, orders,
  CASE WHEN sum(revenue) OVER () = 0 THEN 0 ELSE CAST(revenue AS DOUBLE) / sum(revenue) OVER () END AS revenue_share,
  CASE WHEN sum(orders) OVER () = 0 THEN 0 ELSE CAST(orders AS DOUBLE) / sum(orders) OVER () END AS order_share
FROM (SELECT CustomerType, sum(Revenue) AS revenue, count(DISTINCT OrderID) AS orders FROM clean_sales GROUP BY CustomerType)
""")

WEEKLY_SALES_PATTERN = _q("""
SELECT day_name, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INT) AS rank
FROM (SELECT dayname(OrderDate) AS day_name, sum(Revenue) AS revenue FROM clean_sales GROUP BY 1)
""")

RETENTION_TREND = _q("""
SELECT CAST(year(OrderDate) AS INT) AS year, CAST(month(OrderDate) AS INT) AS month,
  count(DISTINCT OrderID) FILTER (WHERE CustomerType = 'Returning') AS retained,
  count(DISTINCT OrderID) FILTER (WHERE CustomerType = 'New') AS acquired,
  count(DISTINCT OrderID) AS orders,
  CASE WHEN count(DISTINCT OrderID) = 0 THEN 0
       ELSE CAST(count(DISTINCT OrderID) FILTER (WHERE CustomerType = 'Returning') AS DOUBLE) / count(DISTINCT OrderID) END AS retention
FROM clean_sales GROUP BY 1, 2
""")

PAYMENT_PROFITABILITY = _q("""
SELECT PaymentMethod, sum(Revenue) AS revenue, sum(Profit) AS profit,
  CASE WHEN coalesce(sum(Revenue), 0) = 0 THEN 0 ELSE CAST(sum(Profit) AS DOUBLE) / sum(Revenue) END AS margin,
  count(DISTINCT OrderID) AS orders
FROM clean_sales GROUP BY PaymentMethod
""")

STORE_KPIS = _q("""
, per_store AS (SELECT Store, sum(Revenue) AS revenue FROM clean_sales GROUP BY Store)
SELECT (SELECT count(*) FROM dim_store) AS stores, sum(Revenue) AS revenue, count(DISTINCT OrderID) AS orders,
  CASE WHEN count(DISTINCT OrderID) = 0 THEN 0 ELSE CAST(sum(Revenue) AS DOUBLE) / count(DISTINCT OrderID) END AS aov,
  (SELECT min(Store) FROM per_store WHERE revenue = (SELECT max(revenue) FROM per_store)) AS top_store
FROM clean_sales
""")

STORE_MARGIN = _q("""
SELECT Store, sum(Revenue) AS revenue, sum(Profit) AS profit,
  CASE WHEN coalesce(sum(Revenue), 0) = 0 THEN 0 ELSE CAST(sum(Profit) AS DOUBLE) / sum(Revenue) END AS margin
FROM clean_sales GROUP BY Store
""")

CITY_CONTRIBUTION = _q("""
SELECT City, revenue,
  CASE WHEN sum(revenue) OVER () = 0 THEN 0 ELSE CAST(revenue AS DOUBLE) / sum(revenue) OVER () END AS share
FROM (SELECT City, sum(Revenue) AS revenue FROM clean_sales GROUP BY City)
""")

ORDER_TIME_PROFILE = _q("""
SELECT dayname(OrderDate) AS day_name, Hour AS hour, count(DISTINCT OrderID) AS orders, sum(Revenue) AS revenue
FROM clean_sales GROUP BY 1, 2
""")

PEAK_ORDER_WINDOW = _q("""
SELECT start_hour, orders, revenue, CAST(rank() OVER (ORDER BY orders DESC) AS INT) AS rank
FROM (SELECT CAST(3 * (Hour // 3) AS INT) AS start_hour, count(DISTINCT OrderID) AS orders, sum(Revenue) AS revenue
      FROM clean_sales GROUP BY 1)
""")

WEEKEND_SALES_SPLIT = _q("""
SELECT isodow(OrderDate) >= 6 AS is_weekend, sum(Revenue) AS revenue, sum(Profit) AS profit,
  count(DISTINCT OrderID) AS orders, count(*) AS lines, count(DISTINCT OrderDate) AS days,
  CAST(sum(Revenue) AS DOUBLE) / count(DISTINCT OrderDate) AS revenue_per_day
FROM clean_sales GROUP BY 1
""")

YEAR_OVER_YEAR_MONTHLY = _q("""
, monthly AS (SELECT CAST(year(OrderDate) AS INT) AS year, CAST(month(OrderDate) AS INT) AS month, sum(Revenue) AS revenue
              FROM clean_sales GROUP BY 1, 2)
SELECT m.year, m.month, m.revenue, p.revenue AS prior_revenue,
  CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
       ELSE CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM monthly m LEFT JOIN monthly p ON p.year = m.year - 1 AND p.month = m.month
""")

CATEGORY_MONTH_MIX = _q("""
SELECT year, month, Category, revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY year, month) = 0 THEN 0
       ELSE CAST(revenue AS DOUBLE) / sum(revenue) OVER (PARTITION BY year, month) END AS share
FROM (SELECT CAST(year(OrderDate) AS INT) AS year, CAST(month(OrderDate) AS INT) AS month, Category,
             sum(Revenue) AS revenue FROM clean_sales GROUP BY 1, 2, 3)
""")

DISCOUNT_IMPACT = _q("""
SELECT Category, Discount > 0 AS discounted, count(*) AS lines, sum(Revenue) AS revenue, sum(Discount) AS discount,
  sum(Profit) AS profit,
  CASE WHEN coalesce(sum(Revenue), 0) = 0 THEN 0 ELSE CAST(sum(Profit) AS DOUBLE) / sum(Revenue) END AS margin
FROM clean_sales GROUP BY 1, 2
""")

PRODUCT_SIZE_MIX = _q("""
SELECT Product, Size, units, revenue,
  CASE WHEN sum(units) OVER (PARTITION BY Product) = 0 THEN 0
       ELSE CAST(units AS DOUBLE) / sum(units) OVER (PARTITION BY Product) END AS unit_share
FROM (SELECT Product, Size, CAST(sum(Quantity) AS BIGINT) AS units, sum(Revenue) AS revenue
      FROM clean_sales GROUP BY 1, 2)
""")

BASKET_SIZE_DISTRIBUTION = _q("""
SELECT CAST(size AS BIGINT) AS size, count(*) AS orders, sum(revenue) AS revenue,
  CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_order_value
FROM (SELECT OrderID, count(*) AS size, sum(Revenue) AS revenue FROM clean_sales GROUP BY OrderID)
GROUP BY 1
""")

DAILY_STORE_PRODUCT_SALES = _q("""
SELECT OrderDate, StoreID, ProductID, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units,
  sum(Revenue) AS revenue, sum(Cost) AS cost, sum(Profit) AS profit, sum(Discount) AS discount,
  count(DISTINCT OrderID) AS orders
FROM fact_sales GROUP BY 1, 2, 3
""")

STORE_MONTH_SCORECARD = _q("""
, monthly AS (
  SELECT StoreID, CAST(year(OrderDate) AS INT) AS year, CAST(month(OrderDate) AS INT) AS month,
         sum(Revenue) AS revenue, sum(Profit) AS profit, count(DISTINCT OrderID) AS orders
  FROM fact_sales GROUP BY 1, 2, 3)
SELECT m.StoreID, m.year, m.month, m.revenue, m.profit, m.orders,
  CASE WHEN coalesce(m.revenue, 0) = 0 THEN 0 ELSE CAST(m.profit AS DOUBLE) / m.revenue END AS margin,
  CAST(rank() OVER (PARTITION BY m.year, m.month ORDER BY m.revenue DESC) AS INT) AS rank,
  p.revenue AS prev_revenue, m.revenue - p.revenue AS change
FROM monthly m LEFT JOIN monthly p
  ON p.StoreID = m.StoreID AND p.year * 12 + p.month = m.year * 12 + m.month - 1
""")

PAYMENT_MIX_BY_STORE = _q("""
SELECT StoreID, PaymentMethod, orders, revenue,
  CASE WHEN sum(revenue) OVER (PARTITION BY StoreID) = 0 THEN 0
       ELSE CAST(revenue AS DOUBLE) / sum(revenue) OVER (PARTITION BY StoreID) END AS share
FROM (SELECT StoreID, PaymentMethod, count(DISTINCT OrderID) AS orders, sum(Revenue) AS revenue
      FROM fact_sales GROUP BY 1, 2)
""")

STORE_HOUR_HEATMAP = _q("""
SELECT StoreID, Hour, orders, revenue, orders = max(orders) OVER (PARTITION BY StoreID) AS peak
FROM (SELECT StoreID, Hour, count(DISTINCT OrderID) AS orders, sum(Revenue) AS revenue FROM fact_sales GROUP BY 1, 2)
""")

REGIONAL_PERFORMANCE = _q("""
SELECT Region, sum(Revenue) AS revenue, sum(Profit) AS profit, count(DISTINCT (Store, City)) AS stores
FROM geo GROUP BY Region
""")

REGION_MONTH_TREND = _q("""
SELECT Region, CAST(year(OrderDate) AS INT) AS year, CAST(month(OrderDate) AS INT) AS month,
  sum(Revenue) AS revenue, sum(Profit) AS profit, count(DISTINCT OrderID) AS orders
FROM geo GROUP BY 1, 2, 3
""")

REGIONAL_STORE_SHARE = _q("""
SELECT l.Region, count(*) AS stores, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM dim_store s LEFT JOIN dim_location l USING (City) GROUP BY l.Region
""")

GEO_ROLLUP = _q("""
, rolled AS (
  SELECT CASE grouping(Region, Province, City) WHEN 0 THEN 'city' WHEN 1 THEN 'province' WHEN 3 THEN 'region'
              ELSE 'total' END AS level,
         Region, Province, City, sum(Revenue) AS revenue
  FROM geo GROUP BY ROLLUP (Region, Province, City))
SELECT *, CAST(rank() OVER (PARTITION BY level ORDER BY revenue DESC) AS INT) AS rank_top,
  CAST(rank() OVER (PARTITION BY level ORDER BY revenue ASC) AS INT) AS rank_bottom
FROM rolled
""")

HOUR_REPAIR_AUDIT = _q("""
SELECT f.delivery_id, count(*) AS lines,
  count(*) FILTER (WHERE f.p_hour_key IS NULL OR f.p_hour_key <> f.p_secs // 3600) AS repairs
FROM flagged f JOIN status s ON s.delivery_id = f.delivery_id AND s.accepted
GROUP BY f.delivery_id
""")

REPEATED_LINE_AUDIT = _q("""
SELECT delivery_id, min(row_no) AS first_row, count(*) AS copies, list_sort(list(row_no)) AS row_nos, OrderID
FROM clean_sales
GROUP BY delivery_id, OrderID, OrderDate, OrderTime, Hour, Store, City, Category, Product, Size, Quantity,
  UnitPrice, Discount, Revenue, Cost, Profit, PaymentMethod, CustomerType
HAVING count(*) >= 2
""")

LATE_LINE_AUDIT = _q("""
SELECT c.delivery_id, s.file_name, s.period_start,
  count(*) FILTER (WHERE c.OrderDate < s.period_start) AS late_lines,
  count(*) FILTER (WHERE c.OrderDate > last_day(s.period_start)) AS ahead_lines,
  min(c.OrderDate) AS earliest_date
FROM clean_sales c JOIN status s USING (delivery_id)
GROUP BY 1, 2, 3
HAVING late_lines > 0 OR ahead_lines > 0
""")

_SHEET = ["OrderID", "OrderDate", "OrderTime", "Year", "Quarter", "Month", "Day", "DayName", "Hour", "Store",
          "City", "Category", "Product", "Size", "Quantity", "UnitPrice", "Discount", "Revenue", "Cost",
          "Profit", "PaymentMethod", "CustomerType"]

REDELIVERY_CHANGES = _q(
    """
, pairs AS (
  SELECT c.file_name, c.delivery_id AS cur_id, p.delivery_id AS prev_id
  FROM ranked_deliveries c JOIN ranked_deliveries p ON p.file_name = c.file_name AND c.rn = 1 AND p.rn = 2),
cur AS (SELECT pairs.file_name, o.* FROM pairs JOIN order_lines o ON o.delivery_id = pairs.cur_id),
prev AS (SELECT pairs.file_name, o.* FROM pairs JOIN order_lines o ON o.delivery_id = pairs.prev_id),
joined AS (
  SELECT coalesce(c.file_name, p.file_name) AS file_name, coalesce(c.row_no, p.row_no) AS row_no,
    c.row_no IS NOT NULL AS in_cur, p.row_no IS NOT NULL AS in_prev,
    list_filter(["""
    + ", ".join(f"CASE WHEN c.{col} IS DISTINCT FROM p.{col} THEN '{col}' END" for col in _SHEET)
    + """], lambda x: x IS NOT NULL) AS diff
  FROM cur c FULL OUTER JOIN prev p ON c.file_name = p.file_name AND c.row_no = p.row_no)
SELECT file_name, row_no,
  CASE WHEN NOT in_prev THEN 'added' WHEN NOT in_cur THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN in_cur AND in_prev THEN diff ELSE [] END AS changed_columns
FROM joined WHERE NOT in_cur OR NOT in_prev OR len(diff) > 0
"""
)

STORE_NAME_COLLISIONS = _q("""
SELECT Store, list_sort(list(DISTINCT City)) AS cities, count(*) AS lines, sum(Revenue) AS revenue
FROM clean_sales GROUP BY Store HAVING count(DISTINCT City) >= 2
""")

PRODUCT_CATEGORY_CONFLICTS = _q("""
SELECT Product, Category, count(*) AS lines, sum(Revenue) AS revenue
FROM clean_sales
WHERE Product IN (SELECT Product FROM clean_sales GROUP BY Product HAVING count(DISTINCT Category) >= 2)
GROUP BY 1, 2
""")

UNMAPPED_CITIES = _q("""
SELECT c.City, count(DISTINCT c.Store) AS stores, count(*) AS lines, sum(c.Revenue) AS revenue
FROM clean_sales c WHERE c.City NOT IN (SELECT City FROM mapping WHERE City IS NOT NULL)
GROUP BY c.City
""")

LOAD_QUALITY_BY_MONTH = _q("""
SELECT period_start, count(*) AS deliveries, count(*) FILTER (WHERE accepted) AS accepted,
  count(*) FILTER (WHERE status <> 'ok') AS rejected_header,
  count(*) FILTER (WHERE status = 'ok' AND failing_lines > 0) AS rejected_rows,
  CAST(coalesce(sum(data_rows) FILTER (WHERE accepted), 0) AS BIGINT) AS lines_loaded,
  CAST(coalesce(sum(data_rows) FILTER (WHERE NOT accepted), 0) AS BIGINT) AS lines_rejected
FROM status GROUP BY period_start
""")

PRODUCT_PAIRS = _q("""
, items AS (SELECT DISTINCT OrderID, Product FROM clean_sales),
n AS (SELECT CAST(count(DISTINCT OrderID) AS DOUBLE) AS n FROM items),
single AS (SELECT Product, count(*) AS c FROM items GROUP BY Product),
pairs AS (SELECT a.Product AS product_a, b.Product AS product_b, count(*) AS orders
          FROM items a JOIN items b ON a.OrderID = b.OrderID AND a.Product < b.Product GROUP BY 1, 2)
SELECT product_a, product_b, orders, orders / n.n AS support,
  (orders / n.n) / ((sa.c / n.n) * (sb.c / n.n)) AS lift
FROM pairs, n, single sa, single sb WHERE sa.Product = product_a AND sb.Product = product_b
""")

STORE_DAY_ANOMALIES = _q("""
, daily AS (SELECT StoreID, OrderDate, sum(Revenue) AS revenue FROM fact_sales GROUP BY 1, 2),
scored AS (SELECT *, avg(CAST(revenue AS DOUBLE)) OVER w AS mu, stddev_pop(CAST(revenue AS DOUBLE)) OVER w AS sd
           FROM daily WINDOW w AS (PARTITION BY StoreID))
SELECT StoreID, OrderDate, revenue, (CAST(revenue AS DOUBLE) - mu) / sd AS z
FROM scored WHERE sd > 0 AND abs((CAST(revenue AS DOUBLE) - mu) / sd) > 3
""")

SOURCE_PROFILE = (
    CLEANING_CTES
    + "SELECT * FROM ("
    + " UNION ALL ".join(
        f"""SELECT '{col}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {col} IS NULL) AS nulls,
  {f"count(*) FILTER (WHERE {col} IS NOT NULL AND trim({col}, {_WS}) = '')" if col in _TEXT + ["OrderDate", "OrderTime", "Month", "DayName", "Hour", "Quantity"] else "0"} AS blanks,
  count(DISTINCT {col}) AS distinct_values,
  count(*) FILTER (WHERE {
    {"OrderDate": "p_date IS NOT NULL", "OrderTime": "p_secs IS NOT NULL", "Quantity": "p_qty IS NOT NULL"}.get(col)
    or (_money_ok(col) if col in _MONEY else None)
    or (f"coalesce(t_{col}, '') <> ''" if col in _TEXT else None)
    or f"{col} IS NOT NULL"
  }) AS valid
FROM parsed"""
        for col in _SHEET
    )
    + ")"
)

DELIVERY_ARRIVAL_LAG = _q("""
, per_name AS (SELECT file_name, min(period_start) AS period_start, count(*) AS deliveries,
                      min(received_at) AS first_received FROM deliveries GROUP BY file_name)
SELECT p.file_name, p.period_start, c.delivery_id, p.deliveries, p.first_received, c.received_at AS current_received,
  CAST(datediff('day', last_day(p.period_start), CAST(p.first_received AS DATE)) AS INT) AS first_lag_days,
  CAST(datediff('day', last_day(p.period_start), CAST(c.received_at AS DATE)) AS INT) AS current_lag_days
FROM per_name p JOIN current_d c USING (file_name)
""")

PRICE_CONSISTENCY_AUDIT = _q("""
, prices AS (SELECT Product, Size, UnitPrice, count(*) AS n FROM clean_sales GROUP BY Product, Size, UnitPrice),
usual AS (SELECT Product, Size, UnitPrice AS usual_price FROM (
  SELECT *, row_number() OVER (PARTITION BY Product, Size ORDER BY n DESC, UnitPrice ASC) AS r FROM prices) WHERE r = 1),
gaps AS (SELECT c.*, u.usual_price, c.Revenue - (c.Quantity * c.UnitPrice - c.Discount) AS gap
         FROM clean_sales c JOIN usual u USING (Product, Size))
SELECT Product, Size, usual_price, count(*) AS lines,
  count(*) FILTER (WHERE UnitPrice <> usual_price) AS off_price_lines,
  count(*) FILTER (WHERE abs(gap) > 0.01) AS revenue_mismatch_lines,
  CAST(sum(gap) FILTER (WHERE abs(gap) > 0.01) AS DECIMAL(28, 2)) AS revenue_gap
FROM gaps GROUP BY Product, Size, usual_price
""")

# What was known at the end of every day, worked out anew for each day.
MONTH_RESTATEMENT_LOG = CLEANING_CTES + f""",
loadable AS (
  SELECT d.delivery_id
  FROM (SELECT *, list_transform(header, lambda h: trim(h, {_WS})) AS th FROM deliveries) d
  JOIN delivery_lines l USING (delivery_id)
  WHERE l.failing_lines = 0 AND list_contains(sheet_names, 'SalesData') AND len(list_distinct(th)) = len(th)
    AND len(list_filter({_REQUIRED}, lambda r: NOT list_contains(th, r))) = 0
),
sums AS (
  SELECT delivery_id, year(p_date) AS year, month(p_date) AS month,
         sum(CAST(round_even(Revenue * 100, 0) / 100 AS DECIMAL(18, 2))) AS revenue, count(*) AS lines
  FROM flagged SEMI JOIN loadable USING (delivery_id) GROUP BY ALL
),
days AS (SELECT DISTINCT CAST(received_at AS DATE) AS day FROM deliveries),
in_force AS (
  SELECT day, delivery_id FROM days JOIN deliveries d ON CAST(d.received_at AS DATE) <= day
  QUALIFY row_number() OVER (PARTITION BY day, file_name ORDER BY received_at DESC, delivery_id DESC) = 1
),
known AS (
  SELECT day, year, month, sum(revenue) AS revenue, sum(lines) AS lines FROM in_force JOIN sums USING (delivery_id) GROUP BY ALL
),
daily AS (
  SELECT m.year, m.month, days.day, coalesce(k.revenue, 0) AS revenue, coalesce(k.lines, 0) AS lines
  FROM days CROSS JOIN (SELECT DISTINCT year, month FROM sums) m
  LEFT JOIN known k ON k.day = days.day AND k.year = m.year AND k.month = m.month
),
compared AS (
  SELECT *, revenue - lag(revenue, 1, 0) OVER w AS revenue_change, lines - lag(lines, 1, 0) OVER w AS lines_change
  FROM daily WINDOW w AS (PARTITION BY year, month ORDER BY day)
)
SELECT year, month, day AS known_on, revenue, lines, revenue_change, lines_change
FROM compared WHERE revenue_change <> 0 OR lines_change <> 0
"""

TREND_DRIVERS = CLEANING_CTES + """,
sold AS (
  SELECT 'store' AS breakdown, StoreID AS member, year(OrderDate) * 12 + month(OrderDate) - 1 AS m, Revenue, Profit FROM fact_sales
  UNION ALL
  SELECT 'category', Category, year(OrderDate) * 12 + month(OrderDate) - 1, Revenue, Profit FROM clean_sales
),
sums AS (SELECT breakdown, member, m, sum(Revenue) AS revenue, sum(Profit) AS profit FROM sold GROUP BY ALL),
ends AS (SELECT min(m) AS first, max(m) AS last FROM sums),
grid AS (
  SELECT b.breakdown, b.member, g.m FROM (SELECT DISTINCT breakdown, member FROM sums) b, ends, generate_series(first, last) g(m)
),
months AS (
  SELECT g.breakdown, g.member, g.m, s.m IS NOT NULL AS sells, p.m IS NOT NULL AS sold_before,
    coalesce(s.revenue, 0) AS revenue, coalesce(s.profit, 0) AS profit,
    CASE WHEN g.m > first THEN coalesce(s.revenue, 0) - coalesce(p.revenue, 0) END AS revenue_change,
    CASE WHEN g.m > first THEN coalesce(s.profit, 0) - coalesce(p.profit, 0) END AS profit_change
  FROM grid g CROSS JOIN ends
  LEFT JOIN sums s ON s.breakdown = g.breakdown AND s.member = g.member AND s.m = g.m
  LEFT JOIN sums p ON p.breakdown = g.breakdown AND p.member = g.member AND p.m = g.m - 1
)
SELECT breakdown, member, CAST(m // 12 AS INT) AS year, CAST(m % 12 + 1 AS INT) AS month, revenue, profit, revenue_change, profit_change,
  CASE WHEN revenue_change IS NOT NULL THEN rank() OVER (PARTITION BY breakdown, m ORDER BY abs(revenue_change) DESC) END AS driver_rank
FROM months WHERE sells OR sold_before
"""

STORE_PRODUCT_LEADERS = CLEANING_CTES + """,
sold AS (SELECT f.StoreID, p.Product, f.Revenue, f.Profit, f.Quantity FROM fact_sales f JOIN dim_product p USING (ProductID)),
sums AS (
  SELECT StoreID, Product, sum(Revenue) AS revenue, sum(Profit) AS profit, sum(Quantity) AS units
  FROM sold GROUP BY GROUPING SETS ((StoreID, Product), (Product))
),
measured AS (
  SELECT StoreID, 'revenue' AS measure, Product, revenue AS value FROM sums
  UNION ALL SELECT StoreID, 'profit', Product, profit FROM sums
  UNION ALL SELECT StoreID, 'units', Product, units FROM sums
),
ranked AS (SELECT *, rank() OVER (PARTITION BY StoreID, measure ORDER BY value DESC) AS rank FROM measured)
SELECT r.StoreID, r.measure, r.Product, CAST(r.value AS DECIMAL(28, 2)) AS value, r.rank, c.rank AS chain_rank
FROM ranked r JOIN ranked c ON c.StoreID IS NULL AND c.measure = r.measure AND c.Product = r.Product
WHERE r.rank <= 10
"""

CORRECTION_WORKLIST = CLEANING_CTES + f""",
held AS (
  SELECT delivery_id, sum(CASE WHEN {_money_ok('Revenue')} THEN CAST(round_even(Revenue * 100, 0) / 100 AS DECIMAL(18, 2)) END) AS held
  FROM order_lines GROUP BY delivery_id
),
rejected AS (
  SELECT s.delivery_id, s.file_name, s.period_start, CASE WHEN s.status = 'ok' THEN 'bad_rows' ELSE s.status END AS reason,
    s.data_rows AS lines, CASE WHEN s.status = 'ok' THEN s.failing_lines END AS bad_lines, coalesce(h.held, 0) AS held_revenue
  FROM status s LEFT JOIN held h USING (delivery_id) WHERE NOT s.accepted
)
SELECT *, rank() OVER (ORDER BY held_revenue DESC) AS rank FROM rejected
"""

SWAPPED_DATE_AUDIT = CLEANING_CTES + f""",
typed AS (
  SELECT c.delivery_id, c.OrderDate, c.Revenue, string_split({_t('o.OrderDate')}, '/') AS p
  FROM clean_sales c JOIN order_lines o USING (delivery_id, row_no)
  WHERE regexp_full_match({_t('o.OrderDate')}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}')
),
judged AS (
  SELECT d.delivery_id, d.file_name, d.period_start, t.Revenue, CAST(p[1] AS INT) > 12 AS day_first,
    CAST(p[1] AS INT) <= 12 AND CAST(p[2] AS INT) <= 12 AND date_trunc('month', t.OrderDate) <> date_trunc('month', d.period_start)
      AND date_trunc('month', try_cast(p[3] || '-' || lpad(p[2], 2, '0') || '-' || lpad(p[1], 2, '0') AS DATE)) = date_trunc('month', d.period_start) AS misread
  FROM typed t JOIN deliveries d USING (delivery_id)
)
SELECT delivery_id, file_name, period_start, count(*) FILTER (WHERE misread) AS misread_lines,
  sum(Revenue) FILTER (WHERE misread) AS misread_revenue, count(*) FILTER (WHERE day_first) AS day_first_lines
FROM judged GROUP BY ALL HAVING count(*) FILTER (WHERE misread) > 0
"""

REVENUE_BRIDGE = CLEANING_CTES + """,
sold AS (
  SELECT year(OrderDate) * 12 + month(OrderDate) - 1 AS m, f.StoreID, p.Product, p.Size, f.Quantity, f.Revenue
  FROM fact_sales f JOIN dim_product p USING (ProductID)
),
items AS (SELECT m, StoreID, Product, Size, sum(Quantity) AS u, sum(Revenue) AS r FROM sold GROUP BY ALL),
months AS (SELECT m, sum(r) AS r FROM items GROUP BY m),
stores AS (SELECT m, StoreID, sum(r) AS r FROM items GROUP BY ALL),
bridged AS (SELECT a.m, a.r - b.r AS revenue_change FROM months a JOIN months b ON b.m = a.m - 12),
lone AS (
  SELECT m, sum(r) AS store_effect FROM (
    SELECT m, r FROM stores s WHERE NOT EXISTS (FROM stores o WHERE o.m = s.m - 12 AND o.StoreID = s.StoreID)
    UNION ALL
    SELECT m + 12, -r FROM stores s WHERE NOT EXISTS (FROM stores o WHERE o.m = s.m + 12 AND o.StoreID = s.StoreID)
  ) GROUP BY m
),
matched AS (
  SELECT a.m, sum(a.u) AS u1, sum(b.u) AS u0, sum(a.r) AS r1, sum(b.r) AS r0, sum(CAST(a.u AS DOUBLE) * b.r / b.u) AS b
  FROM items a JOIN items b ON b.m = a.m - 12 AND b.StoreID = a.StoreID AND b.Product = a.Product AND b.Size = a.Size
  WHERE a.u <> 0 AND b.u <> 0 GROUP BY a.m
)
SELECT CAST(m // 12 AS INT) AS year, CAST(m % 12 + 1 AS INT) AS month, revenue_change, coalesce(store_effect, 0) AS store_effect,
  revenue_change - coalesce(store_effect, 0) - coalesce(r1 - r0, 0) AS range_effect,
  coalesce(CAST(r0 AS DOUBLE) * u1 / u0 - r0, 0) AS volume_effect, coalesce(b - CAST(r0 AS DOUBLE) * u1 / u0, 0) AS mix_effect, coalesce(r1 - b, 0) AS price_effect
FROM bridged LEFT JOIN lone USING (m) LEFT JOIN matched USING (m)
"""

LABEL_SPELLING_AUDIT = CLEANING_CTES + f""",
cells AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value, Revenue FROM clean_sales" for c in _TEXT)}
),
spelled AS (
  SELECT column_name, value, lower(array_to_string(list_filter(string_split(translate(value, {_WS}, repeat(' ', {len(WHITESPACE)})), ' '), lambda x: x <> ''), ' ')) AS label,
    count(*) AS lines, sum(Revenue) AS revenue
  FROM cells GROUP BY ALL
)
SELECT column_name, value, first_value(value) OVER (PARTITION BY column_name, label ORDER BY lines DESC, value) AS keep, lines, revenue
FROM spelled QUALIFY count(*) OVER (PARTITION BY column_name, label) > 1
"""
