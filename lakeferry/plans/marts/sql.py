"""DuckDB reference SQL that defines the expected results of the mart queries."""

ITEMS_CTE = """
items AS (
    FROM (FROM erp_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY record_id DESC) = 1)
    WHERE cancelled IS NOT TRUE),
deliveries AS (FROM items WHERE doc_type = 'delivery')"""

ANCESTORS_CTE = """
ancestors AS (
    SELECT node_id, node_id AS ancestor_id, parent_id, 0 AS hops, [node_id] AS seen FROM master_nodes
    UNION ALL
    SELECT a.node_id, n.node_id, n.parent_id, hops + 1, list_append(seen, n.node_id)
    FROM ancestors a JOIN master_nodes n ON n.node_id = a.parent_id WHERE NOT list_contains(seen, n.node_id))"""

CLIENTS_CTE = f"""{ANCESTORS_CTE},
clients AS (
    SELECT a.node_id, n.node_id AS client_id, n.node_code AS client_code, hops
    FROM ancestors a JOIN master_nodes n ON n.node_id = ancestor_id WHERE node_kind = 'client' AND disabled = 0
    QUALIFY row_number() OVER (PARTITION BY a.node_id ORDER BY hops) = 1)"""

_CLEAN_CODE_EXPR = "nullif(ltrim(trim(node_code, ' '), '0'), '')"
_CLEAN_NAME_EXPR = "translate(node_name, chr(10) || chr(13), '')"

CUSTOMER_MASTER_PUBLISH = f"""
SELECT {_CLEAN_CODE_EXPR} AS customer_code, node_id, node_kind, parent_id, {_CLEAN_NAME_EXPR} AS customer_name
FROM master_nodes
WHERE node_kind IN ('client', 'shipto') AND disabled = 0 AND lower(trim(division, ' ')) = 'food'
  AND customer_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY last_modified_date DESC NULLS LAST, node_id DESC) = 1"""

MATERIAL_MASTER_PUBLISH = f"""
SELECT node_id, {_CLEAN_CODE_EXPR} AS material_code, {_CLEAN_NAME_EXPR} AS material_name,
       (SELECT b.node_id FROM master_nodes b WHERE b.node_id = n.parent_id AND b.node_kind = 'brand') AS brand_id,
       factor
FROM master_nodes n
WHERE node_kind = 'product' AND disabled = 0
  AND node_id IN (SELECT product_id FROM baselines WHERE disabled = 0 UNION SELECT product_id FROM erp_items)"""

SHIPTO_CLIENT_MAPPING = f"""
WITH RECURSIVE {CLIENTS_CTE}
SELECT node_id AS shipto_id, client_id, client_code, hops
FROM master_nodes LEFT JOIN clients USING (node_id) WHERE node_kind = 'shipto'"""

HIERARCHY_CHECK = f"""
WITH RECURSIVE {ANCESTORS_CTE}
SELECT node_id,
       CASE WHEN parent_id IS NULL THEN 'rooted' WHEN list_contains(seen, parent_id) THEN 'cyclic'
            ELSE 'dangling' END AS state,
       if(state = 'cyclic', NULL, ancestor_id) AS top_id, if(state = 'cyclic', NULL, hops) AS depth
FROM ancestors QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY hops DESC) = 1"""

PRICE_LIST_MART = f"""
WITH {ITEMS_CTE},
winners AS (
    SELECT customer_id AS client_id, product_id, doc_date AS start_date, unit_price FROM items
    WHERE doc_type = 'price' AND customer_id IS NOT NULL AND product_id IS NOT NULL AND doc_date IS NOT NULL
      AND unit_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, product_id, doc_date ORDER BY record_id DESC) = 1)
SELECT client_id, product_id, start_date,
       lead(start_date) OVER (PARTITION BY client_id, product_id ORDER BY start_date) AS end_date, unit_price
FROM winners"""

DELIVERIES_AT_LIST_PRICE = f"""
WITH RECURSIVE {ITEMS_CTE}, {CLIENTS_CTE}
SELECT d.item_id, client_id, p.unit_price AS list_price,
       round(d.qty::DECIMAL(24, 3) * p.unit_price, 2)::DECIMAL(38, 2) AS list_value
FROM deliveries d LEFT JOIN clients ON node_id = d.customer_id
LEFT JOIN (FROM items WHERE doc_type = 'price' AND unit_price IS NOT NULL) p
       ON p.customer_id = client_id AND p.product_id = d.product_id AND p.doc_date <= d.doc_date
QUALIFY row_number() OVER (PARTITION BY d.item_id ORDER BY p.doc_date DESC, p.record_id DESC) = 1"""

ORDERS_DELIVERY_MART = f"""
WITH {ITEMS_CTE}
SELECT *, greatest(ordered_qty - delivered_qty, 0)::DECIMAL(38, 3) AS open_qty FROM (
    SELECT o.item_id, o.customer_id, o.product_id, o.doc_date AS order_date,
           coalesce(o.qty, 0)::DECIMAL(38, 3) AS ordered_qty, count(d.item_id) AS deliveries,
           coalesce(sum(d.qty), 0) AS delivered_qty, max(d.doc_date) AS last_delivery_date
    FROM items o LEFT JOIN deliveries d ON d.order_item_id = o.item_id WHERE o.doc_type = 'order' GROUP BY ALL)"""

ROLLING_VOLUMES_MART = f"""
WITH {ITEMS_CTE},
weeks AS (
    SELECT product_id, time_bucket(INTERVAL 7 DAYS, doc_date, DATE '2024-01-01') AS week_start,
           coalesce(sum(qty) FILTER (doc_type = 'order'), 0) AS ordered_qty,
           coalesce(sum(qty) FILTER (doc_type = 'delivery'), 0) AS delivered_qty
    FROM items WHERE doc_type IN ('order', 'delivery') AND product_id IS NOT NULL AND doc_date >= DATE '2024-01-01'
    GROUP BY ALL)
SELECT w.*, sum(past.ordered_qty) AS rolling_ordered, sum(past.delivered_qty) AS rolling_delivered
FROM weeks w JOIN weeks past ON past.product_id = w.product_id AND w.week_start - past.week_start BETWEEN 0 AND 21
GROUP BY ALL"""

YEAR_END_ESTIMATE_MART = f"""
WITH {ITEMS_CTE},
sides AS (
    SELECT product_id, doc_date AS day, qty, true AS actual FROM deliveries WHERE doc_date <= DATE '2024-06-30'
    UNION ALL
    SELECT product_id, week_start, input_qty, false FROM baselines
    WHERE disabled = 0 AND week_start > DATE '2024-06-30')
SELECT product_id, year(day)::INT AS estimate_year, coalesce(sum(qty) FILTER (actual), 0) AS actual_qty,
       coalesce(sum(qty) FILTER (NOT actual), 0) AS forecast_qty, coalesce(sum(qty), 0) AS estimate_qty
FROM sides WHERE product_id IS NOT NULL GROUP BY ALL"""

VOLUME_TREND_FORECAST = f"""
WITH {ITEMS_CTE},
history AS (
    SELECT product_id, (doc_date - DATE '2024-01-01') // 7 AS week, coalesce(sum(qty), 0) AS volume FROM deliveries
    WHERE product_id IS NOT NULL AND doc_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' GROUP BY ALL),
fitted AS (
    SELECT product_id, count(volume)::INT AS active_weeks, regr_intercept(coalesce(volume, 0), week) AS intercept,
           regr_slope(coalesce(volume, 0), week) AS slope
    FROM (SELECT DISTINCT product_id, unnest(range(26)) AS week FROM history)
    LEFT JOIN history USING (product_id, week) GROUP BY product_id)
SELECT *, list_sum([greatest(intercept + slope * week, 0) FOR week IN range(26, 53)]) AS forecast_qty FROM fitted"""

HIERARCHY_VOLUME_ROLLUP = f"""
WITH RECURSIVE {ITEMS_CTE}, {ANCESTORS_CTE}
SELECT n.node_id, node_kind, count(*) AS deliveries, coalesce(sum(qty), 0) AS delivered_qty,
       coalesce(sum(qty) FILTER (hops = 0), 0) AS own_qty
FROM deliveries JOIN ancestors a ON a.node_id = customer_id JOIN master_nodes n ON n.node_id = ancestor_id
GROUP BY ALL"""

LISTED_TABLES_BUILD_PUBLISH = """
SELECT n_name, c_mktsegment, count(DISTINCT c_custkey) AS customers, count(o_orderkey) AS order_count,
       coalesce(sum(o_totalprice) FILTER (isfinite(o_totalprice)), 0) AS total_price
FROM customer LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN orders ON o_custkey = c_custkey GROUP BY ALL"""
