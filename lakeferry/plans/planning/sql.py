"""DuckDB SQL that defines the expected results of the planning queries.

The stages of the nightly run are CTEs that reference their inputs by name (`planned_promos`,
`planned_lines`, etc.), so they can be chained in a single statement.
"""

from lakeferry.plans.marts.sql import (
    ANCESTORS_CTE,
    CLIENTS_CTE,
    ITEMS_CTE,
    PRICE_LIST_MART,
)

FEED_CTE = r"""
feed AS (
    SELECT DISTINCT *,
           CASE WHEN week_text SIMILAR TO '\d{4}-\d\d-\d\d' AND week_text NOT LIKE '0000%'
                THEN try_cast(week_text AS DATE) END AS week_start,
           CASE WHEN qty_text SIMILAR TO '[0-9]{1,9}([.,][0-9]{1,3})?'
                THEN replace(qty_text, ',', '.')::DECIMAL(12, 3) END AS qty
    FROM baseline_feed),
valid AS (
    FROM feed WHERE client_id IS NOT NULL AND product_id IS NOT NULL AND week_start IS NOT NULL AND qty IS NOT NULL)"""

LATEST_LINE_QUALIFY = """
QUALIFY row_number() OVER (PARTITION BY client_id, product_id, week_start
                           ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1"""

CURRENT_BASELINES_CTE = """
current_baselines AS (
    FROM baselines WHERE disabled = 0 AND client_id IS NOT NULL AND product_id IS NOT NULL AND week_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, product_id, week_start ORDER BY baseline_id DESC) = 1)"""

_LIVE_PROMOS_CTE = "live AS (FROM promos WHERE scenario_name = 'main' AND disabled = 0)"
_PRODUCT_LINES_CTE = (
    "product_lines AS (FROM promo_lines WHERE line_kind = 'product' AND disabled = 0)"
)

_APPLIED_BASELINES_CTE = f"""{FEED_CTE},
winners AS (
    FROM valid
    WHERE file_id IN (SELECT entry_id FROM queue_entries WHERE queue_name = 'file' AND success IS DISTINCT FROM 1)
    {LATEST_LINE_QUALIFY}),
applied AS (
    SELECT b.* REPLACE (coalesce(qty, input_qty) AS input_qty, if(qty IS NULL, need_processing, 1) AS need_processing),
           if(qty IS NULL, 'kept', 'updated') AS change
    FROM baselines b LEFT JOIN winners w
      ON w.client_id = b.client_id AND w.product_id = b.product_id AND w.week_start = b.week_start
     AND disabled = 0 AND input_qty IS DISTINCT FROM qty
    UNION ALL BY NAME
    SELECT client_id, product_id, week_start, qty AS input_qty, 1 AS need_processing, 0 AS disabled,
           'inserted' AS change
    FROM winners ANTI JOIN (FROM baselines WHERE disabled = 0) USING (client_id, product_id, week_start))"""

_RECALCULATED_BASELINES_CTE = """
recalculated AS (
    SELECT * REPLACE (if(flagged, new_sell_in, sell_in_qty) AS sell_in_qty,
                      if(flagged, new_sell_out, sell_out_qty) AS sell_out_qty,
                      if(flagged, 0, need_processing) AS need_processing)
    FROM (SELECT b.*, need_processing IS NOT DISTINCT FROM 1 AS flagged,
                 round(input_qty::DECIMAL(24, 3) * coalesce(p.factor, 1), 3)::DECIMAL(18, 3) AS new_sell_in,
                 round(new_sell_in::DECIMAL(24, 3) * coalesce(c.factor, 1), 3)::DECIMAL(18, 3) AS new_sell_out
          FROM applied b LEFT JOIN master_nodes p ON p.node_id = product_id
          LEFT JOIN master_nodes c ON c.node_id = client_id))"""

_SELECTED_PROMOS_CTE = """
incidents AS (FROM queue_entries WHERE queue_name = 'incident' AND process_date IS NULL),
hits AS (
    SELECT promo_id, entry_id FROM incidents
    UNION ALL SELECT p.promo_id, entry_id FROM incidents JOIN promos p ON node_id = client_id
    UNION ALL SELECT l.promo_id, entry_id FROM incidents JOIN product_lines l ON node_id = product_id),
selected AS (
    SELECT promo_id, client_id, min(entry_id) AS first_incident_id,
           if(EXISTS (FROM queue_entries q WHERE queue_name = 'lock' AND process_date IS NULL
                      AND q.promo_id = live.promo_id AND handler_id IS DISTINCT FROM 'night-0630'),
              'held', 'locked') AS lock_state
    FROM live JOIN hits USING (promo_id) GROUP BY live.promo_id, client_id)"""

_EXTENDED_LINES_CTE = f"""{ANCESTORS_CTE},
planned_lines AS (
    FROM promo_lines
    UNION ALL BY NAME
    SELECT promo_id, product_id, 'product' AS line_kind, 0 AS disabled
    FROM (SELECT promo_id, n.node_id AS product_id
          FROM planned_promos JOIN ancestors a ON ancestor_id = product_node_id
          JOIN master_nodes n ON n.node_id = a.node_id AND n.node_kind = 'product' AND n.disabled = 0)
    ANTI JOIN product_lines USING (promo_id, product_id))"""

_PLANNED_QUANTITIES_CTE = """
covered AS (
    SELECT line_id, promo_id, l.product_id, p.uplift_pct AS usual_pct,
           coalesce(sum((sell_in_qty::DECIMAL(24, 3) * 1000)::HUGEINT
                        * (least(week_start + 6, end_date) - greatest(week_start, start_date) + 1)), 0) AS thousandths
    FROM planned_lines l JOIN planned_promos p USING (promo_id)
    LEFT JOIN (FROM recalculated WHERE disabled = 0) b
           ON b.client_id = p.client_id AND b.product_id = l.product_id AND start_date <= end_date
          AND week_start <= end_date AND week_start + 6 >= start_date
    WHERE line_kind = 'product' AND l.disabled = 0 GROUP BY ALL),
corrections AS (
    SELECT parent_line_id AS line_id, arg_max(uplift_pct, planned_lines.line_id) AS corrected_pct FROM planned_lines
    WHERE line_kind = 'correction' AND disabled = 0 AND uplift_pct IS NOT NULL GROUP BY parent_line_id),
planned AS (
    SELECT line_id, promo_id, product_id,
           ((sign(thousandths) * ((2 * abs(thousandths) + 7) // 14))::DECIMAL(30, 0) * 0.001)::DECIMAL(38, 3)
               AS baseline_qty,
           coalesce(corrected_pct, usual_pct, 0)::DECIMAL(5, 2) AS uplift_pct,
           round(baseline_qty * (1 + uplift_pct * 0.01), 3)::DECIMAL(38, 3) AS plan_qty
    FROM covered LEFT JOIN corrections USING (line_id))"""

_DIFFERENCES_SELECT = """
SELECT promo_id, product_id,
       CASE WHEN previous_qty IS NULL THEN 'added' WHEN current_qty IS NULL THEN 'removed' ELSE 'changed' END AS change,
       previous_qty, current_qty, coalesce(current_qty, 0) - coalesce(previous_qty, 0) AS difference
FROM (SELECT promo_id, product_id, sum(coalesce(plan_qty, 0)) AS current_qty
      FROM final_lines SEMI JOIN live USING (promo_id) GROUP BY ALL)
FULL JOIN (SELECT promo_id, product_id, sum(coalesce(plan_qty, 0)) AS previous_qty
           FROM promo_lines WHERE line_kind = 'previous' GROUP BY ALL) USING (promo_id, product_id)
WHERE promo_id IS NOT NULL AND product_id IS NOT NULL AND previous_qty IS DISTINCT FROM current_qty"""

NIGHTLY_STAGES_CTE = f"""{_LIVE_PROMOS_CTE}, {_PRODUCT_LINES_CTE}, {_APPLIED_BASELINES_CTE}, {_RECALCULATED_BASELINES_CTE}, {_SELECTED_PROMOS_CTE},
planned_promos AS (FROM live SEMI JOIN (FROM selected WHERE lock_state = 'locked') USING (promo_id)),
{_EXTENDED_LINES_CTE}, {_PLANNED_QUANTITIES_CTE}"""

NIGHTLY_RECALCULATION = f"""
WITH RECURSIVE {NIGHTLY_STAGES_CTE},
final_lines AS (
    SELECT promo_id, product_id, plan_qty FROM planned
    UNION ALL SELECT promo_id, product_id, plan_qty FROM product_lines ANTI JOIN planned_promos USING (promo_id))
{_DIFFERENCES_SELECT}"""

BASELINE_FEED_VALIDATE = f"""
WITH {FEED_CTE}
SELECT file_id, line_no, week_start, qty,
       CASE WHEN client_id IS NULL OR product_id IS NULL THEN 'missing_id' WHEN week_start IS NULL THEN 'bad_week'
            WHEN qty IS NULL THEN 'bad_qty' ELSE 'valid' END AS verdict,
       EXISTS (FROM master_nodes WHERE node_id = client_id AND node_kind = 'client')
           AND EXISTS (FROM master_nodes WHERE node_id = product_id AND node_kind = 'product') AS known_ids
FROM feed"""

BASELINE_SPLIT_INCOMING = f"""
WITH {FEED_CTE}, {CURRENT_BASELINES_CTE}
SELECT file_id, client_id, product_id, week_start, baseline_id, input_qty AS old_qty, qty AS new_qty,
       CASE WHEN baseline_id IS NULL THEN 'new' WHEN input_qty = qty THEN 'unchanged' ELSE 'changed' END AS label
FROM valid LEFT JOIN current_baselines USING (client_id, product_id, week_start)
QUALIFY row_number() OVER (PARTITION BY file_id, client_id, product_id, week_start ORDER BY line_no DESC) = 1"""

BASELINE_HISTORY = f"""
WITH {FEED_CTE},
revisions AS (
    FROM valid QUALIFY qty IS DISTINCT FROM lag(qty) OVER (PARTITION BY client_id, product_id, week_start
                                                           ORDER BY received_at, file_id, line_no))
SELECT client_id, product_id, week_start, (row_number() OVER arrival)::INT AS version, qty, file_id,
       received_at AS valid_from, lead(received_at) OVER arrival AS valid_to
FROM revisions
WINDOW arrival AS (PARTITION BY client_id, product_id, week_start ORDER BY received_at, file_id, line_no)"""

BASELINE_FILE_APPLY = f"""
WITH {_APPLIED_BASELINES_CTE}
SELECT baseline_id AS old_id, client_id, product_id, week_start, input_qty, need_processing, disabled, change
FROM applied"""

BASELINE_RECALCULATE = f"""
WITH applied AS (FROM baselines), {_RECALCULATED_BASELINES_CTE}
SELECT baseline_id, sell_in_qty, sell_out_qty, need_processing, flagged AS recalculated,
       count(*) FILTER (flagged) OVER () AS pending_count
FROM recalculated"""

PROMO_SELECT_AND_LOCK = f"WITH {_LIVE_PROMOS_CTE}, {_PRODUCT_LINES_CTE}, {_SELECTED_PROMOS_CTE} SELECT * FROM selected"

PROMO_LOCKS_RELEASE = """
WITH locks AS (
    SELECT entry_id, promo_id, handler_id, if(own, TIMESTAMP '2024-06-30 23:30:00', process_date) AS process_date,
           own AS released
    FROM (SELECT *, process_date IS NULL AND handler_id IS NOT DISTINCT FROM 'night-0630' AS own
          FROM queue_entries WHERE queue_name = 'lock'))
SELECT *, EXISTS (FROM locks other WHERE other.promo_id = l.promo_id AND other.process_date IS NULL) AS still_blocked
FROM locks l"""

PROMO_APPLY_UPDATES = """
WITH target AS (FROM promos WHERE scenario_name = 'main'),
staged AS (
    FROM promos WHERE scenario_name = 'budget_a' AND disabled = 0
    QUALIFY row_number() OVER (PARTITION BY promo_number
                               ORDER BY last_modified_date DESC NULLS LAST, promo_id DESC) = 1)
SELECT promo_id, promo_number, promo_name, mechanic, discount_pct, uplift_pct, start_date, end_date, updated FROM (
    SELECT staged.* REPLACE (target.promo_id AS promo_id), true AS updated
    FROM target JOIN staged ON staged.promo_number = target.promo_number
    UNION ALL SELECT *, false FROM target ANTI JOIN staged USING (promo_number))"""

PROMO_PRODUCTS_ADD_NEW = f"""
WITH RECURSIVE {_LIVE_PROMOS_CTE}, {_PRODUCT_LINES_CTE}, planned_promos AS (FROM live), {_EXTENDED_LINES_CTE}
SELECT line_id AS old_id, promo_id, product_id, disabled, line_id IS NULL AS inserted
FROM planned_lines WHERE line_kind = 'product'"""

PROMO_PLAN_FROM_BASELINE = f"""
WITH {_LIVE_PROMOS_CTE}, planned_promos AS (FROM live), planned_lines AS (FROM promo_lines), recalculated AS (FROM baselines),
{_PLANNED_QUANTITIES_CTE}
SELECT * FROM planned"""

PROMO_ACTUALS_FROM_DELIVERIES = f"""
WITH RECURSIVE {_LIVE_PROMOS_CTE}, {_PRODUCT_LINES_CTE}, {ITEMS_CTE}, {CLIENTS_CTE}
SELECT promo_id, l.product_id, count(item_id) AS deliveries, coalesce(sum(qty), 0) AS delivered_qty
FROM live JOIN (SELECT DISTINCT promo_id, product_id FROM product_lines WHERE product_id IS NOT NULL) l USING (promo_id)
LEFT JOIN (FROM deliveries JOIN clients ON node_id = customer_id) d
       ON d.client_id = live.client_id AND d.product_id = l.product_id AND doc_date BETWEEN start_date AND end_date
GROUP BY ALL"""

PROMO_PARAMETERS_CALC = f"""
WITH {_LIVE_PROMOS_CTE},
totals AS (
    SELECT promo_id, coalesce(discount_pct, 0) * 0.01 AS discount, count(*) FILTER (is_product) AS product_lines,
           coalesce(sum(plan_qty) FILTER (is_product), 0) AS plan_qty,
           coalesce(sum(actual_qty) FILTER (is_product), 0) AS actual_qty,
           coalesce(sum(round(plan_qty::DECIMAL(24, 3) * unit_price, 2)) FILTER (is_product), 0) AS plan_value,
           coalesce(sum(round(actual_qty::DECIMAL(24, 3) * unit_price, 2)) FILTER (is_product), 0) AS actual_value,
           coalesce(sum(plan_cost) FILTER (line_kind = 'support'), 0) AS plan_support,
           coalesce(sum(actual_cost) FILTER (line_kind = 'support'), 0) AS actual_support
    FROM live
    LEFT JOIN (SELECT *, line_kind = 'product' AS is_product FROM promo_lines WHERE disabled = 0) USING (promo_id)
    GROUP BY ALL)
SELECT * EXCLUDE (discount), round(plan_value * discount, 2) + plan_support AS plan_spend,
       round(actual_value * discount, 2) + actual_support AS actual_spend
FROM totals"""

PROMO_FINANCIALS = f"""
WITH rates AS (FROM cost_rates WHERE disabled = 0 AND rate_pct BETWEEN 0 AND 100),
volumes AS (
    SELECT p.promo_id, p.product_id, baseline_qty, coalesce(discount_pct, 0) * 0.01 AS discount,
           if(baseline_qty <> 0, p.plan_qty, coalesce(sum(l.plan_qty) OVER product, 0)) AS plan,
           delivered_qty AS actual,
           coalesce(prices.unit_price, arg_max(l.unit_price, line_id) OVER product) AS known_price,
           promos.client_id, promos.start_date AS first_day
    FROM ({PROMO_PLAN_FROM_BASELINE}) p JOIN promo_lines l USING (line_id) JOIN promos ON promos.promo_id = p.promo_id
    JOIN ({PROMO_ACTUALS_FROM_DELIVERIES}) a ON a.promo_id = p.promo_id AND a.product_id = p.product_id
    LEFT JOIN ({PRICE_LIST_MART}) prices
           ON prices.client_id = promos.client_id AND prices.product_id = p.product_id
          AND prices.start_date <= promos.start_date AND promos.start_date < coalesce(prices.end_date, 'infinity')
    WINDOW product AS (PARTITION BY p.promo_id, p.product_id)
    QUALIFY row_number() OVER (PARTITION BY p.promo_id, p.product_id ORDER BY line_id DESC) = 1),
rated AS (
    SELECT *, coalesce(known_price, 0) AS price,
           0.01 * (SELECT coalesce(arg_max(rate_pct, (valid_from, rate_id)), 55)::DECIMAL(5, 2) FROM rates
                   WHERE rate_kind = 'cogs' AND node_id = product_id
                     AND first_day BETWEEN valid_from AND coalesce(valid_to, first_day)) AS goods,
           0.01 * (SELECT coalesce(arg_max(rate_pct, (valid_from, rate_id)), 12)::DECIMAL(5, 2) FROM rates
                   WHERE rate_kind = 'trade' AND node_id = client_id
                     AND first_day BETWEEN valid_from AND coalesce(valid_to, first_day)) AS trade
    FROM volumes),
products AS (
    SELECT promo_id, product_id, basis, baseline_qty, qty, round(qty * price, 2) AS gross_sales,
           round(gross_sales * trade, 2) AS trade_investment, round(gross_sales * discount, 2) AS shopper_investment,
           gross_sales - trade_investment - shopper_investment AS net_sales,
           round(gross_sales * goods, 2) AS cost_of_goods, 0::DECIMAL(38, 2) AS support_cost,
           net_sales - cost_of_goods AS margin,
           margin - (unpromoted - round(unpromoted * trade, 2) - round(unpromoted * goods, 2)) AS incremental_margin,
           known_price IS NULL AS price_missing
    FROM (SELECT *, round(baseline_qty * price, 2) AS unpromoted, unnest(['plan', 'actual']) AS basis,
                 unnest([plan, actual]) AS qty FROM rated)),
supports AS (
    SELECT *, -support_cost AS margin, -support_cost AS incremental_margin
    FROM (SELECT promo_id, unnest(['plan', 'actual']) AS basis, unnest([plan_support, actual_support]) AS support_cost
          FROM ({PROMO_PARAMETERS_CALC})))
SELECT *, CASE WHEN level = 'promotion' AND shopper_investment + support_cost > 0
               THEN incremental_margin * 100 / (shopper_investment + support_cost) END::DOUBLE AS return_pct
FROM (SELECT 'product' AS level, * FROM products
      UNION ALL BY NAME
      SELECT 'promotion' AS level, promo_id, basis,
             coalesce(sum(COLUMNS(* EXCLUDE (promo_id, product_id, basis, price_missing))), 0),
             coalesce(bool_or(price_missing), false) AS price_missing
      FROM (FROM products UNION ALL BY NAME FROM supports) GROUP BY promo_id, basis)"""

PROMO_DAILY_DIFFERENCE = f"WITH {_LIVE_PROMOS_CTE}, {_PRODUCT_LINES_CTE}, final_lines AS (FROM product_lines) {_DIFFERENCES_SELECT}"

SUPPORT_COST_ALLOCATE = """
WITH draws AS (
    SELECT s.line_id, b.line_id AS budget_id, p.promo_id, (b.plan_cost * 100)::HUGEINT AS cents,
           CASE WHEN start_date <= end_date THEN end_date - start_date + 1 ELSE 0 END AS days,
           if(sum(days) OVER (PARTITION BY b.line_id) = 0, 1, days)::INT AS weight
    FROM promo_lines s JOIN promos p USING (promo_id) JOIN promo_lines b ON b.line_id = s.parent_line_id
    WHERE s.line_kind = 'support' AND b.line_kind = 'budget' AND b.plan_cost IS NOT NULL
      AND s.disabled = 0 AND b.disabled = 0 AND p.disabled = 0),
cut AS (
    SELECT *, abs(cents) * weight // sum(weight) OVER budget AS share,
           abs(cents) * weight - share * sum(weight) OVER budget AS lost
    FROM draws WINDOW budget AS (PARTITION BY budget_id)),
topped_up AS (
    SELECT *, share + (row_number() OVER (PARTITION BY budget_id ORDER BY lost DESC, line_id)
                       <= abs(cents) - sum(share) OVER (PARTITION BY budget_id))::INT AS given
    FROM cut)
SELECT line_id, budget_id, promo_id, weight,
       ((sign(cents) * given)::DECIMAL(20, 0) * 0.01)::DECIMAL(14, 2) AS allocated_cost
FROM topped_up"""

FAMILY_ORPHAN_REPORT = """
WITH checked AS (SELECT *, EXISTS (FROM promos p WHERE p.promo_id = l.promo_id) AS has_promo FROM promo_lines l)
SELECT l.line_id, l.line_kind, l.promo_id, l.parent_line_id,
       CASE WHEN NOT l.has_promo THEN 'no_promo'
            WHEN l.line_kind <> 'product' AND parent.line_id IS NULL THEN 'no_parent'
            WHEN l.line_kind = 'correction' AND NOT parent.has_promo THEN 'orphan_parent' END AS reason
FROM checked l LEFT JOIN checked parent
  ON parent.line_id = l.parent_line_id AND parent.line_kind = if(l.line_kind = 'support', 'budget', 'product')
WHERE l.line_kind IN ('product', 'support', 'correction') AND reason IS NOT NULL"""

SCENARIO_MAIN_DIFF = f"""
WITH {_PRODUCT_LINES_CTE},
numbered AS (
    SELECT *, (client_id, mechanic, discount_pct, start_date, end_date) AS terms,
           (SELECT coalesce(sum(plan_qty), 0) FROM product_lines l WHERE l.promo_id = p.promo_id) AS qty
    FROM promos p WHERE disabled = 0 AND promo_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scenario_name, promo_number ORDER BY promo_id DESC) = 1)
SELECT s.scenario_name, promo_number, s.promo_id, m.promo_id AS main_promo_id, s.qty AS scenario_qty, m.qty AS main_qty,
       CASE WHEN m.promo_id IS NULL THEN 'new' WHEN s.terms IS DISTINCT FROM m.terms THEN 'terms'
            WHEN s.qty <> m.qty THEN 'volume' ELSE 'same' END AS change
FROM numbered s LEFT JOIN (FROM numbered WHERE scenario_name = 'main') m USING (promo_number)
WHERE s.scenario_name <> 'main'"""

_COPIES_CTE = """
chosen AS (FROM promos WHERE scenario_name IN ('budget_a', 'budget_b') AND budget_year = 2024 AND disabled = 0),
children AS (
    FROM promo_lines SEMI JOIN chosen USING (promo_id) WHERE line_kind IN ('product', 'support') AND disabled = 0),
chosen_lines AS (
    FROM children
    UNION ALL
    FROM promo_lines WHERE disabled = 0 AND (
        line_kind = 'correction' AND parent_line_id IN (SELECT line_id FROM children WHERE line_kind = 'product')
        OR line_kind = 'budget' AND line_id IN (SELECT parent_line_id FROM children WHERE line_kind = 'support'))),
copies AS (
    SELECT 'promo' AS entity, promo_id AS old_id, promo_id + 1000000 AS new_id, NULL::BIGINT AS new_promo_id,
           NULL::BIGINT AS new_parent_id, promo_id + 1000000 IN (SELECT promo_id FROM promos) AS collides
    FROM chosen
    UNION ALL
    SELECT line_kind, line_id, line_id + 1000000, promo_id + 1000000, parent_line_id + 1000000,
           line_id + 1000000 IN (SELECT line_id FROM promo_lines)
    FROM chosen_lines)"""

SCENARIO_MERGE_PREPARE = f"WITH {_COPIES_CTE} SELECT * FROM copies"

SCENARIO_PROMOTE = f"""
WITH {_COPIES_CTE},
new_promos AS (FROM copies WHERE entity = 'promo' AND NOT collides),
free AS (FROM copies WHERE NOT collides AND (new_promo_id IS NULL OR new_promo_id IN (SELECT new_id FROM new_promos))),
after_budgets AS (FROM free WHERE entity = 'budget' AND new_parent_id IS NULL),
after_products AS (
    FROM after_budgets UNION ALL FROM free
    WHERE entity = 'product' AND (new_parent_id IS NULL OR new_parent_id IN (SELECT new_id FROM after_budgets))),
after_supports AS (
    FROM after_products UNION ALL FROM free
    WHERE entity = 'support' AND (new_parent_id IS NULL OR new_parent_id IN (SELECT new_id FROM after_products))),
new_lines AS (
    FROM after_supports UNION ALL FROM free
    WHERE entity = 'correction' AND (new_parent_id IS NULL OR new_parent_id IN (SELECT new_id FROM after_supports))),
old_promos AS (
    SELECT *, (scenario_name = 'main' AND disabled = 0 AND budget_year = 2024
               AND client_id IN (SELECT client_id FROM chosen)) IS TRUE AS retired
    FROM promos)
SELECT line_kind AS entity, line_id AS row_id, promo_id AS line_promo_id, parent_line_id,
       NULL::VARCHAR AS scenario_name, NULL::TIMESTAMP AS deleted_date, disabled, 'kept' AS change
FROM promo_lines
UNION ALL SELECT entity, new_id, new_promo_id, new_parent_id, NULL, NULL, 0, 'inserted' FROM new_lines
UNION ALL SELECT entity, new_id, NULL, NULL, 'main', deleted_date, 0, 'inserted'
          FROM new_promos JOIN promos ON promo_id = old_id
UNION ALL SELECT 'promo', promo_id, NULL, NULL, scenario_name,
                 if(retired, TIMESTAMP '2024-06-30 22:30:00', deleted_date), if(retired, 1, disabled),
                 if(retired, 'disabled', 'kept')
          FROM old_promos"""

CLIENT_SNAPSHOT_FAN_OUT = """
WITH sizes AS (
    SELECT 'promos' AS name, count(*) AS row_count, min(promo_id) AS min_id, max(promo_id) AS max_id FROM promos
    UNION ALL SELECT 'promo_lines', count(*), min(line_id), max(line_id) FROM promo_lines),
tasks AS (
    SELECT entry_id AS task_id, unnest(['promos', 'promo_lines']) AS entity_name, (node_id IS NOT NULL)::INT AS success,
           node_id || '_20240630223000' AS folder
    FROM queue_entries WHERE queue_name = 'copy_task' AND disabled = 0)
SELECT tasks.*, row_count, min_id, max_id FROM tasks LEFT JOIN sizes ON name = entity_name AND success = 1"""

ACTIVE_QUEUE_ORDER = """
SELECT entry_id, queue_name, item_name, node_id, promo_id, handler_id, email, success,
       row_number() OVER (PARTITION BY queue_name ORDER BY create_date, entry_id) AS place, place = 1 AS is_first
FROM queue_entries WHERE disabled = 0"""

PENDING_FILES = """
WITH outcomes AS (SELECT DISTINCT * FROM run_events WHERE event_type = 'queue_result')
SELECT entry_id AS file_id, item_name AS file_name, create_date,
       (SELECT count(*) FROM outcomes o WHERE o.entry_id = q.entry_id AND NOT o.success) AS failed_attempts,
       (SELECT count(DISTINCT line_no) FROM baseline_feed f WHERE f.file_id = q.entry_id) AS line_count
FROM queue_entries q ANTI JOIN (FROM outcomes WHERE success) USING (entry_id)
WHERE queue_name = 'file' AND success IS DISTINCT FROM 1"""

QUEUE_MARK_PROCESSED = """
WITH outcomes AS (
    FROM run_events WHERE event_type = 'queue_result' AND success IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY event_time DESC, event_id DESC) = 1)
SELECT q.entry_id, queue_name, coalesce(o.success::INT, q.success) AS success,
       coalesce(event_time, q.process_date, if(queue_name = 'incident', TIMESTAMP '2024-06-30 23:30:00', NULL))
           AS process_date,
       event_time IS NOT NULL OR queue_name = 'incident' AND q.process_date IS NULL AS marked
FROM queue_entries q LEFT JOIN outcomes o ON o.entry_id = q.entry_id AND queue_name IN ('file', 'copy_task')"""
