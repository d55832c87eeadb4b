"""Reference SQL of the reports, for DuckDB over the same four tables.

Each constant is one complete query that states what a report returns,
written independently of the Spark operators (plain joins, windows and
``row_number`` instead of the aggregation-based plans) so that tests can
compare the two. Tables are visible as views named ``web_events``,
``crm_order_versions``, ``crm_daily_pull`` and ``experiments``; the
experiment is ``delivery_banner`` and the session time zone is UTC.
"""

from __future__ import annotations

from splitlens.functions.columns import WHITESPACE_CLASS
from splitlens.functions.stats import ERFC_COEFFICIENTS


def _round2(x: str) -> str:
    return f"(sign({x}) * floor(abs({x}) * 100 + 0.5) / 100)"


def _div(a: str, b: str) -> str:
    return f"(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0))"


def _erfc(x: str) -> str:
    z = f"abs({x})"
    t = f"(1.0 / (1.0 + 0.5 * {z}))"
    poly = f"{ERFC_COEFFICIENTS[-1]}"
    for coef in reversed(ERFC_COEFFICIENTS[:-1]):
        poly = f"({coef} + {t} * {poly})"
    ans = f"({t} * exp(-{z} * {z} + {poly}))"
    return f"(CASE WHEN {x} >= 0 THEN {ans} ELSE 2.0 - {ans} END)"


def _money(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(28,6))) AS DOUBLE)"


def _norm(x: str) -> str:
    stripped = f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"
    return (
        f"(CASE WHEN {stripped} IN ('None','none','Nan','nan','Null','null','NULL','NA','NaT','') "
        f"OR lower({stripped}) = '<na>' THEN NULL ELSE {stripped} END)"
    )


def _text(path: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '{path}') IN ('OBJECT', 'ARRAY') THEN NULL "
        f"ELSE json_extract_string(doc, '{path}') END"
    )


EXP = "exp AS (SELECT * FROM experiments WHERE experiment_key = 'delivery_banner')"

EVENTS = """ev AS (
  SELECT e.event_date,
         make_timestamp(e.event_timestamp) AS event_time,
         e.event_name,
         e.user_pseudo_id,
         list_filter(e.user_properties, lambda x: x.key = exp.property_key)[1].value.string_value AS user_group,
         list_filter(e.event_params, lambda x: x.key = 'ga_session_number')[1].value.int_value AS session_number,
         e.ecommerce.transaction_id AS transaction_id,
         e.ecommerce.purchase_revenue AS purchase_revenue,
         e.device.category AS category,
         e.geo.city AS city,
         coalesce(e.session_traffic_source_last_click.manual_campaign.source, 'direct') || '/' ||
         coalesce(e.session_traffic_source_last_click.manual_campaign.medium, 'none') AS source_medium
  FROM web_events e CROSS JOIN exp
  WHERE e.event_date BETWEEN exp.start_date AND exp.end_date)"""

_CREATED_TEXT = "json_extract_string(doc, '$.created_at')"
_CREATED_UTC = (
    f"CASE WHEN json_type(doc, '$.created_at') = 'VARCHAR' AND regexp_full_match({_CREATED_TEXT}, "
    r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') "
    f"THEN try_strptime(substr({_CREATED_TEXT}, 1, 19), '%Y-%m-%dT%H:%M:%S') + "
    f"to_microseconds(CAST(left(rpad(regexp_extract({_CREATED_TEXT}, '\\.(\\d+)', 1), 6, '0'), 6) AS BIGINT)) END"
)

PARSED = f"""docs AS (
  SELECT raw_content, updated_at,
         CASE WHEN json_valid(raw_content) AND json_type(raw_content) = 'OBJECT' THEN CAST(raw_content AS JSON) END AS doc
  FROM crm_order_versions),
parsed AS (
  SELECT {_text('$.id')} AS crm_order_id,
         {_text('$.source_uuid')} AS site_order_id,
         {_text('$.status.name')} AS order_status,
         timezone(exp.time_zone, timezone('UTC', {_CREATED_UTC})) AS created_at,
         TRY_CAST(json_extract_string(doc, '$.grand_total') AS DOUBLE) AS revenue,
         TRY_CAST(json_extract_string(doc, '$.margin_sum') AS DOUBLE) AS profit_margin,
         TRY_CAST(json_extract_string(doc, '$.expenses_sum') AS DOUBLE) AS shipping_costs,
         {_text('$.payments[0].fiscal_result.payment_name')} AS payment_name,
         {_text('$.shipping.delivery_service.source_name')} AS delivery_service,
         CASE WHEN regexp_full_match(json_extract_string(doc, '$.buyer.orders_count'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(doc, '$.buyer.orders_count') AS BIGINT) END AS buyer_lifetime_orders,
         {_text('$.buyer.full_name')} AS customer_name,
         {_text('$.buyer.phone')} AS phone,
         updated_at,
         raw_content
  FROM docs CROSS JOIN exp),
win AS (
  SELECT p.*, {_round2(_div('shipping_costs', 'revenue') + ' * 100')} AS logistics_ratio
  FROM parsed p CROSS JOIN exp
  WHERE CAST(p.created_at AS DATE) BETWEEN exp.start_date AND exp.end_date),
co AS (
  SELECT crm_order_id, site_order_id, order_status, created_at, revenue, profit_margin, shipping_costs,
         payment_name, delivery_service, buyer_lifetime_orders, customer_name, phone, updated_at, logistics_ratio
  FROM (SELECT *, row_number() OVER (PARTITION BY site_order_id ORDER BY updated_at DESC, raw_content DESC) AS rn
        FROM win)
  WHERE rn = 1)"""

COHORT = """asg AS (SELECT DISTINCT user_pseudo_id, user_group FROM ev WHERE user_group IS NOT NULL),
fs AS (SELECT user_pseudo_id, min(event_time) AS session_start FROM ev
       WHERE event_name = 'session_start' AND user_pseudo_id IN (SELECT user_pseudo_id FROM asg)
       GROUP BY user_pseudo_id),
pp AS (SELECT DISTINCT user_pseudo_id, transaction_id, category, session_number, city, source_medium,
              event_time AS purchase_time
       FROM ev WHERE event_name = 'purchase' AND user_pseudo_id IN (SELECT user_pseudo_id FROM asg)),
totals AS (
  SELECT user_pseudo_id,
         count_if(event_name = 'view_item') AS user_item_views,
         count_if(event_name = 'add_to_cart') AS user_carts,
         count(DISTINCT CASE WHEN event_name = 'purchase' THEN transaction_id END) AS user_orders,
         CAST(sum(CASE WHEN event_name = 'purchase' THEN CAST(coalesce(purchase_revenue, 0) AS DECIMAL(28,6)) END) AS DOUBLE) AS rev
  FROM ev GROUP BY user_pseudo_id),
ub AS (
  SELECT a.user_group, a.user_pseudo_id,
         CAST(coalesce(t.user_item_views, 0) AS BIGINT) AS user_item_views,
         CAST(coalesce(t.user_carts, 0) AS BIGINT) AS user_carts,
         CAST(coalesce(t.user_orders, 0) AS BIGINT) AS user_orders,
         coalesce(t.rev, 0.0) AS user_revenue
  FROM asg a LEFT JOIN totals t ON a.user_pseudo_id = t.user_pseudo_id),
leaked AS (
  SELECT user_pseudo_id FROM asg CROSS JOIN exp
  WHERE user_group IN (exp.control_group, exp.treatment_group)
  GROUP BY user_pseudo_id HAVING count(DISTINCT user_group) = 2),
lfb AS (SELECT * FROM ub WHERE user_pseudo_id IS NULL OR user_pseudo_id NOT IN (SELECT user_pseudo_id FROM leaked WHERE user_pseudo_id IS NOT NULL)),
exposed AS (SELECT * FROM lfb WHERE user_item_views > 0)"""

FACTS = f"""pf AS (
  SELECT a.user_group, s.session_start, p.purchase_time, p.transaction_id, p.category, p.session_number,
         p.city, p.source_medium,
         c.crm_order_id, c.order_status, c.created_at, c.revenue, c.profit_margin, c.shipping_costs,
         c.payment_name, c.delivery_service, c.buyer_lifetime_orders, c.customer_name, c.phone,
         c.updated_at, c.logistics_ratio, a.user_pseudo_id
  FROM asg a
  LEFT JOIN fs s ON a.user_pseudo_id = s.user_pseudo_id
  LEFT JOIN pp p ON a.user_pseudo_id = p.user_pseudo_id
  LEFT JOIN co c ON p.transaction_id = c.site_order_id),
nf AS (
  SELECT {_norm('user_group')} AS user_group, session_start, purchase_time, {_norm('transaction_id')} AS transaction_id,
         {_norm('category')} AS category, session_number, {_norm('city')} AS city,
         {_norm('source_medium')} AS source_medium, {_norm('crm_order_id')} AS crm_order_id,
         {_norm('order_status')} AS order_status, created_at,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
         CASE WHEN isnan(profit_margin) THEN NULL ELSE profit_margin END AS profit_margin,
         CASE WHEN isnan(shipping_costs) THEN NULL ELSE shipping_costs END AS shipping_costs,
         {_norm('payment_name')} AS payment_name, {_norm('delivery_service')} AS delivery_service,
         buyer_lifetime_orders, {_norm('customer_name')} AS customer_name, {_norm('phone')} AS phone,
         updated_at,
         CASE WHEN isnan(logistics_ratio) THEN NULL ELSE logistics_ratio END AS logistics_ratio,
         {_norm('user_pseudo_id')} AS user_pseudo_id
  FROM pf),
lff AS (SELECT * FROM nf WHERE user_pseudo_id IS NULL OR user_pseudo_id NOT IN (SELECT user_pseudo_id FROM leaked WHERE user_pseudo_id IS NOT NULL)),
grp AS (
  SELECT transaction_id, order_status,
         count(*) OVER w AS n,
         count_if(order_status = 'ПОЛУЧЕН') OVER w AS r,
         count_if(order_status = 'canceled') OVER w AS c,
         row_number() OVER (PARTITION BY user_pseudo_id, session_start
                            ORDER BY purchase_time DESC NULLS LAST, transaction_id DESC NULLS LAST) AS rn
  FROM nf WHERE session_start IS NOT NULL
  WINDOW w AS (PARTITION BY user_pseudo_id, session_start)),
picked AS (
  SELECT DISTINCT transaction_id FROM grp
  WHERE transaction_id IS NOT NULL AND n >= 2
    AND ((r >= 1 AND c >= 1 AND order_status = 'canceled') OR (c = n AND rn > 1))),
rso AS (SELECT * FROM nf WHERE transaction_id IS NULL OR transaction_id NOT IN (SELECT transaction_id FROM picked)),
clean AS (SELECT * FROM lff WHERE transaction_id IS NULL OR transaction_id NOT IN (SELECT transaction_id FROM picked))"""

_SUMMARY_SELECT = f"""SELECT user_group,
         count(DISTINCT user_pseudo_id) AS total_users,
         CAST(coalesce(sum(user_item_views), 0) AS BIGINT) AS total_item_views,
         CAST(coalesce(sum(user_carts), 0) AS BIGINT) AS total_carts,
         CAST(coalesce(sum(user_orders), 0) AS BIGINT) AS total_orders,
         coalesce({_money('user_revenue')}, 0.0) AS total_revenue,
         CAST(count_if(user_orders > 0) AS BIGINT) AS converted_users"""


def _summary(source: str, name: str) -> str:
    return f"""{name} AS (
  SELECT *, {_div('converted_users', 'total_users')} AS conversion_rate,
         {_div('total_carts', 'total_users')} AS add_to_cart_rate,
         {_div('total_orders', 'total_users')} AS purchase_rate,
         {_div('total_orders', 'total_item_views')} AS item_view_to_purchase_rate
  FROM ({_SUMMARY_SELECT} FROM {source} GROUP BY user_group))"""


SUMMARY = _summary("exposed", "cs")

_COUNTS = """zc AS (
  SELECT CAST(coalesce(sum(CASE WHEN user_group = exp.control_group THEN total_users END), 0) AS BIGINT) AS control_users,
         CAST(coalesce(sum(CASE WHEN user_group = exp.control_group THEN converted_users END), 0) AS BIGINT) AS control_converted,
         CAST(coalesce(sum(CASE WHEN user_group = exp.treatment_group THEN total_users END), 0) AS BIGINT) AS treatment_users,
         CAST(coalesce(sum(CASE WHEN user_group = exp.treatment_group THEN converted_users END), 0) AS BIGINT) AS treatment_converted,
         any_value(exp.alpha) AS alpha
  FROM exp LEFT JOIN cs ON true)"""

_Z = (
    "CASE WHEN control_users > 0 AND treatment_users > 0 AND pooled > 0 AND pooled < 1 THEN "
    "(p1 - p2) / sqrt(pooled * (1 - pooled) * (1.0 / control_users + 1.0 / treatment_users)) END"
)
ZTEST = f"""{_COUNTS},
zp AS (
  SELECT *, CAST(control_converted AS DOUBLE) / NULLIF(control_users, 0) AS p1,
         CAST(treatment_converted AS DOUBLE) / NULLIF(treatment_users, 0) AS p2,
         CAST(control_converted + treatment_converted AS DOUBLE) / NULLIF(control_users + treatment_users, 0) AS pooled
  FROM zc),
zz AS (SELECT *, {_Z} AS z FROM zp),
zt AS (
  SELECT control_users, control_converted, treatment_users, treatment_converted, z,
         {_erfc('abs(z) / sqrt(2.0)')} AS p_value,
         {_erfc('abs(z) / sqrt(2.0)')} < alpha AS significant
  FROM zz),
lift AS (
  SELECT p1 AS control_rate, p2 AS treatment_rate, p2 - p1 AS absolute_change,
         (p2 - p1) / NULLIF(p1, 0) AS relative_change
  FROM zp)"""


def _srm_stage(source: str, stage: str) -> str:
    return f"""SELECT '{stage}' AS stage,
         count(DISTINCT CASE WHEN user_group = exp.control_group THEN user_pseudo_id END) AS control_users,
         count(DISTINCT CASE WHEN user_group = exp.treatment_group THEN user_pseudo_id END) AS treatment_users,
         any_value(exp.control_share) AS s, any_value(exp.alpha) AS alpha
  FROM exp LEFT JOIN {source} ON true"""


SRM = f"""srm_n AS ({_srm_stage('ub', 'before')} UNION ALL {_srm_stage('lfb', 'after')}),
srm_chi AS (
  SELECT *, CASE WHEN control_users + treatment_users > 0 THEN
           pow(control_users - (control_users + treatment_users) * s, 2) / ((control_users + treatment_users) * s)
         + pow(treatment_users - (control_users + treatment_users) * (1 - s), 2) / ((control_users + treatment_users) * (1 - s))
         END AS chi_square
  FROM srm_n),
srm AS (
  SELECT stage, CAST(control_users AS BIGINT) AS control_users, CAST(treatment_users AS BIGINT) AS treatment_users,
         chi_square, {_erfc('sqrt(chi_square / 2)')} AS p_value, {_erfc('sqrt(chi_square / 2)')} < alpha AS mismatch
  FROM srm_chi)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


_ORDER_COLS = (
    "crm_order_id, site_order_id, order_status, created_at, revenue, profit_margin, shipping_costs, "
    "payment_name, delivery_service, buyer_lifetime_orders, customer_name, phone, updated_at, logistics_ratio"
)
_FACT_COLS = (
    "user_group, session_start, purchase_time, transaction_id, category, session_number, city, source_medium, "
    "crm_order_id, order_status, created_at, revenue, profit_margin, shipping_costs, payment_name, "
    "delivery_service, buyer_lifetime_orders, customer_name, phone, updated_at, logistics_ratio, user_pseudo_id"
)

SCAN_EVENT_SHARDS_SQL = _with(EXP, EVENTS) + "SELECT * FROM ev"

CURRENT_ORDERS_SQL = _with(EXP, PARSED) + "SELECT * FROM co"

ORDER_VERSIONS_SQL = _with(EXP, PARSED) + (
    "SELECT crm_order_id, site_order_id, order_status, created_at, revenue, profit_margin, shipping_costs, "
    "delivery_service, customer_name, phone, updated_at FROM win ORDER BY created_at"
)

SUPERSEDED_ORDER_VERSIONS_SQL = _with(EXP, PARSED) + """SELECT site_order_id, crm_order_id, order_status, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY site_order_id ORDER BY updated_at DESC, raw_content DESC) AS rn FROM win)
WHERE rn > 1"""

ORDERS_BY_LOCAL_DAY_SQL = _with(EXP, PARSED) + f"""SELECT CAST(created_at AS DATE) AS created_date,
       count(*) AS orders,
       {_round2(_money('revenue'))} AS revenue,
       count_if(order_status = 'canceled') AS cancelled,
       count_if(order_status = 'ПОЛУЧЕН') AS received
FROM co GROUP BY 1"""

NEGATIVE_MARGIN_ORDERS_SQL = _with(EXP, PARSED) + "SELECT * FROM co WHERE profit_margin < 0"

ORDER_STATUS_COUNTS_SQL = _with(EXP, PARSED) + (
    "SELECT order_status, count(*) AS orders FROM co GROUP BY order_status ORDER BY orders DESC"
)

TRACKING_GAP_SQL = _with(EXP, EVENTS, PARSED) + f"""SELECT count(*) AS crm_orders,
       count_if(site_order_id IS NULL OR site_order_id NOT IN (
           SELECT transaction_id FROM ev WHERE event_name = 'purchase' AND transaction_id IS NOT NULL)) AS untracked,
       {_round2(_div("count_if(site_order_id IS NULL OR site_order_id NOT IN (SELECT transaction_id FROM ev WHERE event_name = 'purchase' AND transaction_id IS NOT NULL))", 'count(*)') + ' * 100')} AS untracked_pct
FROM co"""

INVALID_ORDER_DOCUMENTS_SQL = f"""WITH docs AS (
  SELECT raw_content, updated_at, sync_date,
         CASE WHEN json_valid(raw_content) AND json_type(raw_content) = 'OBJECT' THEN CAST(raw_content AS JSON) END AS doc
  FROM crm_order_versions),
checked AS (
  SELECT raw_content, updated_at, sync_date,
         CASE WHEN doc IS NULL THEN 'invalid_json'
              WHEN ({_CREATED_UTC}) IS NULL THEN 'bad_created_at' END AS reason
  FROM docs)
SELECT * FROM checked WHERE reason IS NOT NULL"""

ASSIGNMENTS_SQL = _with(EXP, EVENTS, COHORT) + "SELECT user_pseudo_id, user_group FROM asg"

FIRST_SESSIONS_SQL = _with(EXP, EVENTS, COHORT) + "SELECT * FROM fs"

PARTICIPANT_PURCHASES_SQL = _with(EXP, EVENTS, COHORT) + "SELECT * FROM pp"

MATCHED_TRANSACTIONS_SQL = _with(EXP, EVENTS, PARSED) + f"""SELECT c.*, t.*
FROM (SELECT DISTINCT user_pseudo_id, user_group, transaction_id, category, session_number, city, source_medium
      FROM ev WHERE event_name = 'purchase' AND user_group IS NOT NULL) t
JOIN co c ON t.transaction_id = c.site_order_id"""

PARTICIPANT_FACTS_SQL = _with(EXP, EVENTS, PARSED, COHORT, FACTS) + "SELECT * FROM pf"

USER_BEHAVIOR_SQL = _with(EXP, EVENTS, COHORT) + "SELECT * FROM ub"

LEAKED_USERS_SQL = _with(EXP, EVENTS, COHORT) + "SELECT * FROM leaked"

LEAK_FREE_BEHAVIOR_SQL = _with(EXP, EVENTS, COHORT) + "SELECT * FROM lfb"

EXPOSED_USERS_SQL = _with(EXP, EVENTS, COHORT) + "SELECT * FROM exposed"

MISSING_IN_CRM_SQL = _with(EXP, EVENTS, PARSED, COHORT) + """SELECT transaction_id, count(*) AS purchase_rows,
       count(DISTINCT user_pseudo_id) AS users
FROM pp
WHERE transaction_id IS NOT NULL
  AND transaction_id NOT IN (SELECT site_order_id FROM co WHERE site_order_id IS NOT NULL)
GROUP BY transaction_id"""

UNIT_ECONOMICS_SQL = _with(EXP, EVENTS, PARSED) + f"""SELECT t.user_group, c.delivery_service,
       count(DISTINCT t.user_pseudo_id) AS users,
       count(DISTINCT t.transaction_id) AS orders,
       {_round2(_money('c.revenue'))} AS real_revenue,
       {_round2(_money('c.profit_margin'))} AS gross_margin,
       {_round2(_money('c.shipping_costs'))} AS total_shipping_costs,
       {_round2(_money('c.profit_margin - c.shipping_costs'))} AS net_profit,
       {_round2(_div(_money('c.profit_margin'), 'count(DISTINCT t.user_pseudo_id)'))} AS profit_per_user
FROM (SELECT DISTINCT user_pseudo_id, user_group, transaction_id FROM ev
      WHERE event_name = 'purchase' AND user_group IS NOT NULL) t
JOIN co c ON t.transaction_id = c.site_order_id
GROUP BY t.user_group, c.delivery_service
ORDER BY t.user_group, gross_margin DESC"""

PRICE_DISTRIBUTION_SQL = _with(EXP, EVENTS) + """SELECT user_group,
       CASE WHEN purchase_revenue < 500 THEN '< 500 грн'
            WHEN purchase_revenue <= 800 THEN '500-800 грн'
            WHEN purchase_revenue <= 1200 THEN '800-1200 грн'
            WHEN purchase_revenue <= 2000 THEN '1200-2000 грн'
            ELSE '> 2000 грн' END AS price_bucket,
       count(*) AS total_orders
FROM ev WHERE event_name = 'purchase' AND user_group IS NOT NULL
GROUP BY 1, 2 ORDER BY 2, 1"""

FUNNEL_REPORT_SQL = _with(EXP, EVENTS, COHORT) + f"""SELECT user_group, total_users, total_views, total_carts, total_orders,
       {_round2('rev')} AS total_revenue,
       {_round2(_div('total_carts', 'total_views') + ' * 100')} AS view_to_cart_cr,
       {_round2(_div('total_orders', 'total_carts') + ' * 100')} AS cart_to_purchase_cr,
       {_round2(_div('total_orders', 'total_users') + ' * 100')} AS cr,
       {_round2(_div('rev', 'total_orders'))} AS aov,
       {_round2(_div('rev', 'total_users'))} AS arpu
FROM (SELECT user_group, count(DISTINCT user_pseudo_id) AS total_users,
             CAST(sum(user_item_views) AS BIGINT) AS total_views, CAST(sum(user_carts) AS BIGINT) AS total_carts,
             CAST(sum(user_orders) AS BIGINT) AS total_orders, {_money('user_revenue')} AS rev
      FROM ub GROUP BY user_group)"""

REVENUE_METRICS_SQL = _with(EXP, EVENTS, COHORT) + f"""SELECT user_group,
       {_round2(_div('total_orders', 'total_users') + ' * 100')} AS cr,
       {_round2(_div(_round2('rev'), 'total_users'))} AS arpu,
       total_users, total_orders,
       {_round2('rev')} AS total_revenue,
       {_round2(_div('rev', 'total_orders'))} AS aov
FROM (SELECT a.user_group, count(DISTINCT a.user_pseudo_id) AS total_users,
             count(DISTINCT p.transaction_id) AS total_orders, {_money('p.purchase_revenue')} AS rev
      FROM asg a LEFT JOIN (SELECT * FROM ev WHERE event_name = 'purchase') p ON a.user_pseudo_id = p.user_pseudo_id
      GROUP BY a.user_group)"""

CONVERSION_SUMMARY_SQL = _with(EXP, EVENTS, COHORT, SUMMARY) + "SELECT * FROM cs"

ITT_VS_EXPOSED_SQL = _with(EXP, EVENTS, COHORT, _summary("lfb", "itt"), _summary("exposed", "ex")) + (
    "SELECT 'itt' AS population, * FROM itt UNION ALL SELECT 'exposed' AS population, * FROM ex"
)

SRM_CHECK_SQL = _with(EXP, EVENTS, COHORT, SRM) + "SELECT * FROM srm"

CONVERSION_ZTEST_SQL = _with(EXP, EVENTS, COHORT, SUMMARY, ZTEST) + "SELECT * FROM zt"

CONVERSION_LIFT_SQL = _with(EXP, EVENTS, COHORT, SUMMARY, ZTEST) + "SELECT * FROM lift"

EXPERIMENT_VERDICT_SQL = _with(EXP, EVENTS, COHORT, SUMMARY, ZTEST, SRM) + """SELECT g.user_group,
       CAST(coalesce(cs.total_users, 0) AS BIGINT) AS total_users,
       CAST(coalesce(cs.converted_users, 0) AS BIGINT) AS converted_users,
       cs.conversion_rate, zt.z, zt.p_value, zt.significant, lift.absolute_change, lift.relative_change,
       srm.p_value AS srm_p_value, srm.mismatch AS srm_mismatch
FROM (SELECT control_group AS user_group, 0 AS pos FROM exp UNION ALL SELECT treatment_group, 1 FROM exp) g
LEFT JOIN cs ON cs.user_group = g.user_group
CROSS JOIN zt CROSS JOIN lift
CROSS JOIN (SELECT * FROM srm WHERE stage = 'after') srm
ORDER BY g.pos"""

NORMALIZED_PARTICIPANT_FACTS_SQL = _with(EXP, EVENTS, PARSED, COHORT, FACTS) + "SELECT * FROM nf"

LEAK_FREE_FACTS_SQL = _with(EXP, EVENTS, PARSED, COHORT, FACTS) + "SELECT * FROM lff"

RESOLVE_SESSION_ORDERS_SQL = _with(EXP, EVENTS, PARSED, COHORT, FACTS) + "SELECT * FROM rso"

CLEAN_TRANSACTIONS_SQL = _with(EXP, EVENTS, PARSED, COHORT, FACTS) + "SELECT * FROM clean"

DUPLICATE_TRANSACTIONS_SQL = _with(EXP, EVENTS, PARSED, COHORT, FACTS) + f"""SELECT {_FACT_COLS} FROM (
  SELECT *, count(*) OVER (PARTITION BY transaction_id) AS k FROM nf WHERE transaction_id IS NOT NULL)
WHERE k >= 2 ORDER BY transaction_id"""

DUPLICATE_USERS_SQL = _with(EXP, EVENTS, PARSED, COHORT, FACTS) + f"""SELECT {_FACT_COLS} FROM (
  SELECT *, count(*) OVER (PARTITION BY user_pseudo_id) AS k FROM clean WHERE user_pseudo_id IS NOT NULL)
WHERE k >= 2 ORDER BY user_pseudo_id"""

DUPLICATE_USER_STATUSES_SQL = _with(EXP, EVENTS, PARSED, COHORT, FACTS) + """SELECT order_status, count(*) AS rows
FROM (SELECT *, count(*) OVER (PARTITION BY user_pseudo_id) AS k FROM lff WHERE user_pseudo_id IS NOT NULL)
WHERE k >= 2 GROUP BY order_status ORDER BY rows DESC"""


CANCELLATION_GUARDRAIL_SQL = _with(EXP, EVENTS, PARSED, COHORT, FACTS).rstrip() + f""",
zc AS (
  SELECT count(DISTINCT CASE WHEN l.user_group = exp.control_group THEN l.crm_order_id END) AS control_users,
         count(DISTINCT CASE WHEN l.user_group = exp.control_group AND l.order_status = 'canceled'
                             THEN l.crm_order_id END) AS control_converted,
         count(DISTINCT CASE WHEN l.user_group = exp.treatment_group THEN l.crm_order_id END) AS treatment_users,
         count(DISTINCT CASE WHEN l.user_group = exp.treatment_group AND l.order_status = 'canceled'
                             THEN l.crm_order_id END) AS treatment_converted,
         any_value(exp.alpha) AS alpha
  FROM exp LEFT JOIN lff l ON l.crm_order_id IS NOT NULL),
zp AS (
  SELECT *, CAST(control_converted AS DOUBLE) / NULLIF(control_users, 0) AS p1,
         CAST(treatment_converted AS DOUBLE) / NULLIF(treatment_users, 0) AS p2,
         CAST(control_converted + treatment_converted AS DOUBLE) / NULLIF(control_users + treatment_users, 0) AS pooled
  FROM zc),
zz AS (SELECT *, {_Z} AS z FROM zp)
SELECT control_users AS control_orders, control_converted AS control_cancelled,
       treatment_users AS treatment_orders, treatment_converted AS treatment_cancelled,
       p1 AS control_rate, p2 AS treatment_rate, p2 - p1 AS absolute_change,
       (p2 - p1) / NULLIF(p1, 0) AS relative_change, z,
       {_erfc('abs(z) / sqrt(2.0)')} AS p_value,
       {_erfc('abs(z) / sqrt(2.0)')} < alpha AS significant
FROM zz"""

def _surplus(source: str, name: str) -> str:
    return (
        f"SELECT '{name}' AS dataset, count(*) AS rows, count(DISTINCT coalesce(user_pseudo_id, chr(0) || 'null')) "
        f"AS distinct_users, count(*) - count(DISTINCT coalesce(user_pseudo_id, chr(0) || 'null')) AS surplus FROM {source}"
    )


DUPLICATE_SURPLUS_SQL = _with(EXP, EVENTS, PARSED, COHORT, FACTS) + (
    f"{_surplus('lfb', 'behavior')} UNION ALL {_surplus('lff', 'facts')} UNION ALL {_surplus('clean', 'clean')}"
)

ORDER_COUNT_CHECK_SQL = _with(EXP, EVENTS, PARSED, COHORT, FACTS) + """SELECT e.exposed_orders, f.fact_transactions,
       f.fact_transactions - e.exposed_orders AS difference
FROM (SELECT CAST(coalesce(sum(user_orders), 0) AS BIGINT) AS exposed_orders FROM exposed) e
CROSS JOIN (SELECT count(DISTINCT transaction_id) AS fact_transactions FROM nf) f"""

COLUMN_PROFILE_SQL = _with(EXP, EVENTS, PARSED, COHORT, FACTS) + """SELECT column_name, data_type, non_null, total - non_null AS nulls
FROM (SELECT count(*) AS total,
      """ + ",\n      ".join(
    f"count({c}) AS {c}" for c in _FACT_COLS.split(", ")
) + """ FROM pf) t
UNPIVOT (non_null FOR column_name IN (""" + ", ".join(_FACT_COLS.split(", ")) + """))
JOIN (VALUES """ + ", ".join(
    f"('{c}', '{t}')"
    for c, t in zip(
        _FACT_COLS.split(", "),
        ["string", "timestamp", "timestamp", "string", "string", "bigint", "string", "string", "string",
         "string", "timestamp_ntz", "double", "double", "double", "string", "string", "bigint", "string",
         "string", "timestamp", "double", "string"],
    )
) + """) types(name, data_type) ON types.name = column_name"""

CITY_VALUE_COUNTS_SQL = _with(EXP, EVENTS) + f"""SELECT {_norm('city')} AS city, count(*) AS events,
       count(DISTINCT user_pseudo_id) AS users
FROM ev GROUP BY 1 ORDER BY events DESC"""

REVENUE_RECONCILIATION_SQL = _with(EXP, EVENTS, PARSED) + """SELECT site_order_id, crm_order_id, order_status, purchase_events,
       tracked_revenue, crm_revenue, crm_revenue - tracked_revenue AS difference,
       CASE WHEN purchase_events = 0 THEN 'untracked'
            WHEN crm_revenue IS NULL THEN 'no_crm_revenue'
            WHEN tracked_revenue IS NULL THEN 'no_revenue'
            WHEN abs(crm_revenue - tracked_revenue) < 0.005 THEN 'match'
            WHEN tracked_revenue < crm_revenue THEN 'under'
            ELSE 'over' END AS status
FROM (SELECT c.site_order_id, c.crm_order_id, c.order_status, c.revenue AS crm_revenue,
             count(e.transaction_id) AS purchase_events, max(e.purchase_revenue) AS tracked_revenue
      FROM co c LEFT JOIN (SELECT * FROM ev WHERE event_name = 'purchase') e ON e.transaction_id = c.site_order_id
      WHERE c.site_order_id IS NOT NULL
      GROUP BY c.site_order_id, c.crm_order_id, c.order_status, c.revenue)"""

_TTEST_MOMENTS = """m AS (
  SELECT count(CASE WHEN user_group = exp.control_group THEN user_revenue END) AS cn,
         count(CASE WHEN user_group = exp.treatment_group THEN user_revenue END) AS tn,
         avg(CASE WHEN user_group = exp.control_group THEN user_revenue END) AS cm,
         avg(CASE WHEN user_group = exp.treatment_group THEN user_revenue END) AS tm,
         var_samp(CASE WHEN user_group = exp.control_group THEN user_revenue END) AS cv,
         var_samp(CASE WHEN user_group = exp.treatment_group THEN user_revenue END) AS tv,
         any_value(exp.alpha) AS alpha
  FROM exp LEFT JOIN exposed ON true),
s AS (SELECT *, tm - cm AS diff, sqrt(cv / cn + tv / tn) AS se,
             cn >= 2 AND tn >= 2 AND sqrt(cv / cn + tv / tn) > 0 AS ok FROM m),
t AS (SELECT *, CASE WHEN ok THEN diff / se END AS t_stat FROM s)"""

# Standard normal quantile at 0.975, for the 95% interval at alpha 0.05.
Z_975 = 1.959963984540054

REVENUE_TTEST_SQL = _with(EXP, EVENTS, COHORT, _TTEST_MOMENTS) + f"""SELECT cn AS control_users, tn AS treatment_users,
       cm AS control_mean, tm AS treatment_mean, diff, se, t_stat,
       {_erfc('abs(t_stat) / sqrt(2.0)')} AS p_value,
       {_erfc('abs(t_stat) / sqrt(2.0)')} < alpha AS significant,
       CASE WHEN ok THEN diff - {Z_975} * se END AS ci_low,
       CASE WHEN ok THEN diff + {Z_975} * se END AS ci_high
FROM t"""

PROFIT_TTEST_SQL = _with(
    EXP, EVENTS, PARSED, COHORT, FACTS,
    """po AS (
  SELECT user_pseudo_id, user_group, crm_order_id, max(CAST(profit_margin AS DECIMAL(28,6))) AS margin
  FROM nf WHERE crm_order_id IS NOT NULL GROUP BY 1, 2, 3),
pu AS (SELECT user_pseudo_id, user_group, CAST(sum(margin) AS DOUBLE) AS profit FROM po GROUP BY 1, 2),
xp AS (
  SELECT x.user_group, coalesce(pu.profit, 0.0) AS user_profit
  FROM exposed x LEFT JOIN pu ON pu.user_pseudo_id = x.user_pseudo_id AND pu.user_group = x.user_group)""",
    _TTEST_MOMENTS.replace("user_revenue", "user_profit").replace("LEFT JOIN exposed ON true", "LEFT JOIN xp ON true"),
) + f"""SELECT cn AS control_users, tn AS treatment_users,
       cm AS control_mean, tm AS treatment_mean, diff, se, t_stat,
       {_erfc('abs(t_stat) / sqrt(2.0)')} AS p_value,
       {_erfc('abs(t_stat) / sqrt(2.0)')} < alpha AS significant,
       CASE WHEN ok THEN diff - {Z_975} * se END AS ci_low,
       CASE WHEN ok THEN diff + {Z_975} * se END AS ci_high
FROM t"""


RATIO_METRIC_DELTA_TEST_SQL = _with(EXP, EVENTS, COHORT, """m AS (
  SELECT *, cy / nullif(co, 0) AS cr, ty / nullif(t_o, 0) AS tr FROM (
    SELECT count(CASE WHEN user_group = exp.control_group THEN 1 END) AS cn,
           count(CASE WHEN user_group = exp.treatment_group THEN 1 END) AS tn,
           coalesce(sum(CASE WHEN user_group = exp.control_group THEN user_orders END), 0) AS co,
           coalesce(sum(CASE WHEN user_group = exp.treatment_group THEN user_orders END), 0) AS t_o,
           sum(CASE WHEN user_group = exp.control_group THEN user_revenue END) AS cy,
           sum(CASE WHEN user_group = exp.treatment_group THEN user_revenue END) AS ty,
           any_value(exp.control_group) AS c, any_value(exp.treatment_group) AS t, any_value(exp.alpha) AS alpha
    FROM exp LEFT JOIN exposed ON true)),
v AS (
  SELECT var_samp(CASE WHEN user_group = c THEN user_revenue - cr * user_orders END) AS cv,
         var_samp(CASE WHEN user_group = t THEN user_revenue - tr * user_orders END) AS tv
  FROM m LEFT JOIN exposed ON true),
s AS (SELECT *, tr - cr AS diff, sqrt(cv / (cn * pow(co / cn, 2)) + tv / (tn * pow(t_o / tn, 2))) AS se FROM m, v),
z AS (SELECT *, CASE WHEN se >= 1e-9 THEN diff / se END AS z FROM s)""") + f"""SELECT cn AS control_users, tn AS treatment_users,
       CAST(co AS BIGINT) AS control_orders, CAST(t_o AS BIGINT) AS treatment_orders,
       cr AS control_ratio, tr AS treatment_ratio, diff, se, z,
       {_erfc('abs(z) / sqrt(2.0)')} AS p_value,
       {_erfc('abs(z) / sqrt(2.0)')} < alpha AS significant,
       CASE WHEN z IS NOT NULL THEN diff - {Z_975} * se END AS ci_low,
       CASE WHEN z IS NOT NULL THEN diff + {Z_975} * se END AS ci_high
FROM z"""


# Monitoring and history reports -------------------------------------------

_LOCAL = "CAST(timezone(exp.time_zone, timezone('UTC', make_timestamp(w.event_timestamp))) AS DATE)"

ALL_EVENTS = f"""allev AS (
  SELECT w.*, {_LOCAL} AS local_date FROM web_events w CROSS JOIN exp)"""

LATE_EVENTS_SQL = _with(EXP, ALL_EVENTS) + """SELECT user_pseudo_id, event_name, make_timestamp(event_timestamp) AS event_time,
       local_date, event_date, CAST(date_diff('day', local_date, event_date) AS INTEGER) AS days_late
FROM allev WHERE event_date > local_date"""

SHARD_LATENESS_PROFILE_SQL = _with(EXP, ALL_EVENTS) + """SELECT event_date, count(*) AS rows,
       count_if(local_date = event_date) AS on_time, count_if(local_date < event_date) AS late,
       count_if(local_date > event_date) AS early,
       CAST(count_if(local_date < event_date) AS DOUBLE) / count(*) AS late_share,
       count(DISTINCT user_pseudo_id) AS distinct_users
FROM allev GROUP BY event_date"""

DEDUPE_EVENT_SHARDS_SQL = "SELECT DISTINCT * FROM web_events"

STREAM_EVENT_INGEST_SQL = "SELECT * FROM web_events"

STREAM_DAILY_EVENT_COUNTS_SQL = _with(EXP, ALL_EVENTS) + """SELECT local_date, event_name, count(*) AS events,
       count(DISTINCT user_pseudo_id) AS users
FROM allev GROUP BY local_date, event_name"""

HEAVIEST_USERS_SQL = _with(EXP, EVENTS) + """SELECT user_pseudo_id, events, active_days, groups,
       CAST(events AS DOUBLE) / (SELECT count(*) FROM ev) AS share, CAST(rnk AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (ORDER BY events DESC) AS rnk
      FROM (SELECT user_pseudo_id, count(*) AS events, count(DISTINCT event_date) AS active_days,
                   count(DISTINCT user_group) AS groups
            FROM ev GROUP BY user_pseudo_id))
WHERE rnk <= 20"""

_WINDOW_RAW = """wraw AS (
  SELECT w.*, list_filter(w.user_properties, lambda x: x.key = exp.property_key)[1].value.string_value AS user_group,
         len(list_filter(w.user_properties, lambda x: x.key = exp.property_key)) AS n_group_entries,
         list_filter(w.event_params, lambda x: x.key = 'page_location')[1].value.string_value AS page_location
  FROM web_events w CROSS JOIN exp
  WHERE w.event_date BETWEEN exp.start_date AND exp.end_date)"""

TOP_LANDING_PAGES_SQL = _with(EXP, _WINDOW_RAW) + """SELECT user_group, page_path, sessions, users, CAST(rnk AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY user_group ORDER BY sessions DESC) AS rnk
      FROM (SELECT user_group, regexp_extract(page_location, '^[^?#]*', 0) AS page_path,
                   count(*) AS sessions, count(DISTINCT user_pseudo_id) AS users
            FROM wraw WHERE event_name = 'session_start' AND user_group IS NOT NULL
            GROUP BY 1, 2))
WHERE rnk <= 10"""

CONFLICTING_GROUP_EVENTS_SQL = _with(EXP, _WINDOW_RAW) + """SELECT user_pseudo_id, event_name, make_timestamp(event_timestamp) AS event_time,
       group_values
FROM (SELECT *, list_transform(list_filter(user_properties, lambda x: x.key = exp.property_key),
                               lambda x: x.value.string_value) AS group_values
      FROM wraw CROSS JOIN exp)
WHERE len(group_values) >= 2
  AND len(list_distinct(list_transform(group_values, lambda v: coalesce('=' || v, '')))) > 1"""

GROUP_PROPERTY_COVERAGE_SQL = _with(EXP, EVENTS, COHORT, _WINDOW_RAW) + """SELECT a.user_group, w.event_name, count(*) AS events,
       count_if(w.n_group_entries > 0) AS tagged,
       CAST(count_if(w.n_group_entries > 0) AS DOUBLE) / count(*) AS tagged_share,
       count(DISTINCT w.user_pseudo_id) AS users
FROM wraw w JOIN asg a ON w.user_pseudo_id = a.user_pseudo_id
GROUP BY a.user_group, w.event_name"""

_STRIPPED_TXN = f"regexp_replace(transaction_id, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"

PURCHASE_EVENT_ANOMALIES_SQL = _with(EXP, EVENTS) + f"""SELECT user_pseudo_id, transaction_id, event_time, purchase_revenue, reason
FROM (SELECT *, CASE WHEN transaction_id IS NULL OR {_STRIPPED_TXN} = '' THEN 'missing_transaction'
                     WHEN purchase_revenue IS NULL THEN 'missing_revenue'
                     WHEN purchase_revenue <= 0 THEN 'zero_revenue'
                     WHEN rn > 1 THEN 'repeat_fire' END AS reason
      FROM (SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, transaction_id
                                         ORDER BY event_time, purchase_revenue DESC NULLS LAST) AS rn
            FROM ev WHERE event_name = 'purchase'))
WHERE reason IS NOT NULL"""

DAILY_GROUP_METRICS_SQL = _with(EXP, EVENTS, COHORT) + f"""SELECT CAST(timezone(exp.time_zone, timezone('UTC', e.event_time)) AS DATE) AS local_date,
       u.user_group,
       count(DISTINCT e.user_pseudo_id) AS active_users,
       count(DISTINCT CASE WHEN e.event_name = 'view_item' THEN e.user_pseudo_id END) AS viewers,
       count(DISTINCT CASE WHEN e.event_name = 'purchase' AND e.transaction_id IS NOT NULL THEN e.user_pseudo_id END) AS buyers,
       count(DISTINCT CASE WHEN e.event_name = 'purchase' THEN e.transaction_id END) AS orders,
       coalesce({_money("CASE WHEN e.event_name = 'purchase' THEN coalesce(e.purchase_revenue, 0) END")}, 0.0) AS revenue
FROM ev e
JOIN (SELECT DISTINCT l.user_pseudo_id, l.user_group FROM lfb l CROSS JOIN exp
      WHERE l.user_group IN (exp.control_group, exp.treatment_group)) u ON e.user_pseudo_id = u.user_pseudo_id
CROSS JOIN exp
GROUP BY 1, 2"""


REVENUE_PER_VISITOR_DAILY_SQL = _with(EXP, EVENTS, COHORT).rstrip() + f""",
ud AS (
  SELECT e.user_pseudo_id, u.user_group,
         CAST(timezone(exp.time_zone, timezone('UTC', e.event_time)) AS DATE) AS local_date,
         coalesce({_money("CASE WHEN e.event_name = 'purchase' THEN coalesce(e.purchase_revenue, 0) END")}, 0.0) AS rev
  FROM ev e
  JOIN (SELECT DISTINCT l.user_pseudo_id, l.user_group FROM lfb l CROSS JOIN exp
        WHERE l.user_group IN (exp.control_group, exp.treatment_group)) u ON e.user_pseudo_id = u.user_pseudo_id
  CROSS JOIN exp
  GROUP BY 1, 2, 3),
dy AS (
  SELECT local_date,
         count(CASE WHEN user_group = exp.control_group THEN 1 END) AS control_active_users,
         coalesce(sum(CASE WHEN user_group = exp.control_group THEN rev END), 0.0) AS control_revenue,
         count(CASE WHEN user_group = exp.treatment_group THEN 1 END) AS treatment_active_users,
         coalesce(sum(CASE WHEN user_group = exp.treatment_group THEN rev END), 0.0) AS treatment_revenue
  FROM ud CROSS JOIN exp GROUP BY local_date),
td AS (
  SELECT dy.local_date AS as_of, ud.user_pseudo_id, ud.user_group, sum(ud.rev) AS r
  FROM dy JOIN ud ON ud.local_date <= dy.local_date GROUP BY 1, 2, 3),
tm AS (
  SELECT as_of,
         count(CASE WHEN user_group = exp.control_group THEN 1 END) AS cn,
         count(CASE WHEN user_group = exp.treatment_group THEN 1 END) AS tn,
         avg(CASE WHEN user_group = exp.control_group THEN r END) AS cm,
         avg(CASE WHEN user_group = exp.treatment_group THEN r END) AS tm,
         var_samp(CASE WHEN user_group = exp.control_group THEN r END) AS cv,
         var_samp(CASE WHEN user_group = exp.treatment_group THEN r END) AS tv,
         any_value(exp.alpha) AS alpha
  FROM td CROSS JOIN exp GROUP BY as_of),
wt AS (
  SELECT *, tm - cm AS diff, sqrt(cv / NULLIF(cn, 0) + tv / NULLIF(tn, 0)) AS se FROM tm),
wz AS (
  SELECT *, cn >= 2 AND tn >= 2 AND se > 0 AS ok,
         CASE WHEN cn >= 2 AND tn >= 2 AND se > 0 THEN diff / se END AS t_stat FROM wt)
SELECT dy.local_date, dy.control_active_users, dy.control_revenue,
       dy.control_revenue / NULLIF(dy.control_active_users, 0) AS control_revenue_per_user,
       dy.treatment_active_users, dy.treatment_revenue,
       dy.treatment_revenue / NULLIF(dy.treatment_active_users, 0) AS treatment_revenue_per_user,
       wz.cn AS control_users_to_date, wz.tn AS treatment_users_to_date,
       wz.cm AS control_mean_to_date, wz.tm AS treatment_mean_to_date, wz.diff, wz.se, wz.t_stat,
       {_erfc('abs(t_stat) / sqrt(2.0)')} AS p_value,
       {_erfc('abs(t_stat) / sqrt(2.0)')} < wz.alpha AS significant,
       CASE WHEN ok THEN diff - {Z_975} * se END AS ci_low,
       CASE WHEN ok THEN diff + {Z_975} * se END AS ci_high
FROM dy JOIN wz ON wz.as_of = dy.local_date"""

def _first(col: str, expr: str) -> str:
    return (
        f"first_value({expr}) OVER (PARTITION BY user_pseudo_id ORDER BY event_time, {expr} NULLS FIRST "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS {col}"
    )


_SEGMENT_ROWS = f"""fr AS (
  SELECT DISTINCT user_pseudo_id, {_first('category', 'category')}, {_first('source_medium', 'source_medium')},
         {_first('city', _norm('city'))}
  FROM ev),
su AS (
  SELECT x.user_pseudo_id, x.user_group, x.user_orders, fr.category, fr.source_medium, fr.city
  FROM exposed x JOIN fr ON x.user_pseudo_id = fr.user_pseudo_id CROSS JOIN exp
  WHERE x.user_group IN (exp.control_group, exp.treatment_group)),
st AS (
  SELECT 'category' AS dimension, category AS segment, user_group, user_pseudo_id, user_orders FROM su
  UNION ALL SELECT 'source_medium', source_medium, user_group, user_pseudo_id, user_orders FROM su
  UNION ALL SELECT 'city', city, user_group, user_pseudo_id, user_orders FROM su),
sc AS (
  SELECT dimension, segment, user_group, count(DISTINCT user_pseudo_id) AS users,
         count(DISTINCT CASE WHEN user_orders > 0 THEN user_pseudo_id END) AS converted_users
  FROM st GROUP BY 1, 2, 3)"""

SEGMENT_CONVERSION_SQL = _with(EXP, EVENTS, COHORT).rstrip() + ",\n" + _SEGMENT_ROWS + """
SELECT dimension, segment, user_group, users, converted_users,
       CAST(converted_users AS DOUBLE) / users AS conversion_rate
FROM sc"""

UPLIFT_BY_SEGMENT_SQL = _with(EXP, EVENTS, COHORT).rstrip() + ",\n" + _SEGMENT_ROWS + f""",
zc AS (
  SELECT dimension, segment,
         CAST(coalesce(sum(CASE WHEN user_group = exp.control_group THEN users END), 0) AS BIGINT) AS control_users,
         CAST(coalesce(sum(CASE WHEN user_group = exp.control_group THEN converted_users END), 0) AS BIGINT)
           AS control_converted,
         CAST(coalesce(sum(CASE WHEN user_group = exp.treatment_group THEN users END), 0) AS BIGINT) AS treatment_users,
         CAST(coalesce(sum(CASE WHEN user_group = exp.treatment_group THEN converted_users END), 0) AS BIGINT)
           AS treatment_converted,
         any_value(exp.alpha) AS alpha
  FROM sc CROSS JOIN exp GROUP BY dimension, segment),
zp AS (
  SELECT *, CAST(control_converted AS DOUBLE) / NULLIF(control_users, 0) AS p1,
         CAST(treatment_converted AS DOUBLE) / NULLIF(treatment_users, 0) AS p2,
         CAST(control_converted + treatment_converted AS DOUBLE) / NULLIF(control_users + treatment_users, 0) AS pooled
  FROM zc),
zz AS (SELECT *, {_Z} AS z FROM zp)
SELECT dimension, segment, control_users, control_converted, treatment_users, treatment_converted,
       p1 AS control_rate, p2 AS treatment_rate, p2 - p1 AS absolute_change,
       (p2 - p1) / NULLIF(p1, 0) AS relative_change, z,
       {_erfc('abs(z) / sqrt(2.0)')} AS p_value,
       {_erfc('abs(z) / sqrt(2.0)')} < alpha AS significant
FROM zz"""

DAILY_SRM_SQL = _with(EXP, EVENTS, COHORT).rstrip() + f""",
fd AS (
  SELECT CAST(timezone(exp.time_zone, timezone('UTC', f.t)) AS DATE) AS first_date, l.user_group, l.user_pseudo_id,
         exp.control_group, exp.treatment_group, exp.control_share AS s, exp.alpha
  FROM lfb l JOIN (SELECT user_pseudo_id, min(event_time) AS t FROM ev GROUP BY 1) f ON l.user_pseudo_id = f.user_pseudo_id
  CROSS JOIN exp
  WHERE l.user_group IN (exp.control_group, exp.treatment_group)),
dn AS (
  SELECT first_date, count(DISTINCT CASE WHEN user_group = control_group THEN user_pseudo_id END) AS c,
         count(DISTINCT CASE WHEN user_group = treatment_group THEN user_pseudo_id END) AS t,
         any_value(s) AS s, any_value(alpha) AS alpha
  FROM fd GROUP BY first_date),
dc AS (
  SELECT *, CASE WHEN c + t > 0 THEN pow(c - (c + t) * s, 2) / ((c + t) * s)
                                   + pow(t - (c + t) * (1 - s), 2) / ((c + t) * (1 - s)) END AS chi_square
  FROM dn)
SELECT first_date, c AS control_users, t AS treatment_users, chi_square,
       {_erfc('sqrt(chi_square / 2)')} AS p_value, {_erfc('sqrt(chi_square / 2)')} < alpha AS mismatch
FROM dc"""

MDE_POWER_SQL = _with(EXP, EVENTS, COHORT, SUMMARY, ZTEST).rstrip() + f""",
mk AS (
  SELECT *, p1 AS p, p1 IS NOT NULL AND p1 > 0 AND p1 < 1 AND control_users > 0 AND treatment_users > 0 AS ok,
         sqrt(p1 * (1 - p1) * (1.0 / NULLIF(control_users, 0) + 1.0 / NULLIF(treatment_users, 0))) AS se0
  FROM zp)
SELECT CASE WHEN ok THEN p END AS control_rate, control_users, treatment_users,
       CASE WHEN ok THEN ({Z_975} + 0.841621) * se0 END AS mde_absolute,
       CASE WHEN ok THEN ({Z_975} + 0.841621) * se0 / p END AS mde_relative,
       CASE WHEN ok THEN 1 - {_erfc(f'(abs(p2 - p) / se0 - {Z_975}) / sqrt(2.0)')} / 2 END AS achieved_power
FROM mk"""

CUPED_REVENUE_SQL = _with(EXP, EVENTS, COHORT).rstrip() + f""",
pre AS (
  SELECT w.user_pseudo_id,
         CAST(sum(CAST(coalesce(w.ecommerce.purchase_revenue, 0) AS DECIMAL(28,6))) AS DOUBLE) AS x
  FROM web_events w CROSS JOIN exp
  WHERE w.event_name = 'purchase' AND w.event_date BETWEEN exp.start_date - 7 AND exp.start_date - 1
  GROUP BY 1),
cu AS (
  SELECT e.user_group, e.user_revenue AS y, coalesce(pre.x, 0.0) AS x
  FROM exposed e LEFT JOIN pre ON e.user_pseudo_id = pre.user_pseudo_id CROSS JOIN exp
  WHERE e.user_group IN (exp.control_group, exp.treatment_group)),
th AS (SELECT coalesce(CASE WHEN var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END, 0.0) AS theta,
              avg(x) AS mx FROM cu),
adj AS (SELECT cu.*, th.theta, cu.y - th.theta * (cu.x - th.mx) AS ya FROM cu CROSS JOIN th),
pg AS (SELECT user_group, count(*) AS users, avg(y) AS mean_revenue, var_samp(y) AS var_revenue,
              avg(ya) AS mean_adjusted, var_samp(ya) AS var_adjusted, any_value(theta) AS theta
       FROM adj GROUP BY user_group)
SELECT pg.*, (SELECT max(CASE WHEN user_group = exp.treatment_group THEN mean_adjusted END)
                   - max(CASE WHEN user_group = exp.control_group THEN mean_adjusted END) FROM pg CROSS JOIN exp) AS diff_adjusted
FROM pg"""

# Whole-store history ------------------------------------------------------

PULL_DAYS = "pull_days AS (SELECT DISTINCT CAST(pulled_at AS DATE) AS d FROM crm_daily_pull)"

MERGED_STORE = f"""{PULL_DAYS},
store AS (
  SELECT raw_content, updated_at, sync_date FROM crm_order_versions WHERE sync_date NOT IN (SELECT d FROM pull_days)
  UNION ALL
  SELECT DISTINCT raw_content, pulled_at, CAST(pulled_at AS DATE) FROM crm_daily_pull)"""

SYNC_ORDERS_SQL = _with(MERGED_STORE) + "SELECT * FROM store"

_ID_TEXT = "json_extract_string(doc, '$.id')"


def _typed(source: str) -> str:
    return f"""tdocs AS (
  SELECT raw_content, updated_at,
         CASE WHEN json_valid(raw_content) AND json_type(raw_content) = 'OBJECT' THEN CAST(raw_content AS JSON) END AS doc
  FROM {source}),
typed AS (
  SELECT raw_content, updated_at,
         CASE WHEN regexp_full_match({_ID_TEXT}, '-?[0-9]+') THEN CAST({_ID_TEXT} AS BIGINT) END AS crm_order_id,
         {_text('$.source_uuid')} AS site_order_id,
         {_text('$.status.name')} AS order_status,
         timezone('UTC', {_CREATED_UTC}) AS created_at,
         TRY_CAST(json_extract_string(doc, '$.grand_total') AS DOUBLE) AS revenue,
         {_text('$.shipping.delivery_service.source_name')} AS delivery_service,
         {_text('$.buyer.phone')} AS phone
  FROM tdocs WHERE doc IS NOT NULL),
vers AS (SELECT * FROM typed WHERE crm_order_id IS NOT NULL),
snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crm_order_id ORDER BY updated_at DESC, raw_content DESC) AS rn,
                        count(*) OVER (PARTITION BY crm_order_id) AS version_count
                 FROM vers) WHERE rn = 1),
dedup AS (
  SELECT crm_order_id, updated_at, order_status FROM (
    SELECT *, row_number() OVER (PARTITION BY crm_order_id, updated_at ORDER BY raw_content DESC) AS rn FROM vers)
  WHERE rn = 1),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(order_status) OVER w IS NOT DISTINCT FROM order_status
                 THEN 0 ELSE 1 END AS new_run
  FROM dedup WINDOW w AS (PARTITION BY crm_order_id ORDER BY updated_at)),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY crm_order_id ORDER BY updated_at ROWS UNBOUNDED PRECEDING) AS run FROM marked),
hist AS (
  SELECT crm_order_id, run, any_value(order_status) AS order_status, min(updated_at) AS valid_from, count(*) AS versions
  FROM runs GROUP BY crm_order_id, run),
hist2 AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY crm_order_id ORDER BY valid_from) AS valid_to,
         lag(order_status) OVER (PARTITION BY crm_order_id ORDER BY valid_from) AS prev_status,
         lag(valid_from) OVER (PARTITION BY crm_order_id ORDER BY valid_from) AS prev_from
  FROM hist)"""


_ALL_VERSIONS = """allv AS (
  SELECT raw_content, updated_at FROM crm_order_versions
  UNION ALL SELECT raw_content, pulled_at FROM crm_daily_pull)"""

ORDER_SNAPSHOT_SQL = _with(_ALL_VERSIONS, _typed("allv")) + """SELECT crm_order_id, site_order_id, order_status, created_at, revenue,
       updated_at, version_count
FROM snap"""

ORDER_STATUS_HISTORY_SQL = _with(_ALL_VERSIONS, _typed("allv")) + """SELECT crm_order_id, order_status, valid_from, valid_to,
       valid_to IS NULL AS is_current, versions
FROM hist2"""

ORDER_STATUS_TRANSITIONS_SQL = _with(_ALL_VERSIONS, _typed("allv")) + """SELECT CASE WHEN run > 1 THEN prev_status END AS from_status,
       order_status AS to_status, count(DISTINCT crm_order_id) AS orders, count(*) AS transitions,
       median(CASE WHEN run > 1 THEN (epoch_us(valid_from) - epoch_us(prev_from)) / 3600000000.0 END) AS median_hours
FROM hist2 GROUP BY 1, 2"""

ORDER_SYNC_AUDIT_SQL = _with(MERGED_STORE, _typed("store")).rstrip() + """,
sd AS (
  SELECT s.sync_date, count(*) AS versions,
         count_if(NOT coalesce(json_valid(s.raw_content) AND json_type(s.raw_content) = 'OBJECT'
                               AND regexp_full_match(json_extract_string(s.raw_content, '$.id'), '-?[0-9]+'), false)) AS invalid,
         count(DISTINCT CASE WHEN json_valid(s.raw_content) AND json_type(s.raw_content) = 'OBJECT'
                              AND regexp_full_match(json_extract_string(s.raw_content, '$.id'), '-?[0-9]+')
                             THEN CAST(json_extract_string(s.raw_content, '$.id') AS BIGINT) END) AS orders
  FROM store s GROUP BY s.sync_date),
nw AS (SELECT CAST(min(updated_at) AS DATE) AS d, crm_order_id FROM vers GROUP BY crm_order_id),
ch AS (SELECT CAST(valid_from AS DATE) AS d, count(*) AS n FROM hist2 WHERE run > 1 GROUP BY 1)
SELECT sd.sync_date, sd.versions, sd.invalid, sd.orders,
       CAST(coalesce((SELECT count(*) FROM nw WHERE nw.d = sd.sync_date), 0) AS BIGINT) AS new_orders,
       CAST(coalesce((SELECT n FROM ch WHERE ch.d = sd.sync_date), 0) AS BIGINT) AS status_changes
FROM sd"""

DELIVERY_SERVICE_PERFORMANCE_SQL = _with(_ALL_VERSIONS, _typed("allv")).rstrip() + """,
rc AS (
  SELECT crm_order_id, min(valid_from) AS received_at FROM hist2 WHERE order_status = 'ПОЛУЧЕН' GROUP BY 1)
SELECT s.delivery_service, count(*) AS orders,
       count_if(s.order_status = 'ПОЛУЧЕН') AS received,
       count_if(s.order_status = 'canceled') AS cancelled,
       CAST(count_if(s.order_status = 'ПОЛУЧЕН') AS DOUBLE) / count(*) AS received_share,
       CAST(count_if(s.order_status = 'canceled') AS DOUBLE) / count(*) AS cancelled_share,
       median(CASE WHEN s.order_status = 'ПОЛУЧЕН' AND s.created_at IS NOT NULL
                   THEN (epoch_us(rc.received_at) - epoch_us(s.created_at)) / 86400000000.0 END) AS median_days_to_receipt
FROM snap s LEFT JOIN rc ON rc.crm_order_id = s.crm_order_id
GROUP BY s.delivery_service"""

_PHONE = f"regexp_replace(phone, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"

# Components by brute-force reachability: cookie pairs that share a phone,
# closed transitively by a recursive union (fine for sample tables only).
_PHONE_EDGES = f"""ph AS (
  SELECT site_order_id, {_PHONE} AS phone FROM snap WHERE site_order_id IS NOT NULL),
ed AS (
  SELECT DISTINCT w.user_pseudo_id, ph.phone
  FROM web_events w JOIN ph ON w.ecommerce.transaction_id = ph.site_order_id
  WHERE w.event_name = 'purchase' AND w.user_pseudo_id IS NOT NULL AND ph.phone IS NOT NULL AND ph.phone <> ''),
cc AS (SELECT DISTINCT a.user_pseudo_id AS c1, b.user_pseudo_id AS c2 FROM ed a JOIN ed b ON a.phone = b.phone),
reach(c, r) AS (
  SELECT DISTINCT user_pseudo_id, user_pseudo_id FROM ed
  UNION SELECT reach.c, cc.c2 FROM reach JOIN cc ON cc.c1 = reach.r),
person AS (SELECT c AS user_pseudo_id, min(r) AS person_id FROM reach GROUP BY c),
sizes AS (
  SELECT p.person_id, count(DISTINCT p.user_pseudo_id) AS cookies, count(DISTINCT ed.phone) AS phones
  FROM person p JOIN ed ON ed.user_pseudo_id = p.user_pseudo_id GROUP BY p.person_id),
ic AS (
  SELECT p.user_pseudo_id, p.person_id, s.cookies, s.phones FROM person p JOIN sizes s ON s.person_id = p.person_id)"""

IDENTITY_COMPONENTS_SQL = "WITH RECURSIVE " + _with(_ALL_VERSIONS, _typed("allv"), _PHONE_EDGES)[len("WITH "):] + (
    "SELECT * FROM ic")

CROSS_DEVICE_LEAKS_SQL = "WITH RECURSIVE " + _with(
    EXP, EVENTS, COHORT, _ALL_VERSIONS, _typed("allv"), _PHONE_EDGES
)[len("WITH "):].rstrip() + """,
g AS (
  SELECT a.user_pseudo_id, a.user_group FROM asg a CROSS JOIN exp
  WHERE a.user_group IN (exp.control_group, exp.treatment_group)),
cb AS (SELECT user_pseudo_id, count(DISTINCT user_group) > 1 AS in_both FROM g GROUP BY 1)
SELECT ic.person_id, any_value(ic.cookies) AS cookies,
       count(DISTINCT CASE WHEN g.user_group = exp.control_group THEN g.user_pseudo_id END) AS control_cookies,
       count(DISTINCT CASE WHEN g.user_group = exp.treatment_group THEN g.user_pseudo_id END) AS treatment_cookies,
       bool_or(cb.in_both) AS cookie_level_leak
FROM ic JOIN g ON g.user_pseudo_id = ic.user_pseudo_id JOIN cb ON cb.user_pseudo_id = ic.user_pseudo_id
CROSS JOIN exp
GROUP BY ic.person_id
HAVING count(DISTINCT CASE WHEN g.user_group = exp.control_group THEN g.user_pseudo_id END) > 0
   AND count(DISTINCT CASE WHEN g.user_group = exp.treatment_group THEN g.user_pseudo_id END) > 0"""

CUSTOMER_ORDER_HISTORY_SQL = _with(_ALL_VERSIONS, _typed("allv")) + f"""SELECT p AS phone, count(DISTINCT crm_order_id) AS orders,
       count(DISTINCT CASE WHEN order_status = 'ПОЛУЧЕН' THEN crm_order_id END) AS received_orders,
       count(DISTINCT CASE WHEN order_status = 'canceled' THEN crm_order_id END) AS cancelled_orders,
       coalesce({_money("CASE WHEN order_status = 'ПОЛУЧЕН' THEN coalesce(revenue, 0) END")}, 0.0) AS received_revenue,
       count(DISTINCT site_order_id) AS site_orders, min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM (SELECT *, {_PHONE} AS p FROM snap) WHERE p IS NOT NULL AND p <> ''
GROUP BY p"""

SESSIONIZE_BY_INACTIVITY_SQL = _with(EXP).rstrip() + """,
sw AS (
  SELECT w.user_pseudo_id, w.event_timestamp AS ts, w.event_name, w.ecommerce.transaction_id AS transaction_id
  FROM web_events w CROSS JOIN exp WHERE w.event_date BETWEEN exp.start_date AND exp.end_date),
sm AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000000 THEN 1 ELSE 0 END AS s
  FROM sw WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY ts)),
si AS (SELECT *, sum(s) OVER (PARTITION BY user_pseudo_id ORDER BY ts, s DESC ROWS UNBOUNDED PRECEDING) AS session_index FROM sm)
SELECT user_pseudo_id, CAST(session_index AS BIGINT) AS session_index, make_timestamp(min(ts)) AS session_start,
       make_timestamp(max(ts)) AS session_end, count(*) AS events,
       count(DISTINCT CASE WHEN event_name = 'purchase' THEN transaction_id END) AS purchases
FROM si GROUP BY user_pseudo_id, session_index"""

EXPERIMENT_OVERLAP_SQL = """WITH e AS (SELECT * FROM experiments),
ea AS (
  SELECT DISTINCT e.experiment_key, w.user_pseudo_id,
         list_filter(w.user_properties, lambda x: x.key = e.property_key)[1].value.string_value AS g,
         e.control_group, e.treatment_group
  FROM web_events w JOIN e ON w.event_date BETWEEN e.start_date AND e.end_date
  WHERE w.user_pseudo_id IS NOT NULL),
grp AS (
  SELECT experiment_key, user_pseudo_id, CASE WHEN count(DISTINCT g) > 1 THEN 'both' ELSE max(g) END AS grp
  FROM ea WHERE g IN (control_group, treatment_group) GROUP BY 1, 2),
pairs AS (SELECT a.experiment_key AS ka, b.experiment_key AS kb FROM e a JOIN e b ON a.experiment_key < b.experiment_key),
u AS (SELECT DISTINCT p.ka, p.kb, g.user_pseudo_id FROM pairs p JOIN grp g ON g.experiment_key IN (p.ka, p.kb))
SELECT u.ka AS experiment_a, ga.grp AS group_a, u.kb AS experiment_b, gb.grp AS group_b,
       count(DISTINCT u.user_pseudo_id) AS users
FROM u
LEFT JOIN grp ga ON ga.experiment_key = u.ka AND ga.user_pseudo_id = u.user_pseudo_id
LEFT JOIN grp gb ON gb.experiment_key = u.kb AND gb.user_pseudo_id = u.user_pseudo_id
GROUP BY 1, 2, 3, 4"""

CUMULATIVE_ZTEST_SQL = _with(EXP, EVENTS).rstrip() + f""",
days AS (
  SELECT CAST(unnest(generate_series(exp.start_date, exp.end_date, INTERVAL 1 DAY)) AS DATE) AS d FROM exp),
evd AS (SELECT days.d, ev.* FROM ev JOIN days ON ev.event_date <= days.d),
dasg AS (SELECT DISTINCT d, user_pseudo_id, user_group FROM evd WHERE user_group IS NOT NULL),
dtot AS (
  SELECT d, user_pseudo_id, count_if(event_name = 'view_item') AS v,
         count(DISTINCT CASE WHEN event_name = 'purchase' THEN transaction_id END) AS o
  FROM evd GROUP BY 1, 2),
dub AS (
  SELECT a.d, a.user_group, a.user_pseudo_id, coalesce(t.v, 0) AS v, coalesce(t.o, 0) AS o
  FROM dasg a LEFT JOIN dtot t ON a.d = t.d AND a.user_pseudo_id = t.user_pseudo_id),
dleak AS (
  SELECT d, user_pseudo_id FROM dasg CROSS JOIN exp
  WHERE user_group IN (exp.control_group, exp.treatment_group)
  GROUP BY 1, 2 HAVING count(DISTINCT user_group) = 2),
dex AS (
  SELECT * FROM dub
  WHERE v > 0 AND (user_pseudo_id IS NULL OR NOT EXISTS (
    SELECT 1 FROM dleak l WHERE l.d = dub.d AND l.user_pseudo_id = dub.user_pseudo_id))),
dcnt AS (
  SELECT days.d,
         count(DISTINCT CASE WHEN dex.user_group = exp.control_group THEN dex.user_pseudo_id END) AS control_users,
         count(DISTINCT CASE WHEN dex.user_group = exp.control_group AND dex.o > 0 THEN dex.user_pseudo_id END) AS control_converted,
         count(DISTINCT CASE WHEN dex.user_group = exp.treatment_group THEN dex.user_pseudo_id END) AS treatment_users,
         count(DISTINCT CASE WHEN dex.user_group = exp.treatment_group AND dex.o > 0 THEN dex.user_pseudo_id END) AS treatment_converted,
         any_value(exp.alpha) AS alpha
  FROM days CROSS JOIN exp LEFT JOIN dex ON dex.d = days.d
  GROUP BY days.d),
dzp AS (
  SELECT *, CAST(control_converted AS DOUBLE) / NULLIF(control_users, 0) AS p1,
         CAST(treatment_converted AS DOUBLE) / NULLIF(treatment_users, 0) AS p2,
         CAST(control_converted + treatment_converted AS DOUBLE) / NULLIF(control_users + treatment_users, 0) AS pooled
  FROM dcnt),
dzz AS (SELECT *, {_Z} AS z FROM dzp)
SELECT d AS as_of_date, control_users, control_converted, treatment_users, treatment_converted, z,
       {_erfc('abs(z) / sqrt(2.0)')} AS p_value, {_erfc('abs(z) / sqrt(2.0)')} < alpha AS significant
FROM dzz"""

# Mixture SPRT over the running counts; 0.0001 is the squared mixture
# standard deviation (0.01) of the Spark job's default.
SEQUENTIAL_ZTEST_SQL = f"""WITH cz AS ({CUMULATIVE_ZTEST_SQL}),
""" + EXP + """,
sv AS (
  SELECT *, CAST(control_converted AS DOUBLE) / NULLIF(control_users, 0) AS p1,
         CAST(treatment_converted AS DOUBLE) / NULLIF(treatment_users, 0) AS p2
  FROM cz),
sw AS (SELECT *, p2 - p1 AS absolute_change,
              p1 * (1 - p1) / NULLIF(control_users, 0) + p2 * (1 - p2) / NULLIF(treatment_users, 0) AS variance
       FROM sv),
sl AS (
  SELECT *, CASE WHEN control_users > 0 AND treatment_users > 0 AND variance > 0 THEN
           0.5 * ln(variance / (variance + 0.0001))
           + 0.0001 * absolute_change * absolute_change / (2 * variance * (variance + 0.0001)) END AS log_likelihood_ratio
  FROM sw)
SELECT as_of_date, control_users, control_converted, treatment_users, treatment_converted,
       absolute_change, variance, log_likelihood_ratio,
       coalesce(min(exp(least(0.0, -log_likelihood_ratio))) OVER (ORDER BY as_of_date ROWS UNBOUNDED PRECEDING), 1.0)
         AS always_valid_p,
       coalesce(min(exp(least(0.0, -log_likelihood_ratio))) OVER (ORDER BY as_of_date ROWS UNBOUNDED PRECEDING), 1.0)
         < (SELECT alpha FROM exp) AS significant
FROM sl"""

# Users per group for 80% power against a 10% relative change of the control
# rate; 0.8416212335729143 is the standard normal quantile at 0.8.
SAMPLE_SIZE_FORECAST_SQL = f"""WITH cz AS ({CUMULATIVE_ZTEST_SQL}),
""" + EXP + f""",
fr AS (
  SELECT cz.*, CAST(control_converted AS DOUBLE) / NULLIF(control_users, 0) AS p,
         CAST(control_converted AS DOUBLE) / NULLIF(control_users, 0) * 1.1 AS q,
         date_diff('day', exp.start_date, as_of_date) + 1 AS days_run
  FROM cz CROSS JOIN exp),
rq AS (
  SELECT *, CASE WHEN p > 0 AND q < 1 THEN CAST(ceil(pow({Z_975} + 0.8416212335729143, 2)
                   * (p * (1 - p) + q * (1 - q)) / ((q - p) * (q - p))) AS BIGINT) END AS required_per_group
  FROM fr),
nd AS (
  SELECT *, greatest(0, required_per_group - control_users) AS c_need,
         greatest(0, required_per_group - treatment_users) AS t_need FROM rq),
dl AS (
  SELECT *, CASE WHEN required_per_group IS NOT NULL AND control_users > 0 AND treatment_users > 0 THEN
           CAST(ceil(greatest(c_need / (control_users / days_run), t_need / (treatment_users / days_run))) AS INTEGER)
         END AS days_to_go
  FROM nd)
SELECT as_of_date, control_users, treatment_users, p AS control_rate, required_per_group,
       c_need AS control_still_needed, t_need AS treatment_still_needed, days_to_go,
       CAST(as_of_date + days_to_go AS DATE) AS forecast_end_date
FROM dl"""
