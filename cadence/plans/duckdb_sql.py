"""The queries restated as DuckDB SQL over the raw tables (registered as views under
their names), used to test the Spark plans.

The SQL follows each query's definition in its plainest form: windows for top-1
picks, the three literal joins of VIN attribution, invoice periods expanded day by
day, calendars joined with contracts. The Spark plans replace several of these with
aggregate and change-based forms, so agreement checks those rewrites. Queries whose
result is an estimate, or whose output depends on the run (the full build), have no
SQL here.

DuckDB's ``\\s`` is ASCII-only, so trimming spells out the Unicode white space class,
and DuckDB's JSON functions throw on malformed text, so every JSON call is guarded.
"""

from __future__ import annotations

#: Unicode white space (the Unicode White_Space property), as an RE2 class.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_LOADED = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
_AS_OF = "DATE '2024-12-31'"
_NULL_TOKEN = "'_dbt_utils_surrogate_key_null_'"
_NUMBER = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"


def _t(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sk(*parts: str) -> str:
    inner = ", ".join(f"coalesce(CAST({p} AS VARCHAR), {_NULL_TOKEN})" for p in parts)
    return f"md5(concat_ws('-', {inner}))"


def _json_text(raw: str, key: str) -> str:
    kind = f"json_type({raw}, '$.{key}')"
    return (
        f"CASE WHEN json_valid({raw}) THEN CASE "
        f"WHEN {kind} = 'VARCHAR' THEN json_extract_string({raw}, '$.{key}') "
        f"WHEN {kind} = 'BOOLEAN' THEN json_extract_string({raw}, '$.{key}') "
        f"WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
        f"THEN regexp_extract({raw}, '\"{key}\"\\s*:\\s*{_NUMBER}', 1) END END"
    )


def _months(cycle: str, default: int) -> str:
    return f"CASE {cycle} WHEN 'monthly' THEN 1 WHEN 'quarterly' THEN 3 WHEN 'yearly' THEN 12 ELSE {default} END"


def _annual(cycle: str) -> str:
    return f"CASE WHEN lower({cycle}) IN ('annual', 'yearly') THEN 1 ELSE 12 END"


_KEYS = ("job_type", "product_type", "duration_min", "offset_type", "method", "point_type")

#: Order picking the latest version of an invoice: latest update, payment and status,
#: remaining ties broken by the other columns (silver rows, then raw feed rows).
_LATEST_SILVER_ORDER = "updated_at DESC NULLS LAST, paid_at DESC NULLS LAST, status DESC NULLS LAST, subscription_id DESC NULLS LAST, vin DESC NULLS LAST, plan DESC NULLS LAST, billing_cycle DESC NULLS LAST, amount_dkk DESC NULLS LAST, currency DESC NULLS LAST, period_start DESC NULLS LAST, period_end DESC NULLS LAST, issue_date DESC NULLS LAST, due_date DESC NULLS LAST, created_at DESC NULLS LAST, source_system DESC NULLS LAST, _month DESC NULLS LAST, _source DESC NULLS LAST, bronze_loaded_at_utc DESC NULLS LAST, loaded_at_utc DESC NULLS LAST, amount_check DESC NULLS LAST, period_check DESC NULLS LAST, valid_subscription_invoice DESC NULLS LAST"
_LATEST_RAW_ORDER = "updated_at DESC NULLS LAST, paid_at DESC NULLS LAST, status DESC NULLS LAST, subscription_id DESC NULLS LAST, vin DESC NULLS LAST, plan DESC NULLS LAST, billing_cycle DESC NULLS LAST, amount_dkk DESC NULLS LAST, currency DESC NULLS LAST, period_start DESC NULLS LAST, period_end DESC NULLS LAST, issue_date DESC NULLS LAST, due_date DESC NULLS LAST, created_at DESC NULLS LAST, source_system DESC NULLS LAST, month DESC NULLS LAST"

_CTES = {
    "lookup": f"SELECT country_code, {_t('country_name')} AS country_name FROM dim_country",
    "b_dist": f"""SELECT * EXCLUDE (snapshot_month), CAST(snapshot_month || '-01' AS DATE) AS _snapshot_month,
        {_LOADED} AS _loaded_at_utc, 'ext.distributors' AS _source FROM distributors""",
    "b_sell": f"""SELECT * EXCLUDE (month), CAST(month || '-01' AS DATE) AS _month,
        {_LOADED} AS loaded_at_utc, 'ext.sell_out' AS _source FROM sell_out""",
    "b_inv": f"""SELECT * EXCLUDE (month), CAST(month || '-01' AS DATE) AS _month,
        {_LOADED} AS _loaded_at_utc, 'ext.subscription_invoices' AS _source FROM subscription_invoices""",
    "b_evt": f"""SELECT * EXCLUDE (month), CAST(month || '-01' AS DATE) AS _month,
        {_LOADED} AS _loaded_at_utc, 'ext.subscription_events' AS _source FROM subscription_events""",
    "b_terms": f"""SELECT * EXCLUDE (month), CAST(month || '-01' AS DATE) AS _month,
        {_LOADED} AS _loaded_at_utc, 'ext.subscription_terms' AS _source FROM subscription_terms""",
    "b_tel": f"""SELECT *, date_trunc('month', day)::DATE AS _month,
        {_LOADED} AS _loaded_at_utc, 'ext.telemetry_machine' AS _source FROM telemetry_machine""",
    "dist_ranked": """SELECT *, row_number() OVER (PARTITION BY dealer_id, _snapshot_month
        ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, sf_account_id DESC NULLS LAST,
        name DESC NULLS LAST, vat_number DESC NULLS LAST, partner_tier DESC NULLS LAST, status DESC NULLS LAST,
        region DESC NULLS LAST, country DESC NULLS LAST, currency DESC NULLS LAST, partner_since DESC NULLS LAST,
        is_deleted DESC NULLS LAST, primary_contact DESC NULLS LAST, billing_address DESC NULLS LAST) AS rn
        FROM b_dist""",
    "s_dist": f"""SELECT {_t('d.dealer_id')} AS dealer_id, d.sf_account_id, {_t('d.name')} AS name,
        coalesce({_t('d.vat_number')}, 'not available') AS vat_number, {_t('d.partner_tier')} AS partner_tier,
        {_t('d.status')} AS status, {_t('d.region')} AS region, coalesce(lc.country_name, {_t('d.country')}) AS country,
        {_t('d.currency')} AS currency, d.partner_since, d.is_deleted, d.created_at, d.updated_at, d._snapshot_month,
        {_t('d._source')} AS _source,
        coalesce({_t('d.primary_contact.name')}, 'not available') AS primary_contact_name,
        coalesce({_t('d.primary_contact.email')}, 'not available') AS primary_contact_email,
        coalesce({_t('d.primary_contact.phone')}, 'not available') AS primary_contact_phone,
        coalesce({_t('d.billing_address.line1')}, 'not available') AS billing_address_line1,
        {_t('d.billing_address.city')} AS billing_address_city,
        coalesce(d.billing_address.postal_code, 0) AS billing_address_postal_code,
        coalesce(lb.country_name, {_t('d.billing_address.country_code')}) AS billing_address_country_code,
        d._loaded_at_utc AS bronze_loaded_at_utc, {_LOADED} AS _loaded_at_utc
        FROM dist_ranked d
        LEFT JOIN lookup lc ON lc.country_code = upper({_t('d.country')})
        LEFT JOIN lookup lb ON lb.country_code = upper({_t('d.billing_address.country_code')})
        WHERE d.rn = 1""",
    "s_sell": f"""SELECT s.order_id, s.order_type, s.vin, s.contract_date, s.activate_date, s.occurred_at, s._month, s._source,
        {_t('s."raw".notes')} AS raw_notes, {_t('s."raw".discount_pct')} AS raw_discount_pct,
        {_t('s."raw".dealer_payload_version')} AS raw_dealer_payload_version,
        {_t('s."raw".source_system')} AS raw_source_system,
        {_t('s.customer.contact.phone')} AS customer_contact_phone,
        {_t('s.customer.contact.email')} AS customer_contact_email,
        {_t('s.customer.country_code')} AS customer_country_code,
        {_t('s.customer.customer_name')} AS customer_customer_name,
        coalesce({_t('s.customer.vat')}, 'not available') AS customer_vat,
        {_t('s.customer.customer_external_id')} AS customer_customer_external_id,
        coalesce(l.country_name, {_t('s.dealer.country')}) AS dealer_country,
        s.dealer.onboard_date AS dealer_onboard_date, {_t('s.dealer.dealer_name')} AS dealer_dealer_name,
        {_t('s.dealer.region')} AS dealer_region, {_t('s.dealer.dealer_id')} AS dealer_dealer_id,
        s.product.list_price_dkk AS product_list_price_dkk, {_t('s.product.currency')} AS product_currency,
        {_t('s.product.product_type')} AS product_product_type,
        s.loaded_at_utc AS bronze_loaded_at_utc, {_LOADED} AS loaded_at_utc
        FROM b_sell s LEFT JOIN lookup l ON l.country_code = s.dealer.country""",
    "s_inv": f"""SELECT * EXCLUDE (_loaded_at_utc), _loaded_at_utc AS bronze_loaded_at_utc, {_LOADED} AS loaded_at_utc,
        CASE WHEN amount_dkk IS NOT NULL AND amount_dkk NOT IN (0, 2990, 3290, 8490, 29990)
             THEN 'incorrect amount' ELSE 'correct amount' END AS amount_check,
        CASE WHEN period_start IS NOT NULL AND period_end IS NOT NULL AND period_start >= period_end
             THEN 'invalid period' ELSE 'valid period' END AS period_check,
        NOT (coalesce(amount_dkk IS NOT NULL AND amount_dkk NOT IN (0, 2990, 3290, 8490, 29990), false)
             OR coalesce(period_start >= period_end, false)) AS valid_subscription_invoice
        FROM b_inv""",
    "s_evt": f"""SELECT event_id, subscription_id, vin, event_type, occurred_at, effective_at, source_system, _month, _source,
        {_t('attributes.billing_cycle')} AS attributes_billing_cycle, {_t('attributes.plan')} AS attributes_plan,
        _loaded_at_utc AS bronze_loaded_at_utc, {_LOADED} AS loaded_at_utc FROM b_evt""",
    "s_terms": f"""SELECT * EXCLUDE (_loaded_at_utc), _loaded_at_utc AS bronze_loaded_at_utc, {_LOADED} AS loaded_at_utc
        FROM b_terms""",
    "s_tel": "SELECT event_id, session_id, event_type, event_time, event_date, received_at_utc, payload_raw, "
    + ", ".join(f"{_json_text('payload_raw', k)} AS payload_{k}" for k in _KEYS)
    + f""", year, day, _month, _source, _loaded_at_utc AS bronze_loaded_at_utc, {_LOADED} AS loaded_at_utc,
        coalesce(vin, 'not available') AS vin, coalesce(project_id, 'not available') AS project_id FROM b_tel""",
    "g_terms": f"SELECT * EXCLUDE (bronze_loaded_at_utc, loaded_at_utc, _source), {_sk('subscription_id')} AS subscription_key FROM s_terms",
    "g_dist": """SELECT dealer_id AS distributor_id, name AS distributor_name, created_at, partner_since, updated_at,
        status AS distributor_status, region, country, _snapshot_month AS snapshot_month, sf_account_id, vat_number,
        partner_tier, currency, is_deleted, primary_contact_name, primary_contact_email, primary_contact_phone,
        billing_address_line1, billing_address_city, billing_address_postal_code, billing_address_country_code
        FROM s_dist WHERE _snapshot_month = (SELECT max(_snapshot_month) FROM s_dist)""",
    "prim_cnt": """SELECT customer_customer_external_id AS c, dealer_dealer_id AS d, count(*) AS n,
        max(contract_date) AS last_date FROM s_sell GROUP BY ALL""",
    "prim": """SELECT c, d FROM (SELECT *, row_number() OVER (PARTITION BY c
        ORDER BY n DESC, last_date DESC NULLS LAST, d DESC NULLS LAST) AS rn FROM prim_cnt) WHERE rn = 1""",
    "g_fact_sell": f"""SELECT {_sk('s.order_id')} AS order_key,
        CAST(row_number() OVER (PARTITION BY s.customer_customer_external_id, s.dealer_dealer_id
             ORDER BY s.contract_date ASC NULLS FIRST, s.order_id ASC NULLS FIRST) AS INTEGER) AS distributor_number,
        s.* EXCLUDE (dealer_dealer_id, bronze_loaded_at_utc, loaded_at_utc, _source), p.d AS distributor_id
        FROM s_sell s LEFT JOIN prim p ON s.customer_customer_external_id IS NOT DISTINCT FROM p.c""",
    "cust_rows": f"""SELECT customer_customer_external_id AS id, contract_date, distributor_id,
        upper({_t('customer_customer_name')}) AS nm, customer_contact_phone AS ph,
        {_t('customer_contact_email')} AS em, customer_vat AS vat
        FROM g_fact_sell WHERE customer_customer_external_id IS NOT NULL""",
    "cust_attr": """SELECT r.id, max(r.nm) AS nm, max(r.ph) AS ph, max(r.em) AS em, max(r.vat) AS vat
        FROM cust_rows r WHERE r.contract_date IS NOT DISTINCT FROM (SELECT max(contract_date) FROM cust_rows x WHERE x.id = r.id)
        GROUP BY r.id""",
    "cust_did": "SELECT id, max(distributor_id) AS did FROM cust_rows GROUP BY id",
    "g_cust": f"""SELECT {_sk('a.id')} AS customer_key, a.id AS customer_external_id, a.nm AS customer_name,
        a.ph AS contact_phone, a.em AS contact_email, a.vat AS customer_vat, d.distributor_id, d.region, d.country
        FROM cust_attr a JOIN cust_did k ON k.id = a.id LEFT JOIN g_dist d ON d.distributor_id = k.did""",
    "g_prod": f"""SELECT {_sk('product_type', 'list_price_dkk')} AS product_type_key, product_type, list_price_dkk, currency
        FROM (SELECT DISTINCT product_product_type AS product_type, product_list_price_dkk AS list_price_dkk,
              product_currency AS currency FROM g_fact_sell)""",
    "g_vin": "SELECT DISTINCT vin FROM s_sell",
    "g_inv": f"""SELECT {_sk('i.invoice_id')} AS invoice_key, i.invoice_id, t.subscription_key, i.vin, i.plan, i.billing_cycle,
        i.amount_dkk, i.currency, i.status, i.period_start, i.period_end, i.issue_date, i.due_date, i.paid_at,
        i.created_at, i.updated_at, i.source_system, i._month, i.amount_check, i.period_check,
        i.valid_subscription_invoice
        FROM s_inv i LEFT JOIN g_terms t ON i.subscription_id = t.subscription_id""",
    "g_evt": f"""SELECT {_sk('e.event_id')} AS subscription_event_key, e.event_id AS subscription_event_id,
        t.subscription_key, e.vin, e.event_type, e.occurred_at, e.effective_at, e.source_system, e._month,
        e.attributes_billing_cycle, e.attributes_plan
        FROM s_evt e LEFT JOIN g_terms t ON e.subscription_id = t.subscription_id""",
    "pv": """SELECT plan, billing_cycle, amount_dkk, currency, min(_month) AS f, last_day(max(_month)) AS l
        FROM g_inv WHERE valid_subscription_invoice GROUP BY ALL""",
    "pr": """SELECT *, row_number() OVER (PARTITION BY plan, billing_cycle
        ORDER BY f ASC NULLS FIRST, amount_dkk ASC NULLS FIRST, currency ASC NULLS FIRST) AS rn,
        count(*) OVER (PARTITION BY plan, billing_cycle) AS n FROM pv""",
    "pr2": """SELECT *, CASE WHEN rn = 1 THEN DATE '2020-01-01' ELSE f END AS vf,
        CASE WHEN rn = n THEN DATE '2099-12-31' ELSE l END AS vt FROM pr""",
    "g_plan": f"""SELECT {_sk('plan', 'billing_cycle', 'vf', 'amount_dkk')} AS subscription_plan_key, plan, billing_cycle,
        amount_dkk, currency, vf AS valid_from, vt AS valid_to, CAST({_months('billing_cycle', 0)} AS INTEGER) AS billing_cycle_number
        FROM pr2""",
    "g_tel": "SELECT * EXCLUDE (payload_raw, bronze_loaded_at_utc, loaded_at_utc, _source, event_id), event_id AS machine_event_id FROM s_tel",
    "m_sell": """SELECT f.order_key, f.order_id, f.contract_date, f.activate_date, f.occurred_at, f.vin, c.customer_key,
        d.distributor_id, p.product_type_key, p.product_type, f.product_list_price_dkk, f.product_currency AS currency,
        f.order_type, f._month, f.raw_notes AS notes, f.raw_discount_pct AS discount_pct,
        f.raw_dealer_payload_version AS distributor_payload_version, f.raw_source_system AS source_system
        FROM g_fact_sell f
        LEFT JOIN g_cust c ON c.customer_external_id = f.customer_customer_external_id
        LEFT JOIN g_dist d ON d.distributor_id = f.distributor_id
        LEFT JOIN g_prod p ON p.product_type = f.product_product_type AND p.list_price_dkk = f.product_list_price_dkk""",
    "bridge": """SELECT DISTINCT v.vin, m.customer_key, m.distributor_id FROM g_vin v LEFT JOIN m_sell m ON v.vin = m.vin""",
    "m_inv": """SELECT f.*, c.customer_key, d.distributor_id, p.subscription_plan_key
        FROM g_inv f LEFT JOIN bridge b ON f.vin = b.vin
        LEFT JOIN g_cust c ON c.customer_key = b.customer_key
        LEFT JOIN g_dist d ON d.distributor_id = b.distributor_id
        LEFT JOIN g_plan p ON p.plan = f.plan AND p.amount_dkk = f.amount_dkk
        WHERE f.valid_subscription_invoice""",
    "latest_owner": """SELECT vin, customer_key, distributor_id FROM (SELECT *, row_number() OVER (PARTITION BY vin
        ORDER BY contract_date DESC NULLS LAST, order_id DESC NULLS LAST, customer_key DESC NULLS LAST,
        distributor_id DESC NULLS LAST) AS rn FROM m_sell WHERE vin IS NOT NULL) WHERE rn = 1""",
    "m_inv_latest": """SELECT f.*, c.customer_key, d.distributor_id, p.subscription_plan_key
        FROM g_inv f LEFT JOIN latest_owner b ON f.vin = b.vin
        LEFT JOIN g_cust c ON c.customer_key = b.customer_key
        LEFT JOIN g_dist d ON d.distributor_id = b.distributor_id
        LEFT JOIN g_plan p ON p.plan = f.plan AND p.amount_dkk = f.amount_dkk
        WHERE f.valid_subscription_invoice""",
    "m_inv_strict": """SELECT f.*, c.customer_key, d.distributor_id, p.subscription_plan_key
        FROM g_inv f LEFT JOIN bridge b ON f.vin = b.vin
        LEFT JOIN g_cust c ON c.customer_key = b.customer_key
        LEFT JOIN g_dist d ON d.distributor_id = b.distributor_id
        LEFT JOIN g_plan p ON p.plan = f.plan AND p.amount_dkk = f.amount_dkk
             AND p.billing_cycle = f.billing_cycle AND p.currency = f.currency
        WHERE f.valid_subscription_invoice""",
    "m_evt": """SELECT f.subscription_event_key, f.subscription_event_id, f.subscription_key, f.vin, f.event_type,
        f.occurred_at, f.effective_at, f.source_system, f._month, f.attributes_billing_cycle AS billing_cycle,
        f.attributes_plan AS plan, c.customer_key, d.distributor_id
        FROM g_evt f LEFT JOIN bridge b ON f.vin = b.vin
        LEFT JOIN g_cust c ON c.customer_key = b.customer_key
        LEFT JOIN g_dist d ON d.distributor_id = b.distributor_id""",
    "first_inv": """SELECT subscription_key, amount_dkk FROM (SELECT *, row_number() OVER (PARTITION BY subscription_key
        ORDER BY period_start ASC NULLS FIRST, invoice_id ASC NULLS FIRST, amount_dkk ASC NULLS FIRST) AS rn
        FROM m_inv WHERE subscription_key IS NOT NULL) WHERE rn = 1""",
    "m_terms": """SELECT t.*, fi.amount_dkk AS plan_amount_dkk, p.subscription_plan_key, c.customer_key, d.distributor_id
        FROM g_terms t LEFT JOIN bridge b ON t.vin = b.vin
        LEFT JOIN g_cust c ON c.customer_key = b.customer_key
        LEFT JOIN g_dist d ON d.distributor_id = b.distributor_id
        LEFT JOIN first_inv fi ON fi.subscription_key = t.subscription_key
        LEFT JOIN g_plan p ON p.plan = t.plan AND p.billing_cycle = t.billing_cycle AND p.amount_dkk = fi.amount_dkk""",
    "m_tel": """SELECT f.*, c.customer_key, d.distributor_id
        FROM g_tel f LEFT JOIN bridge b ON f.vin = b.vin
        LEFT JOIN g_cust c ON c.customer_key = b.customer_key
        LEFT JOIN g_dist d ON d.distributor_id = b.distributor_id""",
    "m_rev": """SELECT contract_date AS revenue_date, vin, customer_key, distributor_id, product_list_price_dkk AS revenue_dkk,
        'sell_out' AS revenue_source FROM m_sell
        UNION ALL
        SELECT CAST(timezone('UTC', paid_at) AS DATE), vin, customer_key, distributor_id, amount_dkk, 'subscription'
        FROM m_inv""",
    "daily": f"""SELECT CAST(d.dd AS DATE) AS period_date, i.invoice_key, i.subscription_key, i.plan, i.billing_cycle,
        i.amount_dkk / {_months('i.billing_cycle', 1)} AS mrr_dkk
        FROM m_inv i, LATERAL (SELECT unnest(generate_series(i.period_start, least(i.period_end, {_AS_OF}), INTERVAL 1 DAY)) AS dd) d
        WHERE i.period_start IS NOT NULL AND i.period_end IS NOT NULL AND i.period_start <= i.period_end
          AND i.period_start <= {_AS_OF}""",
    "daily_fact": f"""SELECT CAST(d.dd AS DATE) AS period_date, i.plan, i.amount_dkk / {_months('i.billing_cycle', 1)} AS mrr_dkk
        FROM g_inv i, LATERAL (SELECT unnest(generate_series(i.period_start, least(i.period_end, {_AS_OF}), INTERVAL 1 DAY)) AS dd) d
        WHERE i.valid_subscription_invoice AND i.period_start IS NOT NULL AND i.period_end IS NOT NULL
          AND i.period_start <= i.period_end AND i.period_start <= {_AS_OF}""",
    "month_ends": f"""SELECT CAST(least(last_day(m), {_AS_OF}) AS DATE) AS e
        FROM (SELECT unnest(generate_series(DATE '2020-01-01', {_AS_OF}, INTERVAL 1 MONTH)) AS m)""",
    "snapshot": f"""SELECT CAST(last_day(c.m) AS DATE) AS snapshot_date, t.subscription_key, t.vin, t.plan, t.billing_cycle, p.amount_dkk,
        CASE WHEN lower(t.billing_cycle) IN ('annual', 'yearly', 'year') THEN p.amount_dkk / 12.0
             ELSE CAST(p.amount_dkk AS DOUBLE) END AS mrr_dkk,
        CAST(CASE WHEN lower(t.billing_cycle) IN ('annual', 'yearly', 'year') THEN p.amount_dkk
             ELSE p.amount_dkk * 12 END AS BIGINT) AS arr_dkk
        FROM (SELECT unnest(generate_series(DATE '2020-01-01', {_AS_OF}, INTERVAL 1 MONTH)) AS m) c
        JOIN m_terms t ON t.start_date <= last_day(c.m) AND (t.end_date IS NULL OR t.end_date >= last_day(c.m))
             AND (t.status IS NULL OR lower(t.status) NOT IN ('cancelled', 'churned'))
        JOIN g_plan p ON p.plan = t.plan AND p.billing_cycle = t.billing_cycle
             AND last_day(c.m) BETWEEN p.valid_from AND p.valid_to""",
    "by_snapshot": "SELECT snapshot_date, CAST(sum(arr_dkk) AS BIGINT) AS arr_dkk, count(*) AS subscriptions FROM snapshot GROUP BY snapshot_date",
    "monthly_inv": f"""SELECT CAST(date_trunc('month', period_start) AS DATE) AS month, plan,
        sum(amount_dkk / {_months('billing_cycle', 1)}) AS mrr_dkk, 12 * sum(amount_dkk / {_months('billing_cycle', 1)}) AS arr_dkk
        FROM m_inv GROUP BY ALL""",
    "period_end": f"""SELECT CAST(date_trunc('month', e) AS DATE) AS month, d.plan, e AS period_end_date,
        sum(d.mrr_dkk) AS mrr_dkk, 12 * sum(d.mrr_dkk) AS arr_dkk
        FROM month_ends me JOIN daily d ON d.period_date = me.e GROUP BY ALL""",
}


def _with(*names: str) -> str:
    """All CTEs up to the last one needed (they are defined in dependency order)."""
    order = list(_CTES)
    last = max(order.index(n) for n in names)
    return "WITH " + ",\n".join(f"{n} AS ({_CTES[n]})" for n in order[: last + 1]) + "\n"


def _active(on: str) -> str:
    return f"start_date <= {on} AND (end_date IS NULL OR end_date >= {on})"


def _pit(on: str) -> str:
    return f"""SELECT t.plan, CAST(sum(p.amount_dkk * {_annual('t.billing_cycle')}) AS BIGINT) AS total_arr_dkk
        FROM m_terms t LEFT JOIN g_plan p ON p.subscription_plan_key = t.subscription_plan_key
        WHERE t.{_active(on).replace('end_date', 't.end_date')} GROUP BY t.plan"""


_SILVER = {
    "clean_distributors": "s_dist",
    "clean_sell_out": "s_sell",
    "check_invoices": "s_inv",
    "clean_subscription_events": "s_evt",
    "clean_subscription_terms": "s_terms",
    "parse_telemetry": "s_tel",
}

LOAD_COUNTRY_LOOKUP_SQL = _with("lookup") + "SELECT * FROM lookup"
REGISTER_FEEDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("dim_country", "distributors", "sell_out", "subscription_terms", "subscription_invoices",
              "subscription_events", "telemetry_machine")
)
READ_FEED_MONTH_SQL = "SELECT * FROM subscription_invoices WHERE month = '2024-06'"
LAND_SQL = {
    "land_distributors": _with("b_dist") + "SELECT * FROM b_dist",
    "land_sell_out": _with("b_sell") + "SELECT * FROM b_sell",
    "land_invoices": _with("b_inv") + "SELECT * FROM b_inv",
    "land_subscription_events": _with("b_evt") + "SELECT * FROM b_evt",
    "land_subscription_terms": _with("b_terms") + "SELECT * FROM b_terms",
    "land_telemetry": _with("b_tel") + "SELECT * FROM b_tel",
}
SILVER_SQL = {q: _with(c) + f"SELECT * FROM {c}" for q, c in _SILVER.items()}
MODEL_SQL = {
    "dim_subscription_terms": _with("g_terms") + "SELECT * FROM g_terms",
    "dim_distributor": _with("g_dist") + "SELECT * FROM g_dist",
    "fact_sell_out": _with("g_fact_sell") + "SELECT * FROM g_fact_sell",
    "dim_customer": _with("g_cust") + "SELECT * FROM g_cust",
    "dim_product_type": _with("g_prod") + "SELECT * FROM g_prod",
    "dim_vin": _with("g_vin") + "SELECT * FROM g_vin",
    "fact_invoice": _with("g_inv") + "SELECT * FROM g_inv",
    "fact_subscription_events": _with("g_evt") + "SELECT * FROM g_evt",
    "dim_subscription_plan": _with("g_plan") + "SELECT * FROM g_plan",
    "fact_telemetry": _with("g_tel") + "SELECT * FROM g_tel",
    "mart_sell_out": _with("m_sell") + "SELECT * FROM m_sell",
    "mart_vin_bridge": _with("bridge") + "SELECT * FROM bridge",
    "mart_invoices": _with("m_inv") + "SELECT * FROM m_inv",
    "mart_invoices_latest_owner": _with("m_inv_latest") + "SELECT * FROM m_inv_latest",
    "mart_invoices_strict_plan": _with("m_inv_strict") + "SELECT * FROM m_inv_strict",
    "mart_subscription_events": _with("m_evt") + "SELECT * FROM m_evt",
    "mart_subscription_terms": _with("m_terms") + "SELECT * FROM m_terms",
    "mart_telemetry": _with("m_tel") + "SELECT * FROM m_tel",
    "mart_total_revenue": _with("m_rev") + "SELECT * FROM m_rev",
    "daily_mrr": _with("daily") + "SELECT * FROM daily",
}

DIM_CUSTOMER_BACKFILLED_SQL = _with("cust_did") + f"""
, pick AS (
  SELECT id,
    (SELECT max(nm) FROM cust_rows x WHERE x.id = r.id AND x.nm IS NOT NULL AND x.contract_date IS NOT DISTINCT FROM
       (SELECT max(contract_date) FROM cust_rows y WHERE y.id = r.id AND y.nm IS NOT NULL)) AS nm,
    (SELECT max(ph) FROM cust_rows x WHERE x.id = r.id AND x.ph IS NOT NULL AND x.contract_date IS NOT DISTINCT FROM
       (SELECT max(contract_date) FROM cust_rows y WHERE y.id = r.id AND y.ph IS NOT NULL)) AS ph,
    (SELECT max(em) FROM cust_rows x WHERE x.id = r.id AND x.em IS NOT NULL AND x.contract_date IS NOT DISTINCT FROM
       (SELECT max(contract_date) FROM cust_rows y WHERE y.id = r.id AND y.em IS NOT NULL)) AS em,
    (SELECT max(vat) FROM cust_rows x WHERE x.id = r.id AND x.vat IS NOT NULL AND x.contract_date IS NOT DISTINCT FROM
       (SELECT max(contract_date) FROM cust_rows y WHERE y.id = r.id AND y.vat IS NOT NULL)) AS vat
  FROM (SELECT DISTINCT id FROM cust_rows) r)
SELECT {_sk('a.id')} AS customer_key, a.id AS customer_external_id, a.nm AS customer_name, a.ph AS contact_phone,
  a.em AS contact_email, a.vat AS customer_vat, d.distributor_id, d.region, d.country
FROM pick a JOIN cust_did k ON k.id = a.id LEFT JOIN g_dist d ON d.distributor_id = k.did"""

DAILY_MRR_TOTAL_SQL = _with("daily") + """SELECT period_date, plan, sum(mrr_dkk) AS mrr_dkk, count(*) AS invoice_rows
FROM daily GROUP BY ALL"""
PERIOD_END_MRR_SQL = _with("period_end") + "SELECT * FROM period_end"
MONTH_END_MRR_BY_PLAN_SQL = _with("daily_fact", "month_ends") + """SELECT me.e AS month_end, d.plan,
  sum(d.mrr_dkk) AS mrr_dkk, 12 * sum(d.mrr_dkk) AS arr_dkk
FROM month_ends me JOIN daily_fact d ON d.period_date = me.e GROUP BY ALL"""
MONTHLY_INVOICE_MRR_ARR_SQL = _with("monthly_inv") + "SELECT * FROM monthly_inv"
NEW_ARR_FIRST_INVOICE_SQL = _with("m_inv") + f"""SELECT CAST(date_trunc('month', period_start) AS DATE) AS month,
  CAST(sum(amount_dkk * 12 // {_months('billing_cycle', 1)}) AS BIGINT) AS new_arr_dkk, count(*) AS new_subscriptions
FROM (SELECT *, row_number() OVER (PARTITION BY subscription_key ORDER BY period_start ASC NULLS FIRST,
      invoice_id ASC NULLS FIRST) AS rn FROM m_inv WHERE subscription_key IS NOT NULL) WHERE rn = 1 GROUP BY ALL"""
ARR_FROM_INVOICES_SQL = _with("m_inv") + f"""SELECT CAST(date_trunc('month', period_start) AS DATE) AS month, plan,
  CAST(sum(amount_dkk * {_annual('billing_cycle')}) AS BIGINT) AS arr_dkk FROM m_inv GROUP BY ALL"""
ARR_MONTH_END_SNAPSHOT_SQL = _with("snapshot") + "SELECT * FROM snapshot"
ARR_BY_SNAPSHOT_SQL = _with("by_snapshot") + "SELECT * FROM by_snapshot"
ARR_MOVEMENT_MONTHLY_SQL = _with("by_snapshot") + f""", cal AS (
  SELECT CAST(last_day(m) AS DATE) AS snapshot_date FROM (SELECT unnest(generate_series(DATE '2020-01-01', {_AS_OF}, INTERVAL 1 MONTH)) AS m)),
filled AS (SELECT c.snapshot_date, CAST(coalesce(b.arr_dkk, 0) AS BIGINT) AS arr_dkk FROM cal c LEFT JOIN by_snapshot b USING (snapshot_date))
SELECT snapshot_date, arr_dkk, lag(arr_dkk) OVER (ORDER BY snapshot_date) AS previous_arr_dkk,
  arr_dkk - lag(arr_dkk) OVER (ORDER BY snapshot_date) AS change_dkk FROM filled"""
TOTAL_ARR_SQL = _with("m_terms", "g_plan") + _pit(_AS_OF)
POINT_IN_TIME_MRR_SQL = _with("m_terms", "g_plan") + f"SELECT plan, total_arr_dkk / 12.0 AS mrr_dkk FROM ({_pit(_AS_OF)})"
TOTAL_ARR_BY_LOOKUP_SQL = _with("m_terms", "g_plan") + f"""SELECT t.plan,
  CAST(sum(p.amount_dkk * {_annual('t.billing_cycle')}) AS BIGINT) AS total_arr_dkk
FROM m_terms t LEFT JOIN (SELECT DISTINCT plan, billing_cycle, amount_dkk FROM g_plan
   WHERE valid_from <= {_AS_OF} AND valid_to >= {_AS_OF}) p ON p.plan = t.plan AND p.billing_cycle = t.billing_cycle
WHERE t.start_date <= {_AS_OF} AND (t.end_date IS NULL OR t.end_date >= {_AS_OF}) GROUP BY t.plan"""
NEW_ARR_SQL = _with("m_terms", "g_plan") + f"""SELECT t.plan, CAST(sum(p.amount_dkk * {_annual('t.billing_cycle')}) AS BIGINT) AS new_arr_dkk
FROM m_terms t LEFT JOIN g_plan p ON p.subscription_plan_key = t.subscription_plan_key
WHERE t.start_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY t.plan"""
ACTIVE_SUBSCRIPTIONS_SQL = _with("m_terms") + f"""SELECT plan, count(*) AS active_subscriptions FROM m_terms
WHERE start_date <= {_AS_OF} AND (end_date IS NULL OR end_date >= {_AS_OF}) GROUP BY plan"""
ARR_TREND_SQL = _with("m_terms", "g_plan") + f"""SELECT CAST(c.d AS DATE) AS day, t.plan,
  CAST(sum(p.amount_dkk * {_annual('t.billing_cycle')}) AS BIGINT) AS total_arr_dkk
FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS d) c
JOIN m_terms t ON t.start_date <= c.d AND (t.end_date IS NULL OR t.end_date >= c.d)
LEFT JOIN g_plan p ON p.subscription_plan_key = t.subscription_plan_key GROUP BY ALL"""
TERMS_AS_OF_SQL = _with("s_terms") + """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id
  ORDER BY _month DESC, updated_at DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM s_terms WHERE _month <= DATE '2024-06-01') WHERE rn = 1"""
ARR_DEFINITIONS_RECONCILIATION_SQL = _with("period_end") + f""", ends AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS m)),
pit AS (SELECT e.month_end, sum(p.amount_dkk * {_annual('t.billing_cycle')}) AS v FROM ends e
  JOIN m_terms t ON t.start_date <= e.month_end AND (t.end_date IS NULL OR t.end_date >= e.month_end)
  LEFT JOIN g_plan p ON p.subscription_plan_key = t.subscription_plan_key GROUP BY e.month_end)
SELECT e.month_end,
  CAST(coalesce((SELECT arr_dkk FROM by_snapshot b WHERE b.snapshot_date = e.month_end), 0) AS BIGINT) AS snapshot_arr_dkk,
  CAST(coalesce((SELECT v FROM pit WHERE pit.month_end = e.month_end), 0) AS BIGINT) AS point_in_time_arr_dkk,
  CAST(coalesce((SELECT sum(arr_dkk) FROM monthly_inv mi WHERE mi.month = date_trunc('month', e.month_end)), 0) AS DOUBLE) AS invoice_arr_dkk,
  CAST(coalesce((SELECT sum(arr_dkk) FROM period_end pe WHERE pe.month = date_trunc('month', e.month_end)), 0) AS DOUBLE) AS daily_mrr_arr_dkk
FROM ends e"""
REVENUE_BY_DIMENSION_SQL = _with("m_rev") + """SELECT CAST(date_trunc('month', r.revenue_date) AS DATE) AS month, r.revenue_source,
  d.region, d.country, CAST(sum(r.revenue_dkk) AS BIGINT) AS revenue_dkk, count(*) AS ledger_rows
FROM m_rev r LEFT JOIN g_dist d ON d.distributor_id = r.distributor_id GROUP BY ALL"""
REVENUE_RECONCILIATION_SQL = _with("m_rev") + """SELECT 'sell_out' AS revenue_source,
  (SELECT count(*) FROM m_rev WHERE revenue_source = 'sell_out') AS ledger_rows,
  (SELECT CAST(sum(revenue_dkk) AS BIGINT) FROM m_rev WHERE revenue_source = 'sell_out') AS ledger_dkk,
  (SELECT count(*) FROM m_sell) AS source_rows, (SELECT CAST(sum(product_list_price_dkk) AS BIGINT) FROM m_sell) AS source_dkk
UNION ALL SELECT 'subscription',
  (SELECT count(*) FROM m_rev WHERE revenue_source = 'subscription'),
  (SELECT CAST(sum(revenue_dkk) AS BIGINT) FROM m_rev WHERE revenue_source = 'subscription'),
  (SELECT count(*) FROM m_inv), (SELECT CAST(sum(amount_dkk) AS BIGINT) FROM m_inv)"""

DQ_PRIMARY_KEY_SQL = _with("s_tel") + """
SELECT 'clean_distributors' AS table_name, dealer_id AS key_id, _snapshot_month AS key_month, count(*) AS rows
  FROM s_dist GROUP BY ALL HAVING count(*) > 1 OR dealer_id IS NULL
UNION ALL SELECT 'clean_sell_out', order_id, NULL, count(*) FROM s_sell GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL SELECT 'check_invoices', invoice_id, NULL, count(*) FROM s_inv GROUP BY invoice_id HAVING count(*) > 1 OR invoice_id IS NULL
UNION ALL SELECT 'clean_subscription_events', event_id, NULL, count(*) FROM s_evt GROUP BY event_id HAVING count(*) > 1 OR event_id IS NULL
UNION ALL SELECT 'clean_subscription_terms', subscription_id, NULL, count(*) FROM s_terms GROUP BY subscription_id HAVING count(*) > 1 OR subscription_id IS NULL
UNION ALL SELECT 'parse_telemetry', event_id, NULL, count(*) FROM s_tel GROUP BY event_id HAVING count(*) > 1 OR event_id IS NULL"""
DQ_ROW_COUNTS_SQL = _with("s_tel") + " UNION ALL ".join(
    f"SELECT '{q}' AS table_name, count(*) AS rows FROM {c}" for q, c in _SILVER.items()
)
DQ_NULL_PROFILE_SQL = _with("s_tel") + "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{q}' AS table_name, column_name, null_rows FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\\0' FROM {c})"
    " ON COLUMNS(*) INTO NAME column_name VALUE null_rows)"
    for q, c in _SILVER.items()
) + ") WHERE null_rows > 0"
DQ_WHITESPACE_SQL = _with("s_tel") + "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{q}' AS table_name, column_name, rows FROM (UNPIVOT (SELECT count(CASE WHEN regexp_matches("
    f"CAST(COLUMNS(*) AS VARCHAR), '^{_WS}|{_WS}$') THEN 1 END) AS '\\0' FROM {c})"
    " ON COLUMNS(*) INTO NAME column_name VALUE rows)"
    for q, c in _SILVER.items()
) + ") WHERE rows > 0"
DQ_DISTINCT_VALUES_SQL = _with("s_inv") + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows FROM {v} GROUP BY ALL"
    for t, c, v in (
        ("clean_distributors", "country", "s_dist"),
        ("clean_distributors", "billing_address_country_code", "s_dist"),
        ("clean_sell_out", "dealer_country", "s_sell"),
        ("clean_sell_out", "product_product_type", "s_sell"),
        ("check_invoices", "plan", "s_inv"),
        ("check_invoices", "billing_cycle", "s_inv"),
        ("check_invoices", "amount_dkk", "s_inv"),
    )
)
DQ_NEGATIVE_OR_NULL_AMOUNTS_SQL = _with("s_inv") + """
SELECT 'clean_sell_out' AS table_name, order_id AS row_id, product_list_price_dkk AS amount_dkk FROM s_sell
  WHERE product_list_price_dkk IS NULL OR product_list_price_dkk < 0
UNION ALL SELECT 'check_invoices', invoice_id, amount_dkk FROM s_inv WHERE amount_dkk IS NULL OR amount_dkk < 0"""
DQ_UNEXPECTED_AMOUNTS_SQL = _with("s_inv") + """SELECT plan, billing_cycle, amount_dkk, count(*) AS rows FROM s_inv
WHERE amount_dkk IS NOT NULL AND amount_dkk NOT IN (0, 2990, 3290, 8490, 29990) GROUP BY ALL"""
DQ_DATE_ORDER_SQL = _with("s_terms") + """
SELECT 'activation_before_contract' AS check_name, order_id AS row_id, contract_date AS first_date, activate_date AS second_date
  FROM s_sell WHERE activate_date < contract_date
UNION ALL SELECT 'period_end_not_after_start', invoice_id, period_start, period_end FROM s_inv WHERE period_end <= period_start
UNION ALL SELECT 'contract_end_not_after_start', subscription_id, start_date, end_date FROM s_terms WHERE end_date <= start_date"""
DQ_PARTITION_MONTH_SQL = _with("s_inv") + """
SELECT 'contract_date_outside_month' AS check_name, order_id AS row_id, contract_date AS value_date, _month
  FROM s_sell WHERE date_trunc('month', contract_date) <> _month
UNION ALL SELECT 'paid_at_outside_month', invoice_id, CAST(timezone('UTC', paid_at) AS DATE), _month FROM s_inv
  WHERE date_trunc('month', CAST(timezone('UTC', paid_at) AS DATE)) <> _month"""
DQ_SAME_DATE_SQL = _with("s_tel") + """
SELECT 'paid_not_on_period_start' AS check_name, invoice_id AS row_id, CAST(timezone('UTC', paid_at) AS DATE) AS first_date,
  period_start AS second_date FROM s_inv WHERE CAST(timezone('UTC', paid_at) AS DATE) <> period_start
UNION ALL SELECT 'event_date_not_day', event_id, event_date, day FROM s_tel WHERE event_date <> day"""
DQ_INVALID_INVOICE_COUNT_SQL = _with("s_inv") + """SELECT
  count(*) FILTER (WHERE NOT valid_subscription_invoice) AS invalid_rows,
  count(*) FILTER (WHERE amount_check = 'incorrect amount') AS incorrect_amount_rows,
  count(*) FILTER (WHERE period_check = 'invalid period') AS invalid_period_rows,
  count(*) FILTER (WHERE amount_check = 'incorrect amount' AND period_check = 'invalid period') AS both_rows FROM s_inv"""


def _conformance() -> str:
    obj = "(CASE WHEN json_valid(payload_raw) THEN json_type(payload_raw) = 'OBJECT' ELSE false END)"
    parts = [f"SELECT 'payload_raw' AS key_name, count(*) FILTER (WHERE payload_raw IS NOT NULL AND NOT coalesce({obj}, false)) AS nonconforming_rows FROM telemetry_machine"]
    for k in _KEYS:
        kind = f"CASE WHEN {obj} THEN json_type(payload_raw, '$.{k}') END"
        if k == "duration_min":
            ok = f"({kind} IN ('BIGINT', 'UBIGINT', 'HUGEINT') AND regexp_matches({_json_text('payload_raw', k)}, '^-?(0|[1-9][0-9]*)$'))"
        else:
            ok = f"{kind} = 'VARCHAR'"
        parts.append(
            f"SELECT '{k}', count(*) FILTER (WHERE {kind} IS NOT NULL AND {kind} <> 'NULL' AND NOT coalesce({ok}, false)) FROM telemetry_machine"
        )
    return " UNION ALL ".join(parts)


DQ_TYPE_CONFORMANCE_SQL = _conformance()


def _fanout(table: str, cte: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS rows,
  count(DISTINCT {key}) AS distinct_keys,
  (SELECT count(*) FROM (SELECT {key} FROM {cte} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys,
  count({key}) - count(DISTINCT {key}) AS extra_rows FROM {cte}"""


DQ_FACT_FANOUT_SQL = _with("m_tel") + " UNION ALL ".join(
    _fanout(t, c, k)
    for t, c, k in (
        ("mart_sell_out", "m_sell", "order_key"),
        ("mart_invoices", "m_inv", "invoice_key"),
        ("mart_subscription_events", "m_evt", "subscription_event_key"),
        ("mart_subscription_terms", "m_terms", "subscription_key"),
        ("mart_telemetry", "m_tel", "machine_event_id"),
        ("dim_product_type", "g_prod", "product_type_key"),
        ("dim_customer", "g_cust", "customer_key"),
        ("mart_vin_bridge", "bridge", "vin"),
    )
)

VIN_MULTI_OWNER_SQL = _with("bridge") + """SELECT b.vin, b.bridge_rows, b.owners,
  (SELECT count(*) FROM g_inv i WHERE i.vin = b.vin AND i.valid_subscription_invoice) AS valid_invoices,
  CAST((b.bridge_rows - 1) * coalesce((SELECT sum(amount_dkk) FROM g_inv i WHERE i.vin = b.vin AND i.valid_subscription_invoice), 0) AS BIGINT) AS duplicated_dkk
FROM (SELECT vin, count(*) AS bridge_rows, count(DISTINCT customer_key) AS owners FROM bridge WHERE vin IS NOT NULL
      GROUP BY vin HAVING count(*) >= 2) b"""
INVOICE_ORPHANS_SQL = _with("s_terms") + """SELECT invoice_id, subscription_id, amount_dkk, valid_subscription_invoice, _month
FROM s_inv i WHERE subscription_id IS NULL OR NOT EXISTS (SELECT 1 FROM s_terms t WHERE t.subscription_id = i.subscription_id)"""
DISTRIBUTOR_SNAPSHOT_CHANGES_SQL = _with("s_dist") + """, pres AS (SELECT DISTINCT _snapshot_month AS m, dealer_id AS id FROM s_dist WHERE dealer_id IS NOT NULL),
months AS (SELECT m, lag(m) OVER (ORDER BY m) AS p FROM (SELECT DISTINCT m FROM pres))
SELECT mo.m AS snapshot_month, 'joined' AS change, c.id AS distributor_id FROM months mo JOIN pres c ON c.m = mo.m
  WHERE mo.p IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pres x WHERE x.m = mo.p AND x.id = c.id)
UNION ALL
SELECT mo.m, 'left', c.id FROM months mo JOIN pres c ON c.m = mo.p
  WHERE mo.p IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pres x WHERE x.m = mo.m AND x.id = c.id)"""
LATE_TELEMETRY_SQL = """SELECT day, count(*) AS events,
  count(*) FILTER (WHERE d > 3600) AS late_events, count(*) FILTER (WHERE d < 0) AS early_events, max(d) AS max_delay_seconds
FROM (SELECT day, CAST(floor((epoch_us(received_at_utc) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS d FROM telemetry_machine)
GROUP BY day"""
MACHINE_USAGE_MONTHLY_SQL = _with("s_tel") + """SELECT vin, CAST(date_trunc('month', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS month,
  count(*) AS events, count(*) FILTER (WHERE event_type = 'job_completed') AS completed_jobs,
  CAST(coalesce(sum(CASE WHEN regexp_full_match(payload_duration_min, '[0-9]+') THEN CAST(payload_duration_min AS HUGEINT) END), 0) AS BIGINT) AS duration_min,
  count(DISTINCT session_id) AS sessions
FROM s_tel GROUP BY ALL"""
TELEMETRY_BY_CUSTOMER_MONTH_SQL = _with("m_tel") + """SELECT customer_key, distributor_id, CAST(date_trunc('month', event_date) AS DATE) AS month,
  count(*) AS events, count(DISTINCT vin) AS machines FROM m_tel GROUP BY ALL"""
SUBSCRIPTION_LIFECYCLE_SQL = _with("s_evt") + """SELECT subscription_id,
  min(occurred_at) FILTER (WHERE event_type = 'subscription_created') AS created_at,
  count(DISTINCT event_id) FILTER (WHERE event_type = 'subscription_renewed') AS renewals,
  count(DISTINCT event_id) FILTER (WHERE event_type = 'plan_changed') AS plan_changes,
  min(occurred_at) FILTER (WHERE event_type = 'subscription_cancelled') AS cancelled_at,
  max(occurred_at) AS last_event_at, count(DISTINCT event_id) AS events
FROM s_evt WHERE subscription_id IS NOT NULL GROUP BY subscription_id"""
DEDUP_TELEMETRY_EVENTS_SQL = """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id
  ORDER BY received_at_utc ASC NULLS LAST, event_time ASC NULLS LAST, payload_raw ASC NULLS LAST) AS rn
  FROM telemetry_machine WHERE event_id IS NOT NULL) WHERE rn = 1"""
UPSERT_INVOICES_SQL = f"""SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id
  ORDER BY {_LATEST_RAW_ORDER}) AS rn
  FROM subscription_invoices WHERE invoice_id IS NOT NULL) WHERE rn = 1"""
STREAM_BILLING_EVENTS_SQL = _with("s_evt") + "SELECT DISTINCT * FROM s_evt"
HOURLY_EVENT_COUNTS_SQL = """SELECT CAST(time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_time)) AS TIMESTAMP) AS hour,
  event_type, count(*) AS events FROM telemetry_machine GROUP BY ALL"""

CUSTOMER_REVENUE_MONTHLY_SQL = _with("m_sell", "m_inv_latest") + """, once AS (SELECT * FROM (SELECT *, row_number() OVER (
  PARTITION BY invoice_id ORDER BY updated_at DESC NULLS LAST, paid_at DESC NULLS LAST, status DESC NULLS LAST,
    amount_dkk DESC NULLS LAST, customer_key DESC NULLS LAST) AS rn FROM m_inv_latest WHERE invoice_id IS NOT NULL) WHERE rn = 1),
ledger AS (SELECT contract_date AS d, customer_key, product_list_price_dkk AS sold, NULL AS billed FROM m_sell
  UNION ALL SELECT CAST(timezone('UTC', paid_at) AS DATE), customer_key, NULL, amount_dkk FROM once)
SELECT customer_key, CAST(date_trunc('month', d) AS DATE) AS month, CAST(sum(sold) AS BIGINT) AS sell_out_dkk,
  CAST(sum(billed) AS BIGINT) AS subscription_dkk, CAST(sum(coalesce(sold, billed)) AS BIGINT) AS revenue_dkk, count(*) AS ledger_rows
FROM ledger GROUP BY ALL"""
SUBSCRIPTION_CHURN_MONTHLY_SQL = _with("m_terms") + f""", once AS (SELECT * FROM (SELECT *, row_number() OVER (
  PARTITION BY subscription_id ORDER BY _month DESC NULLS LAST, updated_at DESC NULLS LAST, status DESC NULLS LAST,
    end_date DESC NULLS LAST, plan DESC NULLS LAST, billing_cycle DESC NULLS LAST, plan_amount_dkk DESC NULLS LAST) AS rn
  FROM m_terms WHERE subscription_id IS NOT NULL) WHERE rn = 1)
SELECT CAST(date_trunc('month', t.end_date) AS DATE) AS month, t.plan, count(*) AS ended_contracts,
  count(*) FILTER (WHERE lower(t.status) IN ('cancelled', 'churned')) AS churned_contracts,
  CAST(sum(t.plan_amount_dkk * {_annual('t.billing_cycle')}) FILTER (WHERE lower(t.status) IN ('cancelled', 'churned')) AS BIGINT) AS churned_arr_dkk
FROM once t WHERE t.end_date <= {_AS_OF} GROUP BY ALL"""


INVOICE_PAYMENT_DELAY_SQL = _with("s_inv") + f""", latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
  PARTITION BY invoice_id ORDER BY {_LATEST_SILVER_ORDER}) AS rn
  FROM s_inv WHERE invoice_id IS NOT NULL) WHERE rn = 1)
SELECT CAST(date_trunc('month', issue_date) AS DATE) AS month, plan, count(*) AS invoices, count(paid_at) AS paid_invoices,
  count(*) FILTER (WHERE paid_at IS NULL) AS unpaid_invoices,
  avg(datediff('day', issue_date, CAST(timezone('UTC', paid_at) AS DATE))) AS avg_days_to_pay,
  max(datediff('day', issue_date, CAST(timezone('UTC', paid_at) AS DATE))) AS max_days_to_pay
FROM latest GROUP BY ALL"""
PLAN_PRICE_CHANGES_SQL = _with("g_plan") + """SELECT plan, billing_cycle, valid_from, previous_amount_dkk, amount_dkk, currency
FROM (SELECT *, lag(amount_dkk) OVER (PARTITION BY plan, billing_cycle, currency
        ORDER BY valid_from ASC NULLS FIRST, amount_dkk) AS previous_amount_dkk FROM g_plan WHERE amount_dkk IS NOT NULL)
WHERE previous_amount_dkk <> amount_dkk"""

OPEN_INVOICES_MONTH_END_SQL = _with("s_inv") + f""", latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
  PARTITION BY invoice_id ORDER BY {_LATEST_SILVER_ORDER}) AS rn FROM s_inv WHERE invoice_id IS NOT NULL) WHERE rn = 1),
ends AS (SELECT CAST(least(last_day(m), {_AS_OF}) AS DATE) AS e
  FROM (SELECT unnest(generate_series(DATE '2000-01-01', {_AS_OF}, INTERVAL 1 MONTH)) AS m))
SELECT ends.e AS month_end, l.plan, count(*) AS open_invoices, CAST(sum(l.amount_dkk) AS BIGINT) AS open_amount_dkk,
  count(*) FILTER (WHERE l.due_date < ends.e) AS overdue_invoices
FROM ends JOIN latest l ON l.issue_date <= ends.e AND coalesce(lower(trim(l.status)) <> 'void', TRUE)
  AND (l.paid_at IS NULL OR CAST(timezone('UTC', l.paid_at) AS DATE) > ends.e)
GROUP BY ALL"""

#: Query name -> DuckDB SQL.
DUCKDB_SQL: dict[str, str] = {
    "load_country_lookup": LOAD_COUNTRY_LOOKUP_SQL,
    "register_feeds": REGISTER_FEEDS_SQL,
    "read_feed_month": READ_FEED_MONTH_SQL,
    **LAND_SQL,
    **SILVER_SQL,
    **MODEL_SQL,
    "dim_customer_backfilled": DIM_CUSTOMER_BACKFILLED_SQL,
    "daily_mrr_total": DAILY_MRR_TOTAL_SQL,
    "period_end_mrr": PERIOD_END_MRR_SQL,
    "month_end_mrr_by_plan": MONTH_END_MRR_BY_PLAN_SQL,
    "monthly_invoice_mrr_arr": MONTHLY_INVOICE_MRR_ARR_SQL,
    "new_arr_first_invoice": NEW_ARR_FIRST_INVOICE_SQL,
    "arr_from_invoices": ARR_FROM_INVOICES_SQL,
    "arr_month_end_snapshot": ARR_MONTH_END_SNAPSHOT_SQL,
    "arr_by_snapshot": ARR_BY_SNAPSHOT_SQL,
    "arr_movement_monthly": ARR_MOVEMENT_MONTHLY_SQL,
    "total_arr": TOTAL_ARR_SQL,
    "total_arr_by_lookup": TOTAL_ARR_BY_LOOKUP_SQL,
    "new_arr": NEW_ARR_SQL,
    "point_in_time_mrr": POINT_IN_TIME_MRR_SQL,
    "active_subscriptions": ACTIVE_SUBSCRIPTIONS_SQL,
    "arr_trend": ARR_TREND_SQL,
    "terms_as_of": TERMS_AS_OF_SQL,
    "arr_definitions_reconciliation": ARR_DEFINITIONS_RECONCILIATION_SQL,
    "revenue_by_dimension": REVENUE_BY_DIMENSION_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "customer_revenue_monthly": CUSTOMER_REVENUE_MONTHLY_SQL,
    "subscription_churn_monthly": SUBSCRIPTION_CHURN_MONTHLY_SQL,
    "invoice_payment_delay": INVOICE_PAYMENT_DELAY_SQL,
    "plan_price_changes": PLAN_PRICE_CHANGES_SQL,
    "open_invoices_month_end": OPEN_INVOICES_MONTH_END_SQL,
    "dq_primary_key": DQ_PRIMARY_KEY_SQL,
    "dq_row_counts": DQ_ROW_COUNTS_SQL,
    "dq_null_profile": DQ_NULL_PROFILE_SQL,
    "dq_whitespace": DQ_WHITESPACE_SQL,
    "dq_distinct_values": DQ_DISTINCT_VALUES_SQL,
    "dq_negative_or_null_amounts": DQ_NEGATIVE_OR_NULL_AMOUNTS_SQL,
    "dq_unexpected_amounts": DQ_UNEXPECTED_AMOUNTS_SQL,
    "dq_date_order": DQ_DATE_ORDER_SQL,
    "dq_partition_month": DQ_PARTITION_MONTH_SQL,
    "dq_same_date": DQ_SAME_DATE_SQL,
    "dq_invalid_invoice_count": DQ_INVALID_INVOICE_COUNT_SQL,
    "dq_type_conformance": DQ_TYPE_CONFORMANCE_SQL,
    "dq_fact_fanout": DQ_FACT_FANOUT_SQL,
    "vin_multi_owner": VIN_MULTI_OWNER_SQL,
    "invoice_orphans": INVOICE_ORPHANS_SQL,
    "distributor_snapshot_changes": DISTRIBUTOR_SNAPSHOT_CHANGES_SQL,
    "late_telemetry": LATE_TELEMETRY_SQL,
    "machine_usage_monthly": MACHINE_USAGE_MONTHLY_SQL,
    "telemetry_by_customer_month": TELEMETRY_BY_CUSTOMER_MONTH_SQL,
    "subscription_lifecycle": SUBSCRIPTION_LIFECYCLE_SQL,
    "dedup_telemetry_events": DEDUP_TELEMETRY_EVENTS_SQL,
    "upsert_invoices": UPSERT_INVOICES_SQL,
    "refresh_invoice_month": SILVER_SQL["check_invoices"],
}
