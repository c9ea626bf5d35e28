"""DuckDB SQL that states what several reports return, over views named after the raw tables.

Tests run each statement against the same Parquet tables and compare it with the Spark job.
"""

_KEPT_ORDERS = """
    WITH kept AS (
        SELECT *, try_strptime(order_date, '%d/%m/%Y')::DATE AS od, try_strptime(ship_date, '%d/%m/%Y')::DATE AS sd
        FROM store_orders WHERE postal_code IS NOT NULL),
    tot AS (
        SELECT customer_id, CAST(SUM(CAST(sales AS DECIMAL(38, 2))) AS DOUBLE) AS customer_total
        FROM kept GROUP BY customer_id),
    enriched AS (
        SELECT k.*, t.customer_total, CAST(date_diff('day', od, sd) AS INTEGER) AS ship_days
        FROM kept k JOIN tot t USING (customer_id)),
    edges AS (
        SELECT quantile_cont(customer_total, 1.0 / 3) AS q1, quantile_cont(customer_total, 2.0 / 3) AS q2 FROM enriched),
    tiered AS (
        SELECT e.*, CASE WHEN customer_total <= q1 THEN 'Low' WHEN customer_total <= q2 THEN 'Mid' ELSE 'High' END
               AS customer_value
        FROM enriched e, edges)
"""

CUSTOMER_VALUE_TIERS = _KEPT_ORDERS + """
    SELECT customer_value, COUNT(DISTINCT customer_id) AS n_customers, COUNT(*) AS n_rows,
           CAST(SUM(CAST(sales AS DECIMAL(38, 2))) AS DOUBLE) AS total_sales,
           MIN(customer_total) AS min_customer_total, MAX(customer_total) AS max_customer_total,
           AVG(ship_days) AS avg_ship_days
    FROM tiered GROUP BY customer_value
"""

SHIP_DURATION_SUMMARY = _KEPT_ORDERS + """
    SELECT ship_mode, COUNT(*) AS n_rows, AVG(ship_days) AS avg_ship_days, MIN(ship_days) AS min_ship_days,
           MAX(ship_days) AS max_ship_days, 100.0 * COUNT(*) FILTER (WHERE ship_days < 0) / COUNT(*) AS negative_pct
    FROM tiered WHERE ship_days IS NOT NULL GROUP BY ship_mode
"""

ORDER_WEEKDAY_PROFILE = _KEPT_ORDERS + """,
    days AS (
        SELECT dayname(od) AS order_weekday, CAST(isodow(od) AS INTEGER) AS weekday_no,
               COUNT(DISTINCT order_id) AS n_orders, SUM(CAST(sales AS DECIMAL(38, 2))) AS s
        FROM tiered GROUP BY 1, 2)
    SELECT order_weekday, weekday_no, n_orders, CAST(s AS DOUBLE) AS sales,
           100.0 * CAST(s AS DOUBLE) / CAST(SUM(s) OVER () AS DOUBLE) AS share_pct
    FROM days
"""

GEO_ROLLUP = _KEPT_ORDERS + """
    SELECT CASE GROUPING(region, state) WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'total' END AS level,
           region, state, COUNT(DISTINCT order_id) AS n_orders, COUNT(DISTINCT customer_id) AS n_customers,
           CAST(SUM(CAST(sales AS DECIMAL(38, 2))) AS DOUBLE) AS sales
    FROM tiered GROUP BY ROLLUP (region, state)
"""

CATEGORY_BREAKDOWN = _KEPT_ORDERS + """,
    sub AS (SELECT category, sub_category, SUM(CAST(sales AS DECIMAL(38, 2))) AS s FROM tiered GROUP BY 1, 2)
    SELECT category, sub_category, CAST(s AS DOUBLE) AS sales,
           round_even(100.0 * CAST(s AS DOUBLE) / CAST(SUM(s) OVER () AS DOUBLE), 2) AS share_pct,
           CAST(SUM(s) OVER (PARTITION BY category) AS DOUBLE) AS category_sales,
           round_even(100.0 * CAST(SUM(s) OVER (PARTITION BY category) AS DOUBLE) / CAST(SUM(s) OVER () AS DOUBLE), 2)
               AS category_share_pct,
           CAST(RANK() OVER (PARTITION BY category ORDER BY s DESC) AS INTEGER) AS rank_in_category,
           RANK() OVER (PARTITION BY category ORDER BY s DESC) = 1 AS is_leader
    FROM sub
"""

_LISTED = "machine IN (" + ", ".join(f"'T{i:02d}'" for i in range(1, 36)) + ")"

PROGRAM_TIER_BACKLOG = f"""
    WITH t AS (
        SELECT source_file, machine, COALESCE(fabric_cm, 0.0) AS tier, COUNT(*) AS n_programs, SUM(hours) AS tier_hours
        FROM loom_programs WHERE {_LISTED} AND hours >= 0 GROUP BY 1, 2, 3)
    SELECT *, SUM(tier_hours) OVER (PARTITION BY source_file, machine ORDER BY tier
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_hours
    FROM t
"""

PROGRAM_FABRIC_AREA = """
    WITH p AS (
        SELECT *, CASE WHEN path_def IS NULL THEN 1 ELSE len(string_split(path_def, 'x')) END AS n_lanes FROM loom_programs)
    SELECT source_file, row_seq, CAST(n_lanes AS INTEGER) AS n_lanes, loom_width_cm * length_cm / 10000.0 AS gross_m2,
           CASE WHEN n_lanes = 1 THEN fabric_cm * length_cm / 10000.0
                WHEN n_lanes = 2 THEN fabric_cm * length_cm / 10000.0 + (length_cm - lane1_cm) / 10000.0
                                      + (length_cm - lane2_cm) / 10000.0
                WHEN n_lanes = 3 THEN fabric_cm * length_cm / 10000.0 + (length_cm - lane1_cm) / 10000.0
                                      + (length_cm - lane2_cm) / 10000.0 + (length_cm - lane3_cm) / 10000.0
           END AS fabric_m2
    FROM p
"""

SNAPSHOT_FILE_DATES = """
    WITH f AS (
        SELECT source_file, COUNT(*) AS program_rows FROM loom_programs GROUP BY 1),
    q AS (SELECT source_file, COUNT(*) AS queue_rows FROM loom_queue GROUP BY 1),
    j AS (SELECT COALESCE(f.source_file, q.source_file) AS source_file, COALESCE(program_rows, 0) AS program_rows,
                 COALESCE(queue_rows, 0) AS queue_rows
          FROM f FULL OUTER JOIN q ON f.source_file = q.source_file),
    d AS (SELECT *, try_strptime(regexp_extract(source_file, 'LoomAlloc(.{8})', 1), '%Y%m%d')::DATE AS snapshot_date FROM j)
    SELECT source_file, split_part(source_file, '-', 1) AS plant, snapshot_date, strftime(snapshot_date, '%d.%m.%Y') AS label,
           CAST(snapshot_date + INTERVAL 1 DAY + INTERVAL 9 HOUR AS TIMESTAMP) AS deadline,
           program_rows, queue_rows
    FROM d
"""

CATALOGUE_AUDIT_SUMMARY = """
    WITH r AS (SELECT *, upper(trim(item_code)) AS item_key FROM catalogue_exports),
    k AS (SELECT export_file, item_key, COUNT(*) AS c FROM r GROUP BY 1, 2),
    d AS (SELECT export_file, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * EXCLUDE (item_key) FROM r) GROUP BY 1)
    SELECT r.export_file, MIN(export_date) AS export_date, COUNT(*) AS n_rows, COUNT(DISTINCT r.item_key) AS n_keys,
           (SELECT COUNT(*) FROM k WHERE k.export_file = r.export_file AND c >= 2) AS duplicate_keys,
           COUNT(*) - MIN(d.n_distinct) AS repeated_rows,
           COUNT(*) FILTER (WHERE list_price IS NULL) AS null_prices,
           COUNT(*) FILTER (WHERE colour IS NULL OR trim(colour) = '') AS blank_colours,
           COUNT(*) FILTER (WHERE item_code <> r.item_key) AS untrimmed_codes,
           COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('active', 'discontinued', 'blocked')) AS bad_status
    FROM r JOIN d USING (export_file) GROUP BY r.export_file
"""

SALES_CHANGE_DRIVERS = """
    WITH kept AS (
        SELECT CAST(year(try_strptime(order_date, '%d/%m/%Y')) AS INTEGER) AS y, region, segment, category,
               CAST(sales AS DECIMAL(38, 2)) AS s, coalesce(quantity, 0) AS q
        FROM store_orders WHERE postal_code IS NOT NULL),
    pairs AS (
        SELECT y AS order_year, region, segment, category, s, 0 AS ps, q, 0 AS pq FROM kept WHERE y - 1 IN (SELECT y FROM kept)
        UNION ALL
        SELECT y + 1, region, segment, category, 0, s, 0, q FROM kept WHERE y + 1 IN (SELECT y FROM kept)),
    levels AS (
        SELECT order_year, GROUPING(region, segment, category) AS g, region, segment, category,
               CAST(SUM(s) AS DOUBLE) AS sales, CAST(SUM(ps) AS DOUBLE) AS prev_sales, CAST(SUM(q) AS BIGINT) AS quantity,
               CAST(SUM(pq) AS BIGINT) AS prev_quantity, CAST(SUM(s) - SUM(ps) AS DOUBLE) AS change
        FROM pairs GROUP BY order_year, CUBE (region, segment, category)),
    effects AS (
        SELECT *, CASE WHEN prev_quantity <> 0 THEN (quantity - prev_quantity) * prev_sales / prev_quantity END AS volume_effect
        FROM levels)
    SELECT order_year,
           ['region+segment+category', 'region+segment', 'region+category', 'region', 'segment+category', 'segment',
            'category', 'total'][g + 1] AS level,
           region, segment, category, sales, prev_sales, quantity, prev_quantity, change, volume_effect,
           change - volume_effect AS price_effect,
           100.0 * change / nullif(MAX(change) FILTER (WHERE g = 7) OVER (PARTITION BY order_year), 0) AS change_share_pct
    FROM effects
"""

QUERIES = {
    "sales_change_drivers": SALES_CHANGE_DRIVERS,
    "customer_value_tiers": CUSTOMER_VALUE_TIERS,
    "ship_duration_summary": SHIP_DURATION_SUMMARY,
    "order_weekday_profile": ORDER_WEEKDAY_PROFILE,
    "geo_rollup": GEO_ROLLUP,
    "category_breakdown": CATEGORY_BREAKDOWN,
    "program_tier_backlog": PROGRAM_TIER_BACKLOG,
    "program_fabric_area": PROGRAM_FABRIC_AREA,
    "snapshot_file_dates": SNAPSHOT_FILE_DATES,
    "catalogue_audit_summary": CATALOGUE_AUDIT_SUMMARY,
}

LOOM_FREE_HOURS = f"""
    WITH heads AS (
        SELECT source_file, machine, queue_end FROM (
            SELECT *, row_number() OVER (PARTITION BY source_file, machine ORDER BY row_seq) AS rn
            FROM loom_queue WHERE {_LISTED}) WHERE rn = 1),
    parsed AS (
        SELECT source_file, machine,
               try_strptime(regexp_extract(source_file, 'LoomAlloc(.{{8}})', 1), '%Y%m%d')::DATE AS snapshot_date,
               COALESCE(try_strptime(trim(queue_end), '%d.%m.%Y %H:%M:%S'), try_strptime(trim(queue_end), '%d.%m.%Y %H:%M'))
                   AS queue_end_at
        FROM heads),
    f AS (
        SELECT *, CAST(snapshot_date + INTERVAL 1 DAY + INTERVAL 9 HOUR AS TIMESTAMP) AS deadline FROM parsed)
    SELECT source_file, machine, snapshot_date, queue_end_at, deadline,
           round_even(epoch_us(deadline - queue_end_at) / 3600000000.0, 2) AS free_hours,
           round_even(epoch_us(deadline - queue_end_at) / 3600000000.0, 2) > 0 AS has_free
    FROM f
"""

ORDER_DUPLICATE_AUDIT = """
    WITH d AS (SELECT row_id FROM store_orders GROUP BY row_id HAVING COUNT(*) >= 2)
    SELECT s.row_id, COUNT(*) AS n_copies, COUNT(DISTINCT s) = 1 AS identical, MIN(order_id) AS order_id
    FROM store_orders s JOIN d USING (row_id) GROUP BY s.row_id
"""

_ORDER_COLUMNS = [("row_id", "bigint"), ("order_id", "string"), ("order_date", "string"), ("ship_date", "string"),
                  ("ship_mode", "string"), ("customer_id", "string"), ("customer_name", "string"), ("segment", "string"),
                  ("country", "string"), ("city", "string"), ("state", "string"), ("postal_code", "string"),
                  ("region", "string"), ("product_id", "string"), ("category", "string"), ("sub_category", "string"),
                  ("product_name", "string"), ("sales", "double"), ("quantity", "int"), ("discount", "double")]

ORDER_COLUMN_PROFILE = "\n    UNION ALL\n".join(
    f"""    SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, COUNT({c}) AS non_null,
           COUNT(*) - COUNT({c}) AS nulls, COUNT(DISTINCT {c}) AS n_distinct FROM store_orders"""
    for i, (c, t) in enumerate(_ORDER_COLUMNS)
)

LOOM_QUEUE_AUDIT = f"""
    WITH r AS (
        SELECT source_file, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE machine IS NULL OR NOT ({_LISTED})) AS n_offlist_rows
        FROM loom_queue GROUP BY 1),
    f AS ({LOOM_FREE_HOURS}),
    g AS (
        SELECT source_file, COUNT(*) AS n_listed_looms, COUNT(*) FILTER (WHERE free_hours IS NULL) AS n_no_end,
               COUNT(*) FILTER (WHERE epoch_us(deadline - queue_end_at) <= 0) AS n_past_deadline,
               COUNT(*) FILTER (WHERE epoch_us(deadline - queue_end_at) > 0) AS n_free
        FROM f GROUP BY 1)
    SELECT r.source_file, n_rows, n_offlist_rows, COALESCE(n_listed_looms, 0) AS n_listed_looms,
           35 - COALESCE(n_listed_looms, 0) AS n_missing_looms, COALESCE(n_no_end, 0) AS n_no_end,
           COALESCE(n_past_deadline, 0) AS n_past_deadline, COALESCE(n_free, 0) AS n_free
    FROM r LEFT JOIN g USING (source_file)
"""

QUERIES.update({
    "loom_free_hours": LOOM_FREE_HOURS,
    "order_duplicate_audit": ORDER_DUPLICATE_AUDIT,
    "order_column_profile": ORDER_COLUMN_PROFILE,
    "loom_queue_audit": LOOM_QUEUE_AUDIT,
})

_LEDGER_COLUMNS = [("line_no", "bigint"), ("source_file", "string"), ("period", "string"), ("item", "string"),
                   ("counterparty", "string"), ("collection", "string"), ("warehouse", "string"), ("design", "string"),
                   ("size", "string"), ("pieces", "double"), ("metres", "string"), ("area_m2", "string"),
                   ("amount", "string"), ("amount_usd", "string"), ("cost", "string"), ("comment", "string")]

LEDGER_COLUMN_PROFILE = "\n    UNION ALL\n".join(
    f"""    SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, COUNT({c}) AS non_null,
           COUNT(*) - COUNT({c}) AS nulls, COUNT(DISTINCT {c}) AS n_distinct FROM sales_ledger"""
    for i, (c, t) in enumerate(_LEDGER_COLUMNS)
)

QUERIES["ledger_column_profile"] = LEDGER_COLUMN_PROFILE

PROGRAM_SNAPSHOT_CHANGES = """
    WITH p AS (SELECT *, trim(machine) AS m FROM loom_programs WHERE machine IS NOT NULL),
    state AS (
        SELECT source_file, m AS machine, program, COUNT(*) AS n_rows, round_even(SUM(hours), 2) AS hours
        FROM p GROUP BY 1, 2, 3),
    files AS (
        SELECT source_file, split_part(source_file, '-', 1) AS plant,
               lag(source_file) OVER (PARTITION BY split_part(source_file, '-', 1) ORDER BY source_file) AS prev_file
        FROM (SELECT DISTINCT source_file FROM p)),
    pairs AS (SELECT plant, source_file, prev_file FROM files WHERE prev_file IS NOT NULL),
    cur AS (SELECT pr.plant, pr.source_file, pr.prev_file, s.machine, s.program, s.hours, s.n_rows
            FROM pairs pr JOIN state s ON s.source_file = pr.source_file),
    old AS (SELECT pr.plant, pr.source_file, pr.prev_file, s.machine, s.program, s.hours, s.n_rows
            FROM pairs pr JOIN state s ON s.source_file = pr.prev_file),
    j AS (
        SELECT COALESCE(c.plant, o.plant) AS plant, COALESCE(c.source_file, o.source_file) AS source_file,
               COALESCE(c.prev_file, o.prev_file) AS prev_file, COALESCE(c.machine, o.machine) AS machine,
               COALESCE(c.program, o.program) AS program, o.hours AS old_hours, o.n_rows AS old_rows,
               c.hours AS new_hours, c.n_rows AS new_rows
        FROM cur c FULL OUTER JOIN old o
          ON c.source_file = o.source_file AND c.machine = o.machine AND c.program = o.program)
    SELECT plant, source_file, prev_file, machine, program,
           CASE WHEN old_rows IS NULL THEN 'added' WHEN new_rows IS NULL THEN 'removed' ELSE 'changed' END AS change,
           old_hours, old_rows, new_hours, new_rows
    FROM j
    WHERE old_rows IS NULL OR new_rows IS NULL OR old_hours IS DISTINCT FROM new_hours OR old_rows <> new_rows
"""

LOOM_PROGRAM_AUDIT = f"""
    WITH a AS ({PROGRAM_FABRIC_AREA}),
    p AS (
        SELECT l.*, a.fabric_m2,
               row_number() OVER (PARTITION BY l.source_file, l.machine, l.program ORDER BY l.row_seq) AS k
        FROM loom_programs l JOIN a USING (source_file, row_seq))
    SELECT source_file, COUNT(*) AS n_rows,
           COUNT(*) FILTER (WHERE machine IS NULL OR NOT ({_LISTED})) AS n_offlist_rows,
           COUNT(*) FILTER (WHERE hours IS NULL OR hours < 0) AS n_bad_hours,
           COUNT(*) FILTER (WHERE hours = 0) AS n_zero_hours,
           COUNT(*) FILTER (WHERE fabric_cm IS NULL) AS n_null_fabric,
           COUNT(*) FILTER (WHERE fabric_m2 IS NULL) AS n_no_area,
           COUNT(*) FILTER (WHERE machine IS NOT NULL AND k > 1) AS n_repeat_programs,
           COUNT(DISTINCT CASE WHEN {_LISTED} AND hours >= 0 THEN machine END) AS n_candidate_looms
    FROM p GROUP BY source_file
"""

QUERIES["program_snapshot_changes"] = PROGRAM_SNAPSHOT_CHANGES
QUERIES["loom_program_audit"] = LOOM_PROGRAM_AUDIT
