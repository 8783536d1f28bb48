"""Reference SQL (DuckDB dialect) for the batch reports, used by the tests as an oracle.

Each constant computes one report from the input tables registered as
views under their own names (order_submissions, order_topic, enriched_topic,
product_catalog, sales_requests).  The statements are written plainly, with
whole-partition windows and per-row JSON functions, to state what the
Spark jobs must return rather than how to compute it at scale.
"""

from __future__ import annotations

# Typed orders of submissions: JSON object with orderId a string or null and
# productIds an array of 64-bit integers and nulls; anything else is malformed.
_SUBMISSION_ORDERS = """
sub_json AS (
  SELECT seq, customer_id, body, ts, CASE WHEN json_valid(body) THEN body END AS doc
  FROM order_submissions
), sub_doc AS (
  SELECT seq, customer_id, ts, doc AS body, coalesce(json_type(doc) = 'OBJECT', false) AS is_obj, body AS raw_body
  FROM sub_json
), sub_typed AS (
  SELECT *,
         CASE WHEN is_obj THEN json_type(body, '$.orderId') END AS oid_t,
         CASE WHEN is_obj THEN json_type(body, '$.productIds') END AS pids_t,
         CASE WHEN is_obj AND json_type(body, '$.productIds') = 'ARRAY'
              THEN json_extract(body, '$.productIds[*]') END AS pid_elems
  FROM sub_doc
), sub_orders AS (
  SELECT seq, customer_id, raw_body AS body, ts,
         NOT is_obj
           OR coalesce(oid_t NOT IN ('VARCHAR', 'NULL'), false)
           OR coalesce(pids_t NOT IN ('ARRAY', 'NULL'), false)
           OR coalesce(NOT list_bool_and(list_transform(pid_elems,
                 lambda x: json_type(x) = 'NULL'
                      OR (json_type(x) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(x::VARCHAR AS BIGINT) IS NOT NULL))),
               false) AS malformed,
         CASE WHEN is_obj THEN json_extract_string(body, '$.orderId') END AS raw_order_id,
         list_transform(pid_elems, lambda x: TRY_CAST(x::VARCHAR AS BIGINT)) AS raw_product_ids
  FROM sub_typed
), sub_checked AS (
  SELECT seq, customer_id, body, ts, malformed,
         CASE WHEN NOT malformed THEN raw_order_id END AS order_id,
         CASE WHEN NOT malformed THEN raw_product_ids END AS product_ids,
         CASE WHEN malformed THEN 'malformed_json'
              WHEN raw_order_id IS NULL THEN 'missing_order_id'
              WHEN raw_product_ids IS NULL THEN 'missing_product_ids' END AS reject_reason
  FROM sub_orders
)"""

# Distinct records of the orders topic, decoded the same way.
_TOPIC_ORDERS = """
ot_rec AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, key, value
  FROM order_topic
), ot_doc AS (
  SELECT *, TRY(decode(value)) AS raw_txt, TRY(decode(key)) AS customer_id FROM ot_rec
), ot_json AS (
  SELECT *, CASE WHEN json_valid(raw_txt) THEN raw_txt END AS txt FROM ot_doc
), ot_typed AS (
  SELECT *, coalesce(json_type(txt) = 'OBJECT', false) AS is_obj FROM ot_json
), ot_orders AS (
  SELECT topic, partition, "offset", timestamp, key, customer_id,
         NOT is_obj
           OR coalesce(json_type(txt, '$.orderId') NOT IN ('VARCHAR', 'NULL'), false)
           OR coalesce(json_type(txt, '$.productIds') NOT IN ('ARRAY', 'NULL'), false)
           OR coalesce(NOT list_bool_and(list_transform(json_extract(txt, '$.productIds[*]'),
                 lambda x: json_type(x) = 'NULL'
                      OR (json_type(x) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(x::VARCHAR AS BIGINT) IS NOT NULL))),
               false) AS malformed,
         CASE WHEN is_obj THEN json_extract_string(txt, '$.orderId') END AS raw_order_id,
         CASE WHEN is_obj AND json_type(txt, '$.productIds') = 'ARRAY'
              THEN list_transform(json_extract(txt, '$.productIds[*]'), lambda x: TRY_CAST(x::VARCHAR AS BIGINT)) END
           AS raw_product_ids
  FROM ot_typed
), ot_checked AS (
  SELECT topic, partition, "offset", timestamp, key, customer_id, malformed,
         CASE WHEN NOT malformed THEN raw_order_id END AS order_id,
         CASE WHEN NOT malformed THEN raw_product_ids END AS product_ids,
         CASE WHEN malformed THEN 'malformed_json'
              WHEN raw_order_id IS NULL THEN 'missing_order_id'
              WHEN raw_product_ids IS NULL THEN 'missing_product_ids' END AS reject_reason
  FROM ot_orders
)"""

_FIRST_LISTINGS = """
listing AS (
  SELECT id, name, price, catalog_pos FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY catalog_pos) AS rn
    FROM product_catalog WHERE id IS NOT NULL) WHERE rn = 1
)"""

# Per decodable order record, the first bad element (null or unlisted id).
_TOPIC_FIRST_BAD = """
ot_items AS (
  SELECT o.topic, o.partition, o."offset", o.timestamp, o.key, o.order_id,
         u.pos - 1 AS pos, o.product_ids[u.pos] AS product_id
  FROM ot_checked o, LATERAL (SELECT unnest(range(1, len(o.product_ids) + 1)) AS pos) u
  WHERE o.reject_reason IS NULL
), ot_bad AS (
  SELECT topic, partition, "offset", min(pos) AS pos, arg_min(product_id, pos) AS product_id
  FROM ot_items i
  WHERE product_id IS NULL OR NOT EXISTS (SELECT 1 FROM listing l WHERE l.id = i.product_id)
  GROUP BY ALL
), ot_withheld AS (
  SELECT topic, partition, "offset", timestamp, order_id, 'missing_customer_id' AS reject_reason,
         NULL::BIGINT AS product_id
  FROM ot_checked WHERE reject_reason IS NULL AND key IS NULL
  UNION ALL
  SELECT o.topic, o.partition, o."offset", o.timestamp, o.order_id,
         CASE WHEN b.product_id IS NULL THEN 'null_product_id' ELSE 'unknown_product' END,
         b.product_id
  FROM ot_checked o JOIN ot_bad b USING (topic, partition, "offset")
  WHERE o.reject_reason IS NULL AND o.key IS NOT NULL
)"""

# Distinct records of the enriched topic, decoded and checked.
_ENRICHED = """
en_rec AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, key, value
  FROM enriched_topic
), en_doc AS (
  SELECT *, TRY(decode(value)) AS raw_txt FROM en_rec
), en_json AS (
  SELECT *, CASE WHEN json_valid(raw_txt) THEN raw_txt END AS txt FROM en_doc
), en_obj AS (
  SELECT *, coalesce(json_type(txt) = 'OBJECT', false) AS is_obj FROM en_json
), en_elems AS (
  SELECT *,
         CASE WHEN is_obj AND json_type(txt, '$.products') = 'ARRAY'
              THEN json_extract(txt, '$.products[*]') END AS elems
  FROM en_obj
), en_typed AS (
  SELECT *,
         NOT is_obj
           OR coalesce(json_type(txt, '$.orderId') NOT IN ('VARCHAR', 'NULL'), false)
           OR coalesce(json_type(txt, '$.products') NOT IN ('ARRAY', 'NULL'), false)
           OR coalesce(NOT list_bool_and(list_transform(elems, lambda e:
                 json_type(e) = 'NULL'
                 OR (json_type(e) = 'OBJECT'
                     AND coalesce(json_type(e, '$.id') = 'NULL'
                                  OR (json_type(e, '$.id') IN ('BIGINT', 'UBIGINT')
                                      AND TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) IS NOT NULL), true)
                     AND coalesce(json_type(e, '$.name') IN ('VARCHAR', 'NULL'), true)
                     AND coalesce(json_type(e, '$.price') = 'NULL'
                                  OR (json_type(e, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                      AND TRY_CAST(json_extract_string(e, '$.price') AS DECIMAL(38, 10))
                                          = TRY_CAST(json_extract_string(e, '$.price') AS DECIMAL(18, 2))), true)))),
               false) AS malformed
  FROM en_elems
), en_checked AS (
  SELECT topic, partition, "offset", timestamp, key, txt, malformed, elems,
         CASE WHEN malformed THEN 'malformed_json'
              WHEN elems IS NULL
                   OR NOT coalesce(list_bool_and(list_transform(elems, lambda e:
                        json_type(e) = 'OBJECT'
                        AND coalesce(json_type(e, '$.id') <> 'NULL', false)
                        AND coalesce(json_type(e, '$.price') <> 'NULL', false))), true)
                THEN 'invalid_product' END AS reject_reason
  FROM en_typed
), en_items AS (
  SELECT c.partition, c."offset", c.timestamp, u.pos - 1 AS pos,
         TRY_CAST(json_extract_string(c.elems[u.pos], '$.id') AS BIGINT) AS product_id,
         json_extract_string(c.elems[u.pos], '$.name') AS name,
         CAST(json_extract_string(c.elems[u.pos], '$.price') AS DECIMAL(18, 2)) AS price,
         epoch_ms(c.timestamp) AS ts_ms
  FROM en_checked c, LATERAL (SELECT unnest(range(1, len(c.elems) + 1)) AS pos) u
  WHERE c.reject_reason IS NULL
), en_judged AS (
  SELECT *,
         ts_ms - ts_ms % 3600000 AS ws_ms,
         max(ts_ms) OVER (PARTITION BY partition ORDER BY "offset", pos ROWS UNBOUNDED PRECEDING) AS stream_ms
  FROM en_items
)"""

_FOLD = """
SELECT make_timestamp(ws_ms * 1000) AS window_start,
       make_timestamp((ws_ms + 3600000) * 1000) AS window_end,
       product_id,
       arg_max(price, partition::HUGEINT * 19807040628566084398385987584
                      + "offset"::HUGEINT * 2147483648 + pos) AS latest_price,
       sum(price) AS total_price_paid,
       count(*) AS quantity
"""

HOURLY_PRODUCT_SALES_SQL = f"""
WITH {_ENRICHED.strip()}
{_FOLD}
FROM en_judged GROUP BY ws_ms, product_id
"""

HOURLY_SALES_WITH_GRACE_SQL = f"""
WITH {_ENRICHED.strip()}
{_FOLD}
FROM en_judged WHERE ws_ms + 3600000 + 300000 > stream_ms GROUP BY ws_ms, product_id
"""

SALES_QUANTITY_SQL = f"""
SELECT window_start, product_id, quantity FROM ({HOURLY_PRODUCT_SALES_SQL})
"""

SALES_TOTAL_PAID_SQL = f"""
SELECT window_start, product_id, total_price_paid FROM ({HOURLY_PRODUCT_SALES_SQL})
"""

SALES_LATEST_PRICE_SQL = f"""
SELECT window_start, product_id, latest_price FROM ({HOURLY_PRODUCT_SALES_SQL})
"""

EXPLODED_ORDER_ITEMS_SQL = f"""
WITH {_ENRICHED.strip()}
SELECT partition, "offset", pos::INTEGER AS pos, product_id, name, price, timestamp FROM en_items
"""

HOURLY_WINDOWS_SQL = f"""
WITH {_ENRICHED.strip()}
SELECT partition, "offset", pos::INTEGER AS pos, product_id, timestamp,
       make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS window_start,
       make_timestamp((ts_ms - ts_ms % 3600000 + 3600000) * 1000) AS window_end
FROM en_items
"""

GRACE_VERDICTS_SQL = f"""
WITH {_ENRICHED.strip()}
SELECT partition, "offset", pos::INTEGER AS pos, product_id, timestamp,
       make_timestamp((ws_ms + 3600000) * 1000) AS window_end,
       make_timestamp(stream_ms * 1000) AS stream_time,
       ws_ms + 3600000 + 300000 > stream_ms AS on_time
FROM en_judged
"""

LATE_ITEM_COUNTS_SQL = f"""
WITH {_ENRICHED.strip()}
SELECT partition, make_timestamp(ws_ms * 1000) AS window_start, count(*) AS items,
       count(*) FILTER (WHERE NOT (ws_ms + 3600000 + 300000 > stream_ms)) AS late,
       greatest(max(stream_ms - ts_ms), 0) AS max_delay_ms
FROM en_judged GROUP BY partition, ws_ms
"""

ENRICHED_REJECT_REASONS_SQL = f"""
WITH {_ENRICHED.strip()}
SELECT partition, "offset", reject_reason FROM en_checked
"""

SUBMISSION_ORDERS_SQL = f"""
WITH {_SUBMISSION_ORDERS.strip()}
SELECT seq, customer_id, order_id, product_ids, ts, malformed FROM sub_checked
"""

SUBMISSION_REJECT_REASONS_SQL = f"""
WITH {_SUBMISSION_ORDERS.strip()}
SELECT seq, reject_reason FROM sub_checked
"""

TOPIC_ORDERS_SQL = f"""
WITH {_TOPIC_ORDERS.strip()}
SELECT partition, "offset", timestamp, customer_id, order_id, product_ids, malformed FROM ot_checked
"""

FIRST_LISTINGS_SQL = f"""
WITH {_FIRST_LISTINGS.strip()}
SELECT id, name, price, catalog_pos FROM listing
"""

DUPLICATE_LISTINGS_SQL = """
SELECT id, count(*) AS listings, min(catalog_pos) AS kept_catalog_pos,
       count(DISTINCT (name, price)) > 1 AS conflicting
FROM product_catalog GROUP BY id HAVING count(*) >= 2
"""

WITHHELD_ORDERS_SQL = f"""
WITH {_TOPIC_ORDERS.strip()}, {_FIRST_LISTINGS.strip()}, {_TOPIC_FIRST_BAD.strip()}
SELECT partition, "offset", order_id, reject_reason, product_id,
       CASE WHEN reject_reason = 'unknown_product' THEN 'Product with id ' || product_id || ' not found' END
         AS message
FROM ot_withheld
"""

UNKNOWN_PRODUCTS_SQL = f"""
WITH {_TOPIC_ORDERS.strip()}, {_FIRST_LISTINGS.strip()}, {_TOPIC_FIRST_BAD.strip()}
SELECT product_id, count(DISTINCT (topic, partition, "offset")) AS orders, count(*) AS occurrences,
       min(timestamp) AS first_seen
FROM ot_items i
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listing l WHERE l.id = i.product_id)
GROUP BY product_id
"""

REJECT_COUNTS_SQL = f"""
WITH {_SUBMISSION_ORDERS.strip()}, {_TOPIC_ORDERS.strip()}, {_FIRST_LISTINGS.strip()},
{_TOPIC_FIRST_BAD.strip()}, {_ENRICHED.strip()},
refused AS (
  SELECT 'intake' AS stage, reject_reason, ts AS at_ts FROM sub_checked WHERE reject_reason IS NOT NULL
  UNION ALL
  SELECT 'enrichment', reject_reason, timestamp FROM ot_checked WHERE reject_reason IS NOT NULL
  UNION ALL
  SELECT 'enrichment', reject_reason, timestamp FROM ot_withheld
  UNION ALL
  SELECT 'aggregation', reject_reason, timestamp FROM en_checked WHERE reject_reason IS NOT NULL
)
SELECT stage, reject_reason,
       make_timestamp((epoch_ms(at_ts) - epoch_ms(at_ts) % 3600000) * 1000) AS hour, count(*) AS records
FROM refused GROUP BY ALL
"""

RECONCILIATION_SQL = f"""
WITH {_SUBMISSION_ORDERS.strip()}, {_TOPIC_ORDERS.strip()}, {_FIRST_LISTINGS.strip()},
{_TOPIC_FIRST_BAD.strip()}, {_ENRICHED.strip()},
stages AS (
  SELECT 'intake' AS stage, count(*) AS input_count, count(*) FILTER (WHERE reject_reason IS NULL) AS accepted
  FROM sub_checked
  UNION ALL
  SELECT 'enrichment', (SELECT count(*) FROM ot_checked),
         (SELECT count(*) FROM ot_checked WHERE reject_reason IS NULL) - (SELECT count(*) FROM ot_withheld)
  UNION ALL
  SELECT 'aggregation', count(*), count(*) FILTER (WHERE reject_reason IS NULL) FROM en_checked
  UNION ALL
  SELECT 'items', count(*), count(*) FILTER (WHERE ws_ms + 3600000 + 300000 > stream_ms) FROM en_judged
)
SELECT stage, input_count, accepted, input_count - accepted AS refused FROM stages
"""

_SALES_TABLE = f"""
WITH {_ENRICHED.strip()}, h AS (
{_FOLD}
FROM en_judged WHERE ws_ms + 3600000 + 300000 > stream_ms GROUP BY ws_ms, product_id
)"""

LATEST_SALES_SNAPSHOT_SQL = f"""
{_SALES_TABLE}
SELECT product_id, window_start, window_end, latest_price, total_price_paid, quantity
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY window_start DESC) AS rn FROM h)
WHERE rn = 1
"""

LATEST_PRODUCT_SALES_SQL = f"""
{_SALES_TABLE}, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY window_start DESC) AS rn FROM h)
  WHERE rn = 1
)
SELECT product_id, window_start, window_end, latest_price, total_price_paid, quantity
FROM latest WHERE product_id IN (SELECT product_id FROM sales_requests WHERE product_id IS NOT NULL)
"""

SALES_WINDOW_FETCHES_SQL = f"""
{_SALES_TABLE}
SELECT r.request_id, h.product_id, h.window_start, h.window_end, h.latest_price, h.total_price_paid, h.quantity
FROM sales_requests r JOIN h ON h.product_id = r.product_id
WHERE r.time_from IS NOT NULL AND r.time_to IS NOT NULL AND h.window_start BETWEEN r.time_from AND r.time_to
ORDER BY r.request_id, h.window_start
"""

SALES_REQUEST_ANSWERS_SQL = f"""
{_SALES_TABLE}, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY window_start DESC) AS rn FROM h)
  WHERE rn = 1
)
SELECT r.request_id, h.product_id, h.window_start, h.window_end, h.latest_price, h.total_price_paid, h.quantity
FROM sales_requests r JOIN h ON h.product_id = r.product_id
WHERE r.time_from IS NOT NULL AND r.time_to IS NOT NULL AND h.window_start BETWEEN r.time_from AND r.time_to
UNION ALL
SELECT r.request_id, l.product_id, l.window_start, l.window_end, l.latest_price, l.total_price_paid, l.quantity
FROM sales_requests r JOIN latest l ON l.product_id = r.product_id
WHERE r.time_from IS NULL AND r.time_to IS NULL
"""

SUBMISSION_SALES_SQL = f"""
WITH {_SUBMISSION_ORDERS.strip()}, {_FIRST_LISTINGS.strip()},
items AS (
  SELECT s.seq, s.ts, u.pos - 1 AS pos, s.product_ids[u.pos] AS product_id
  FROM sub_checked s, LATERAL (SELECT unnest(range(1, len(s.product_ids) + 1)) AS pos) u
  WHERE s.reject_reason IS NULL AND s.customer_id IS NOT NULL
), priced AS (
  SELECT i.*, l.price FROM items i LEFT JOIN listing l ON l.id = i.product_id
), good AS (
  SELECT * FROM priced WHERE seq NOT IN (SELECT seq FROM priced WHERE price IS NULL)
)
SELECT make_timestamp((epoch_ms(ts) - epoch_ms(ts) % 3600000) * 1000) AS window_start,
       make_timestamp((epoch_ms(ts) - epoch_ms(ts) % 3600000 + 3600000) * 1000) AS window_end,
       product_id,
       arg_max(price, seq::HUGEINT * 2147483648 + pos) AS latest_price,
       sum(price) AS total_price_paid, count(*) AS quantity
FROM good GROUP BY 1, 2, 3
"""

TOPIC_SALES_SQL = f"""
WITH {_TOPIC_ORDERS.strip()}, {_FIRST_LISTINGS.strip()},
items AS (
  SELECT o.partition, o."offset", o.timestamp, u.pos - 1 AS pos, o.product_ids[u.pos] AS product_id
  FROM ot_checked o, LATERAL (SELECT unnest(range(1, len(o.product_ids) + 1)) AS pos) u
  WHERE o.reject_reason IS NULL AND o.key IS NOT NULL
), priced AS (
  SELECT i.*, l.price FROM items i LEFT JOIN listing l ON l.id = i.product_id
), good AS (
  SELECT *, epoch_ms(timestamp) AS ts_ms FROM priced p
  WHERE NOT EXISTS (SELECT 1 FROM priced q WHERE q.partition = p.partition AND q."offset" = p."offset"
                    AND q.price IS NULL)
), judged AS (
  SELECT *, ts_ms - ts_ms % 3600000 AS ws_ms,
         max(ts_ms) OVER (PARTITION BY partition ORDER BY "offset", pos ROWS UNBOUNDED PRECEDING) AS stream_ms
  FROM good
)
SELECT make_timestamp(ws_ms * 1000) AS window_start, make_timestamp((ws_ms + 3600000) * 1000) AS window_end,
       product_id, max(price) AS latest_price, sum(price) AS total_price_paid, count(*) AS quantity
FROM judged WHERE ws_ms + 3600000 + 300000 > stream_ms GROUP BY ws_ms, product_id
"""

AUDIT_RECORDS_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp,
       TRY(decode(key)) AS customer_id, TRY(decode(value)) AS payload
FROM (SELECT * FROM order_topic UNION ALL SELECT * FROM enriched_topic)
"""

ACCEPTED_SUBMISSIONS_SQL = f"""
WITH {_SUBMISSION_ORDERS.strip()}
SELECT seq, customer_id, order_id, product_ids, ts FROM sub_checked WHERE reject_reason IS NULL
"""

_ENRICHED_ORDERS = f"""
WITH {_TOPIC_ORDERS.strip()}, {_FIRST_LISTINGS.strip()}, {_TOPIC_FIRST_BAD.strip()},
enriched AS (
  SELECT o.topic, o.partition, o."offset", o.customer_id, o.order_id, o.timestamp, o.key,
         coalesce(list(CASE WHEN l.id IS NOT NULL THEN {{'id': l.id, 'name': l.name, 'price': l.price}} END
                       ORDER BY i.pos) FILTER (WHERE i.pos IS NOT NULL), []) AS products
  FROM ot_checked o
  LEFT JOIN ot_items i USING (topic, partition, "offset")
  LEFT JOIN listing l ON l.id = i.product_id
  WHERE o.reject_reason IS NULL
  GROUP BY ALL
)"""

ENRICHED_ORDERS_SQL = f"""
{_ENRICHED_ORDERS}
SELECT partition, "offset", customer_id, order_id, products, timestamp FROM enriched
"""

ACCEPTED_ENRICHMENT_SQL = f"""
{_ENRICHED_ORDERS}
SELECT customer_id, order_id, products, partition, "offset", timestamp FROM enriched e
WHERE NOT EXISTS (SELECT 1 FROM ot_withheld w
                  WHERE w.topic = e.topic AND w.partition = e.partition AND w."offset" = e."offset")
"""

TOPIC_ENRICHED_SQL = f"""
WITH {_ENRICHED.strip()}
SELECT partition, "offset", timestamp, TRY(decode(key)) AS customer_id,
       CASE WHEN NOT malformed THEN json_extract_string(txt, '$.orderId') END AS order_id,
       CASE WHEN NOT malformed THEN list_transform(elems, lambda e:
            CASE WHEN json_type(e) = 'OBJECT' THEN
              {{'id': TRY_CAST(json_extract_string(e, '$.id') AS BIGINT),
                'name': json_extract_string(e, '$.name'),
                'price': TRY_CAST(json_extract_string(e, '$.price') AS DECIMAL(18, 2))}} END) END AS products,
       malformed
FROM en_checked
"""

CUSTOMER_SPEND_SQL = f"""
WITH paid AS (
  SELECT r.customer_id, (i.timestamp AT TIME ZONE 'UTC')::DATE AS day, i.price
  FROM ({EXPLODED_ORDER_ITEMS_SQL}) i JOIN ({TOPIC_ENRICHED_SQL}) r USING (partition, "offset")
  WHERE r.customer_id IS NOT NULL
)
SELECT customer_id, 'day' AS period, day AS period_start, sum(price)::DECIMAL(28,2) AS total_paid FROM paid GROUP BY ALL
UNION ALL
SELECT customer_id, 'month', date_trunc('month', day)::DATE, sum(price)::DECIMAL(28,2) FROM paid GROUP BY ALL
"""

RESENT_SALES_SQL = f"""
WITH items AS ({EXPLODED_ORDER_ITEMS_SQL}),
valid AS (SELECT partition, "offset" FROM ({ENRICHED_REJECT_REASONS_SQL}) WHERE reject_reason IS NULL),
sent AS (SELECT DISTINCT partition, "offset", key, value FROM enriched_topic JOIN valid USING (partition, "offset")),
resent AS (
  SELECT partition, "offset" FROM sent
  QUALIFY row_number() OVER (PARTITION BY partition, key, value ORDER BY "offset") > 1
)
SELECT make_timestamp((epoch_ms(timestamp) - epoch_ms(timestamp) % 3600000) * 1000) AS window_start, product_id,
       count(*) AS resent_quantity, sum(price)::DECIMAL(28,2) AS resent_total
FROM items JOIN resent USING (partition, "offset") GROUP BY 1, 2
"""

PRICE_DRIFT_SQL = f"""
WITH drifts AS (
  SELECT make_timestamp((epoch_ms(i.timestamp) - epoch_ms(i.timestamp) % 3600000) * 1000) AS window_start,
         i.product_id, c.price AS catalog_price, i.price - c.price AS drift
  FROM ({EXPLODED_ORDER_ITEMS_SQL}) i LEFT JOIN ({FIRST_LISTINGS_SQL}) c ON c.id = i.product_id
)
SELECT window_start, product_id, catalog_price, count(*) AS quantity, min(drift)::DECIMAL(19,2) AS min_drift,
       max(drift)::DECIMAL(19,2) AS max_drift, sum(drift)::DECIMAL(29,2) AS total_drift
FROM drifts GROUP BY 1, 2, 3
"""

_CHARGED_PRICES = f"""
  SELECT product_id, timestamp, price FROM ({EXPLODED_ORDER_ITEMS_SQL})
  QUALIFY row_number() OVER (PARTITION BY product_id, timestamp ORDER BY partition DESC, "offset" DESC, pos DESC) = 1
"""

PRICE_HISTORY_SQL = f"""
WITH changes AS (
  SELECT * FROM ({_CHARGED_PRICES})
  QUALIFY lag(price) OVER (PARTITION BY product_id ORDER BY timestamp) IS DISTINCT FROM price
)
SELECT product_id, timestamp AS valid_from,
       lead(timestamp) OVER (PARTITION BY product_id ORDER BY timestamp) AS valid_to, price
FROM changes
"""

PAST_PRICE_ORDERS_SQL = f"""
WITH orders AS ({ACCEPTED_ENRICHMENT_SQL}), charged AS ({_CHARGED_PRICES}),
items AS (
  SELECT partition, "offset", timestamp, pos, products[pos] AS p
  FROM (SELECT *, unnest(range(1, len(products) + 1)) AS pos FROM orders)
),
lists AS (
  SELECT i.partition, i."offset",
         list({{'id': p.id, 'name': p.name, 'price': coalesce(c.price, p.price)}} ORDER BY pos) AS products
  FROM items i ASOF LEFT JOIN charged c ON c.product_id = i.p.id AND i.timestamp >= c.timestamp
  GROUP BY ALL
)
SELECT o.customer_id, o.order_id, coalesce(l.products, o.products) AS products, partition, "offset", o.timestamp
FROM orders o LEFT JOIN lists l USING (partition, "offset")
"""

TOTALS_BY_LEVEL_SQL = f"""
WITH items AS (
  SELECT i.*, r.customer_id, (i.timestamp AT TIME ZONE 'UTC')::DATE AS day, hash(partition, "offset") AS record
  FROM ({EXPLODED_ORDER_ITEMS_SQL}) i JOIN ({TOPIC_ENRICHED_SQL}) r USING (partition, "offset")
)
SELECT 'product' AS level, product_id, NULL::VARCHAR AS customer_id, NULL::DATE AS day, count(DISTINCT record) AS orders,
       count(*) AS units, sum(price)::DECIMAL(28,2) AS total_paid FROM items GROUP BY product_id
UNION ALL SELECT 'customer', NULL, customer_id, NULL, count(DISTINCT record), count(*), sum(price) FROM items GROUP BY customer_id
UNION ALL SELECT 'day', NULL, NULL, day, count(DISTINCT record), count(*), sum(price) FROM items GROUP BY day
UNION ALL SELECT 'total', NULL, NULL, NULL, count(DISTINCT record), count(*), sum(price) FROM items
"""

BEST_SELLERS_SQL = f"""
SELECT window_start, product_id, rank() OVER (PARTITION BY window_start ORDER BY quantity DESC)::INTEGER AS rank, quantity AS units
FROM ({SALES_QUANTITY_SQL}) QUALIFY rank() OVER (PARTITION BY window_start ORDER BY quantity DESC) <= 10
"""

BOUGHT_TOGETHER_SQL = f"""
WITH held AS (
  SELECT DISTINCT partition, "offset", product_id FROM ({EXPLODED_ORDER_ITEMS_SQL})
), own AS (
  SELECT product_id, count(*) AS orders FROM held GROUP BY ALL
), pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS shared_orders
  FROM held a JOIN held b ON a.partition = b.partition AND a."offset" = b."offset" AND a.product_id != b.product_id GROUP BY ALL
)
SELECT product_id, companion_id, row_number() OVER best::INTEGER AS rank, shared_orders, shared_orders / orders AS share
FROM pairs JOIN own USING (product_id) WINDOW best AS (PARTITION BY product_id ORDER BY shared_orders DESC, companion_id)
QUALIFY row_number() OVER best <= 10
"""

# Sessions end after 30 minutes without an order.
BUYING_SESSIONS_SQL = f"""
WITH paid AS (
  SELECT partition, "offset", count(*) AS units, sum(price) AS paid FROM ({EXPLODED_ORDER_ITEMS_SQL}) GROUP BY ALL
), orders AS (
  SELECT r.customer_id, r.timestamp AS ts, coalesce(units, 0) AS units, coalesce(paid, 0) AS paid
  FROM ({TOPIC_ENRICHED_SQL}) r JOIN ({ENRICHED_REJECT_REASONS_SQL}) c USING (partition, "offset") LEFT JOIN paid USING (partition, "offset")
  WHERE reject_reason IS NULL AND r.customer_id IS NOT NULL
), starts AS (
  SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY customer_id ORDER BY ts) + INTERVAL 30 MINUTES, true)::INT AS begins FROM orders
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY customer_id ORDER BY ts) AS session FROM starts
)
SELECT customer_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS orders, sum(units)::BIGINT AS units,
       sum(paid)::DECIMAL(28,2) AS total_paid
FROM numbered GROUP BY customer_id, session
"""

# Hours that every topic partition has left behind by the grace.
CLOSED_HOURS_SQL = f"""
WITH reached AS (SELECT partition, max(stream_time) AS t FROM ({GRACE_VERDICTS_SQL}) GROUP BY partition)
SELECT * FROM ({HOURLY_SALES_WITH_GRACE_SQL}) WHERE window_end + INTERVAL 5 MINUTES <= (SELECT min(t) FROM reached)
"""
