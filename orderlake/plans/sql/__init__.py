"""Expected-result SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file here computes the same result as the query of that
name directly over the input tables, registered as views under their table
names. The tests compare the Spark queries with these statements.
"""

from __future__ import annotations

import re
from importlib import resources

from orderlake.functions.text import WHITESPACE

# The trim character set as a DuckDB string expression.
WS_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"

# Shared fragments, substituted for {{silver}} and {{facts}}: the cleaned
# orders (complete rows, newest version per order ID, normalised) and the
# order facts projected from them.
SILVER_SQL = """(
  SELECT event_id, order_id, customer_id, product_id,
    upper(trim(product_name, {{ws}})) AS product_name,
    upper(trim(category, {{ws}})) AS category,
    CASE WHEN isnan(unit_price) OR isinf(unit_price) THEN NULL ELSE CAST(unit_price AS DECIMAL(38,9)) END AS unit_price,
    quantity,
    CASE WHEN isnan(total_amount) OR isinf(total_amount) THEN NULL ELSE CAST(total_amount AS DECIMAL(38,9)) END AS total_amount,
    rating,
    trim(review_text, {{ws}}) AS review_text,
    trim(customer_city, {{ws}}) AS customer_city,
    upper(trim(payment_method, {{ws}})) AS payment_method,
    event_timestamp,
    CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS order_date,
    ingestion_timestamp,
    ingestion_source
  FROM {source}
  WHERE order_id IS NOT NULL AND event_timestamp IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY ingestion_timestamp DESC, event_timestamp DESC, event_id DESC) = 1
)"""

FACTS_SQL = """(
  SELECT order_id, customer_id, product_id, category, order_date, unit_price, quantity,
         total_amount, rating, review_text, payment_method, customer_city
  FROM {silver}
)"""

# Daily sales over facts, means rounded half away from zero from the exact
# quotient (integer nano-units), substituted for {{daily_of:<relation>}}.
DAILY_SQL = """(
  SELECT order_date, category, total_orders, unique_customers, total_units_sold, total_revenue,
    CASE WHEN n_amt > 0 THEN
      CAST(sign(s_amt) * ((200 * abs(s_amt) + 1000000000 * n_amt) // (2000000000 * n_amt)) AS DECIMAL(38,0))
        * CAST(0.01 AS DECIMAL(3,2))
    END :: DECIMAL(38,9) AS avg_order_value,
    CASE WHEN n_rat > 0 THEN
      CAST(sign(s_rat) * ((200 * abs(s_rat) + n_rat) // (2 * n_rat)) AS DOUBLE) / 100
    END AS avg_customer_rating
  FROM (
    SELECT order_date, category,
      count(DISTINCT order_id) AS total_orders,
      count(DISTINCT customer_id) AS unique_customers,
      CAST(sum(quantity) AS BIGINT) AS total_units_sold,
      CAST(sum(total_amount) AS DECIMAL(38,9)) AS total_revenue,
      sum(CAST(total_amount * 1000000000 AS HUGEINT)) AS s_amt,
      count(total_amount) AS n_amt,
      CAST(sum(rating) AS HUGEINT) AS s_rat,
      count(rating) AS n_rat
    FROM {facts}
    GROUP BY order_date, category
  )
)"""


def silver_of(source: str) -> str:
    return SILVER_SQL.replace("{source}", source)


def facts_of(source: str) -> str:
    return FACTS_SQL.replace("{silver}", silver_of(source))


def daily_of(source: str) -> str:
    return DAILY_SQL.replace("{facts}", facts_of(source))


_OF = {"silver_of": silver_of, "facts_of": facts_of, "daily_of": daily_of}


# Review scoring over a relation with order_id, customer_id, rating and
# review_text: substituted for {{scored}} (every cleaned order) and
# {{capped}} (the 50 smallest order IDs).
_SCORE_SELECT = """SELECT order_id, customer_id, rating, review_text,
    CASE WHEN rating >= 4 OR contains(t, 'amazing') OR contains(t, 'exceeded') OR contains(t, 'fantastic')
           THEN 'POSITIVE'
         WHEN rating <= 2 OR contains(t, 'terrible') OR contains(t, 'damaged') OR contains(t, 'disappointed')
           THEN 'NEGATIVE'
         ELSE 'NEUTRAL' END AS ai_sentiment,
    CAST(CASE WHEN rating >= 4 OR contains(t, 'amazing') OR contains(t, 'exceeded') OR contains(t, 'fantastic')
           THEN 0.95
         WHEN rating <= 2 OR contains(t, 'terrible') OR contains(t, 'damaged') OR contains(t, 'disappointed')
           THEN 0.92
         ELSE 0.80 END AS DOUBLE) AS ai_confidence_score,
    CASE WHEN contains(t, 'suspicious') OR contains(t, 'refund') OR (rating = 1 AND contains(t, 'stopped working'))
         THEN 'SUSPICIOUS' ELSE 'NORMAL' END AS anomaly_flag,
    CASE WHEN contains(t, 'suspicious') OR contains(t, 'refund') OR (rating = 1 AND contains(t, 'stopped working'))
         THEN 'High risk refund demand or transaction flag' ELSE 'Standard transaction pattern' END AS anomaly_reason,
    'rules-v1' AS model_version
  FROM (SELECT order_id, customer_id, coalesce(rating, 3) AS rating, coalesce(review_text, '') AS review_text,
               lower(coalesce(review_text, '')) AS t
        FROM {source})"""

SCORED_SQL = "(" + _SCORE_SELECT.replace("{source}", "{{silver}}") + ")"
CAPPED_SQL = "(" + _SCORE_SELECT.replace("{source}", "(SELECT * FROM {{silver}} ORDER BY order_id LIMIT 50)") + ")"


def scored_of(source: str) -> str:
    return "(" + _SCORE_SELECT.replace("{source}", source) + ")"


# Buffered event lines classified and parsed, substituted for {{parsed_lines}}:
# blank, reason (null when valid) and the 15 typed event fields.
_STRING_FIELDS = ("event_id", "order_id", "customer_id", "product_id", "product_name", "category",
                  "review_text", "customer_city", "payment_method", "ingestion_source")
_TYPE_CHECKS = " AND ".join(
    [f"coalesce(json_type(line, '$.{f}'), 'NULL') IN ('NULL', 'VARCHAR')" for f in _STRING_FIELDS]
    + [f"coalesce(json_type(line, '$.{f}'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')" for f in ("quantity", "rating")]
    + [f"coalesce(json_type(line, '$.{f}'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')"
       for f in ("unit_price", "total_amount")]
    + ["(coalesce(json_type(line, '$.event_timestamp'), 'NULL') = 'NULL' OR ("
       "json_type(line, '$.event_timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, "
       "'$.event_timestamp'), '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?(Z|[+-]\\d{2}:\\d{2})') "
       "AND TRY_CAST(json_extract_string(line, '$.event_timestamp') AS TIMESTAMPTZ) IS NOT NULL))"]
)
PARSED_LINES_SQL = f"""(
  SELECT *,
    CASE WHEN NOT blank AND reason IS NULL THEN CAST(json_extract_string(line, '$.event_id') AS VARCHAR) END AS event_id,
    CASE WHEN NOT blank AND reason IS NULL THEN json_extract_string(line, '$.order_id') END AS order_id,
    CASE WHEN NOT blank AND reason IS NULL THEN json_extract_string(line, '$.customer_id') END AS customer_id,
    CASE WHEN NOT blank AND reason IS NULL THEN json_extract_string(line, '$.product_id') END AS product_id,
    CASE WHEN NOT blank AND reason IS NULL THEN json_extract_string(line, '$.product_name') END AS product_name,
    CASE WHEN NOT blank AND reason IS NULL THEN json_extract_string(line, '$.category') END AS category,
    CASE WHEN NOT blank AND reason IS NULL THEN CAST(json_extract(line, '$.unit_price') AS DOUBLE) END AS unit_price,
    CASE WHEN NOT blank AND reason IS NULL THEN CAST(json_extract(line, '$.quantity') AS BIGINT) END AS quantity,
    CASE WHEN NOT blank AND reason IS NULL THEN CAST(json_extract(line, '$.total_amount') AS DOUBLE) END AS total_amount,
    CASE WHEN NOT blank AND reason IS NULL THEN CAST(json_extract(line, '$.rating') AS BIGINT) END AS rating,
    CASE WHEN NOT blank AND reason IS NULL THEN json_extract_string(line, '$.review_text') END AS review_text,
    CASE WHEN NOT blank AND reason IS NULL THEN json_extract_string(line, '$.customer_city') END AS customer_city,
    CASE WHEN NOT blank AND reason IS NULL THEN json_extract_string(line, '$.payment_method') END AS payment_method,
    CASE WHEN NOT blank AND reason IS NULL THEN CAST(json_extract_string(line, '$.event_timestamp') AS TIMESTAMPTZ) END AS event_timestamp,
    CASE WHEN NOT blank AND reason IS NULL THEN json_extract_string(line, '$.ingestion_source') END AS ingestion_source
  FROM (
    SELECT *,
      CASE WHEN blank THEN NULL
           WHEN NOT json_valid(line) THEN 'malformed_json'
           WHEN json_type(line) <> 'OBJECT' THEN 'malformed_json'
           WHEN coalesce(json_type(line, '$.event_id'), 'NULL') = 'NULL' THEN 'missing_event_id'
           WHEN NOT ({_TYPE_CHECKS}) THEN 'bad_type'
      END AS reason
    FROM (SELECT *, trim(line, {{{{ws}}}}) = '' AS blank FROM {{lines}})
  )
)"""


def parsed_of(relation: str) -> str:
    """The line classification and parse over any relation with a ``line`` column."""
    return PARSED_LINES_SQL.replace("{lines}", relation)


def expand(text: str) -> str:
    """Substitute the shared fragments; ``{{x_of:rel}}`` applies fragment x to relation rel."""
    text = text.replace("{{parsed_lines}}", parsed_of("event_lines"))
    text = re.sub(r"\{\{parsed_of:(\w+)\}\}", lambda m: parsed_of(m.group(1)), text)
    text = re.sub(r"\{\{(silver_of|facts_of|daily_of):(\w+)\}\}", lambda m: _OF[m.group(1)](m.group(2)), text)
    for token, sql in (
        ("{{scored}}", SCORED_SQL), ("{{capped}}", CAPPED_SQL), ("{{daily}}", daily_of("raw_orders")),
        ("{{facts}}", facts_of("raw_orders")), ("{{silver}}", silver_of("raw_orders")),
    ):
        text = text.replace(token, sql)
    return text.replace("{{ws}}", WS_SQL)


def load(name: str) -> str:
    return expand(resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8"))


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = expand(entry.read_text(encoding="utf-8"))
    return dict(sorted(out.items()))
