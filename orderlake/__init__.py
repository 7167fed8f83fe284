"""orderlake: an order-events analytics lakehouse built on PySpark.

Raw order events (JSONL buffer files or broker messages) are loaded into a
bronze table, cleaned and deduplicated into silver, and modelled into a
product dimension, an order fact table, daily sales KPIs, rule-scored
reviews and reporting views. Every transformation is a DataFrame -> DataFrame
function so Catalyst plans the whole pipeline; I/O stays at the edges.
"""

__all__ = ["session", "schemas"]
