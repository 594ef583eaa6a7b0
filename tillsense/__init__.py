"""tillsense: a retail-orders lakehouse on Apache Spark.

Orders arrive as CSV drops in a landing folder, or as JSON messages from an
event broker. Each order carries the store's sensor reading at order time.
The library loads them into a raw (bronze) layer, keeps one cleaned row per
order (silver), and publishes KPI tables (gold): monthly sales per region,
daily anomaly trends per store, sales with and without anomalies, store
performance tiers and the anomaly-weighted average of store sales. Layout
jobs compact and cluster the gold tables so that point filters skip files.

Everything is written with the DataFrame and Structured Streaming APIs, so
Catalyst plans every step and the work scales with the cluster.
"""

__version__ = "0.1.0"
