"""Purchase analytics on Spark DataFrames.

The package turns three snapshots of an online shop -- users, products and
purchase lines -- into the datasets a merchandising team uses every day:
platinum customers, per-product big spenders, the purchase-by-product basket
matrix and the user-by-product recommendation matrix.  It also lands raw API
pages and CSV files into typed tables, loads results into a warehouse table
with key checks, and keeps the main aggregates current as a stream.

Every function builds a lazy DataFrame plan on the caller's session; nothing
is collected to the driver except small, size-bounded values (a product
column domain, a top-k cut value, a scalar threshold).
"""

__all__ = ["operators", "sources", "sinks", "functions", "plans", "streaming"]
