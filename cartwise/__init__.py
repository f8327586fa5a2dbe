"""cartwise: retail order analytics on Spark DataFrames.

The library turns raw shop extracts (users, products, orders, order lines and an
order status change feed) into data-quality checks, customer, sales, product and
retention reports. Every analysis is a lazy DataFrame transformation built from
Spark built-ins, so Catalyst prunes columns, pushes filters into the scan and
plans the shuffles.

Packages:
    sources     table schemas and loaders
    functions   column-level helpers: rounding, status scopes, bands
    operators   table-generic building blocks (profiles, shares, top-n, rollups)
    plans       the analyses, one module per theme
    streaming   Structured Streaming jobs over the order table and status feed
    jobs        one entry point per analysis taking (spark, path)
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
