"""The analyses, grouped by theme.

quality     data quality of the users and orders
customers   demographics, segments and conversion
sales       headline figures, trends, statuses and city rankings
products    categories, rating bands, brands and products
retention   repeat purchases, cohorts, gaps and RFM scores
integrity   cross-table checks: references, reconciliation, column profiles
models      trend forecast, churn model and buyer clustering
approx      sketch-based variants for very large tables
maintenance jobs that write tables: ingest, status upsert, dashboards, reports
"""
