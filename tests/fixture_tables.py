"""A hand-sized shop, small enough to work every answer out by hand.

All rows are made up for the tests. They include times of day, a NULL status,
signup date and rating, an order of an unknown user, a skipped year and two
products that share a name.
"""

import csv
import datetime as dt
import io
from decimal import Decimal

from pyspark.sql import SparkSession

from cartwise.sources.schemas import (
    ORDER_ITEMS_SCHEMA,
    ORDERS_SCHEMA,
    PRODUCTS_SCHEMA,
    STATUS_CHANGES_SCHEMA,
    USERS_SCHEMA,
)

USERS = """user_id,name,email,city,gender,signup_date
1,U1,a@example.com,Alpha,Female,2024-01-10
2,U2,a@example.com,Alpha,Male,2024-01-20
3,U3,c@example.com,Beta,Other,2024-02-01
4,,,Gamma,,2024-02-15
5,U5,,,Female,2024-03-01
6,U6,f@example.com,Beta,Female,
"""

ORDERS = """order_id,user_id,order_date,order_status,total_amount
101,1,2024-01-10 23:59:00,completed,100.00
102,1,2024-01-11 00:01:00,shipped,50.50
103,1,2026-01-05 12:00:00,completed,301.00
104,2,2024-01-27 09:00:00,cancelled,80.00
105,2,2024-01-27 09:00:00,returned,80.00
106,3,2024-05-01 08:00:00,completed,200.00
107,5,2024-02-20 10:00:00,processing,-10.00
108,6,2024-05-02 08:00:00,,40.00
109,99,2024-05-03 08:00:00,shipped,60.00
"""

PRODUCTS = """product_id,product_name,category,brand,rating
1,Lamp,Home,Acme,2.99
2,Lamp,Home,Bolt,3.90
3,Phone,Tech,Acme,3.95
4,Cable,Tech,Bolt,4.40
5,Desk,Home,Acme,4.50
6,Mug,Home,,
"""

ITEMS = """order_id,product_id,quantity,item_total
101,1,1,40.00
101,2,2,60.00
102,2,1,50.50
103,3,1,301.00
104,5,1,80.00
106,4,3,150.00
106,6,1,50.00
109,5,1,60.00
"""

CHANGES = """change_id,order_id,new_status,changed_at,received_at
1,106,processing,2024-05-01 08:10:00,2024-05-01 08:11:00
2,106,shipped,2024-05-02 09:00:00,2024-05-02 09:05:00
2,106,shipped,2024-05-02 09:00:00,2024-05-02 09:05:00
3,108,cancelled,2024-05-03 10:00:00,2024-05-06 10:00:00
4,106,completed,2024-05-04 10:00:00,2024-05-04 10:01:00
5,777,shipped,2024-05-04 11:00:00,2024-05-04 11:02:00
"""


def _parse(value, dtype):
    if value == "":
        return None
    name = dtype.typeName()
    if name == "long" or name == "integer":
        return int(value)
    if name == "decimal":
        return Decimal(value)
    if name == "date":
        return dt.date.fromisoformat(value)
    if name == "timestamp_ntz":
        return dt.datetime.fromisoformat(value)
    return value


def frame(spark: SparkSession, text: str, schema):
    rows = list(csv.DictReader(io.StringIO(text)))
    data = [tuple(_parse(r[f.name], f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


class FixtureTables:
    def __init__(self, spark: SparkSession):
        self.users = frame(spark, USERS, USERS_SCHEMA)
        self.orders = frame(spark, ORDERS, ORDERS_SCHEMA)
        self.products = frame(spark, PRODUCTS, PRODUCTS_SCHEMA)
        self.items = frame(spark, ITEMS, ORDER_ITEMS_SCHEMA)
        self.changes = frame(spark, CHANGES, STATUS_CHANGES_SCHEMA)
