"""salesmart: a Spark-native retail sales mart.

Raw order lines delivered as monthly till workbooks are validated per delivery,
cleaned into a typed sales table, split into a star schema with dense
surrogate keys and integrity checks, and summarised by reusable measures and
report queries, all as ordinary Spark DataFrame plans.
"""

__version__ = "0.1.0"
