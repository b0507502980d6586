"""vigilake: a Spark-native bronze/silver/gold lake for notifiable-disease case counts.

The package loads pre-aggregated case counts (annual and monthly, per municipality) into a
layered Parquet lake, cleans and types them, reconciles schemas that differ between
diseases, attaches municipality names, states and regions, and computes the totals,
rankings, audits and time-series reports built on top. Everything is expressed as
DataFrame operations so Catalyst plans it and the cluster executes it.
"""

__all__ = ["spec"]
