"""rfmlens: customer segmentation of retail invoice lines on Spark.

The library turns raw invoice lines into per-customer Recency, Frequency and
Monetary (RFM) features, scores and named segments, clusters customers with
K-Means and DBSCAN, scores those clusterings, and builds report, lookup and
chart tables. Every operator is a function from DataFrames to DataFrames, so
the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
