"""A PySpark engine for daily stock-price and company-statement analytics.

Delivered price files, workbooks and statements become typed tables; bars
become features (next-close direction, bar-range risk, moving-average trend);
an MLlib random forest predicts the direction; and the dashboard's figures are
plain DataFrame queries. Every operator is a function from DataFrames to a
DataFrame, planned by Catalyst and run on the cluster.
"""

__version__ = "0.1.0"
