"""Business jobs built from the operators: marketplace reports, demand forecasting and credit scoring.

In each subpackage, ``queries`` contains the entry points, which take a SparkSession and a data
directory. The other modules take and return DataFrames.
"""
