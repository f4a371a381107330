"""tessera: batch analytics jobs on Spark DataFrames.

The library lands database tables and delimited files, compares measures across two
periods, ranks records, counts words in titles and review texts, profiles data quality,
rolls review scores up through joined tables and trains random-forest classifiers.
Every job is a lazy DataFrame plan built from Spark SQL and Spark ML; only writes,
catalog DDL, JDBC metadata queries and model fitting run eagerly.
"""

__version__ = "0.1.0"
