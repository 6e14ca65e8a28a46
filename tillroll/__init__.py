"""tillroll: purchase, menu and loyalty-membership analytics on Spark.

The library answers questions about a restaurant's purchase log (spend, visits,
first and favourite products, best sellers, behaviour around enrolment and
loyalty points) as lazy Spark DataFrames built from built-in Spark SQL
expressions, so the same code runs on a laptop and on a cluster.

Layout:
  sources    schemas and readers of the input tables
  functions  Column builders (points rules, text cleaning and validation)
  operators  reusable DataFrame operators (weighted bags, dimension joins,
             interval and as-of joins, top-N per group, skew-safe numbering)
  plans      the analyses themselves, each with a reference SQL statement
  streaming  incremental versions that keep result tables current
  jobs       one function per query taking (spark, table_dir)
"""

__version__ = "0.1.0"
