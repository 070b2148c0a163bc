"""ledgerline: retail data jobs written as Spark DataFrame plans.

Three workloads share one package:

* catalog  - profile, clean, de-duplicate and export a scraped product catalog;
* shop     - query a constrained shop database (customers, products, orders,
             items), check its keys, references and value rules, and apply
             batches of orders, sign-ups and stock changes all or nothing;
* sales    - split a flat sales extract into customers, orders and products,
             then rank and summarise customers by sales, in batch or as a stream.

Library functions take DataFrames (or a SparkSession and a data folder) and
return DataFrames; nothing is collected to the Python process except small,
size-bounded values such as quantile cut points or a batch verdict.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
