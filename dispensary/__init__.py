"""Pharmacy sales, purchasing and inventory analytics on Spark DataFrames.

Subpackages:

* ``sources``   typed reads of the raw tables, conformed snapshots and writers
* ``functions`` column expressions shared by every operator (trimming, number
  and date parsing, id codecs, labels)
* ``operators`` DataFrame-in, DataFrame-out building blocks: reports,
  inventory, invoices, search, sales and purchase posting, master-data edits
* ``plans``     jobs that read a folder of tables, run operators with report
  parameters and return or write the results
* ``streaming`` Structured Streaming forms of the daily sales total and of
  sale and purchase posting
"""

__version__ = "0.1.0"
