"""Drug reimbursement trends on Spark.

``functions`` contains column expressions, ``operators`` and ``models`` contain DataFrame
transformations, ``sources`` handles I/O, and ``plans`` and ``streaming`` compose them into jobs.
"""
