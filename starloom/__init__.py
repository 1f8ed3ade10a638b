"""starloom: a Spark-native sales warehouse.

Raw CRM and ERP feeds are loaded (bronze), cleansed (silver), modelled as a
star schema (gold) and analysed with trend, ranking, share, segmentation and
data-quality jobs.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so Catalyst plans, prunes and pushes down
the whole pipeline.
"""

__version__ = "0.1.0"
