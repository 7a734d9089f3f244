"""careflow: clinical-records analytics on Spark.

Loads patient and encounter tables, rolls encounters up into visits, builds the
OMOP person, observation-period and visit tables, derives features and 30-day
readmission labels, trains and explains MLlib forests, scores batches and
streams, and reports accuracy by month and by demographic group.

Every operator is a function from DataFrames to a DataFrame; I/O sits at the
edges (``careflow.sources``, the writers in ``careflow.operators.ingest`` and
the jobs in ``careflow.plans``).
"""

__version__ = "0.1.0"
