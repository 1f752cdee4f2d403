"""keepwise: customer-retention analytics as Spark DataFrame operators.

From raw invoice lines the library cleans the data, reports on sales, scores
customers by recency, frequency and spend, clusters them, forecasts purchases
and lifetime value, trains and explains churn models, and recommends one
action per customer (retain, nurture, monitor or let go).  It also scores new
customers from a table or a stream.

Sub-packages:

* ``sources``   - declared schemas, readers and writers, the model bundle.
* ``functions`` - column-expression helpers (log-gamma, hypergeometric
  series, exact sums) and distributed ranking / quantiles.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"
