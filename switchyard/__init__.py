"""switchyard: Spark jobs over the recorded traffic of an LLM API gateway.

The package turns usage feeds, request and application logs, streamed
responses and request archives into reports and repaired datasets.  Every
job is a DataFrame transformation, so Spark plans, partitions and shuffles
the work; nothing is gathered on the driver.

Layout:

* ``sources``   - readers for the raw tables and log formats
* ``functions`` - Column-expression helpers shared by the jobs
* ``operators`` - ``DataFrame -> DataFrame`` building blocks
* ``plans``     - complete jobs that read a folder of tables
* ``streaming`` - Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"
