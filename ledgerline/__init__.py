"""ledgerline: Spark jobs that turn an online shop's raw change logs and landed files
into trusted, governed silver and gold datasets.

The library is a set of ``DataFrame -> DataFrame`` functions built from Spark
Column expressions, plus thin job functions of ``(spark, data_dir)`` that read
the bronze tables, run one piece of the pipeline and return its result.

Sub-packages:

* ``sources``   - reading bronze tables, landed files and JSON feeds.
* ``functions`` - Column-level building blocks (text cleanup, masks, parsing).
* ``operators`` - reusable relational operators (latest version per key,
  quality rules, referential checks, change capture, SCD2, graph closure,
  profiling).
* ``plans``     - the pipeline's jobs: silver entities, reports, gold models,
  audits and governance views.
* ``streaming`` - Structured Streaming jobs over landed files and event feeds.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
