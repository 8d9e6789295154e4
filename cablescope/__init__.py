"""Cable-network (DOCSIS) telemetry analytics on Spark.

Weekly capacity reports per upstream service group, daily fiber-node health
rankings, topology audits and a near-real-time downstream utilization feed,
all expressed as Spark DataFrame plans over the telemetry tables.

Layout:
    sources/    declared schemas, table readers, landing, CSV and JDBC access
    functions/  reusable column expressions and null-safe join helpers
    operators/  DataFrame -> DataFrame building blocks (filters, aggregations)
    plans/      end-to-end reports built from the operators
    streaming/  Structured Streaming jobs over landed sample files
    sinks/      JSON document output with stable ids
    sql/        reference SQL (DuckDB) stating what reports return, used by the tests
    jobs        one callable per report, taking (spark, tables_dir)

Run a report from the command line with ``python -m cablescope run NAME TABLES_DIR OUT``.
"""

__version__ = "0.1.0"
