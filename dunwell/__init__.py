"""dunwell: debt-collection reporting on Spark.

Reports for a debt-collection business (account ageing, call activity, a
classified payment ledger, a point-in-time month-end pack, dialer talk time
and warehouse checks) built as Spark DataFrame plans over the collection
warehouse and phone-dialer tables.

Layout:
    config      ReportConfig: the run's period, clock, labels and thresholds
    sources     declared table schemas, loading with a schema check, report sinks
    functions   Column -> Column rules (text folding, local time, business rules)
    operators   DataFrame -> DataFrame building blocks (history, first/last per key)
    plans       the reports, each a function of (tables, config)
    streaming   incremental jobs: streaming talk time and call activity, daily upsert
    jobs        every report as a function of (spark, root), root holding <table>.parquet
    __main__    command line: run reports for a period, each into its own folder
"""

from dunwell.config import ReportConfig

__all__ = ["ReportConfig"]
