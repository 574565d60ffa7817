"""lendspark: Spark-native analytics and batch processing for a lending library's ledger.

The package turns the tables of a lending library (catalog, borrowers, loans, fine payments, staff
sessions and the write-request log) into DataFrame jobs: reports, search, fine assessment, ordered
processing of issue / return / payment requests, bulk master-data changes, integrity checks, audit
trails, snapshots and Structured Streaming versions of the live counters.

Layout:
    sources     typed loading of the table exports, snapshots
    functions   column-level business rules (fines, settings, collation, labels, ids, prefix sums)
    operators   DataFrame operators (views, reports, circulation, master data, integrity, audit, analytics)
    plans       runnable jobs taking (spark, root) and the written nightly / batch jobs
    streaming   Structured Streaming jobs
"""

__version__ = "0.1.0"
