"""End-to-end jobs that write their results: consolidation, import, reconciliation,
forecast, period lock and close, table loads and maintenance.

Each pipeline takes the planning tables, an output folder and a run context,
writes its tables as Parquet under that folder and returns the written tables
read back, so later steps never recompute an earlier step's plan.
"""
