"""Financial planning and consolidation on Spark.

Budgets, cost-center hierarchies, variance, consolidation with intercompany
eliminations, cost allocation, rolling forecasts, intercompany reconciliation
and period close, written as DataFrame operators over typed planning tables.
"""

__version__ = "0.1.0"
