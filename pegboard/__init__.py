"""pegboard: supply-planning analytics on Spark.

Versioned demand from production orders and bills of material, first-in
first-out pegging of supply to demand, shortages, sourcing and purchase-order
jobs, and the audits around them, all written as DataFrame jobs.
"""

__version__ = "0.1.0"
