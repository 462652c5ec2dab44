"""fillwise: budgeted enrichment of incomplete labelled tables and streams on Spark.

Score how well each feature separates the classes as data drifts, choose which
missing values are worth buying, approve or refuse each purchase against a
running budget, and report the effect on spending and classifier quality.
"""

__version__ = "0.1.0"
