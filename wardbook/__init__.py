"""wardbook: hospital admission analytics on Apache Spark.

Cleans and loads a raw admissions feed into a normalised warehouse, models
it as a star schema, checks its integrity, and answers revenue, readmission,
test-result, insurer, length-of-stay and demographic questions, all as
DataFrame functions that Catalyst plans and Spark runs at scale.
"""

__version__ = "0.1.0"
