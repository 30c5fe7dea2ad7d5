"""Clinical-evidence annotation of genomic variant calls on Apache Spark.

The library reads submitted variant files, looks every variant up in a
snapshot of nested clinical-evidence records, flattens the evidence to one
row per variant, submission, condition and label, decides a rule-based
verdict per variant and summarises the result per study, gene and
condition.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL built-ins, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
