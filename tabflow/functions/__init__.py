"""Column expressions: built from pyspark.sql.functions so they stay inside codegen."""

from tabflow.functions.scalars import *
