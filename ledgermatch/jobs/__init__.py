"""Ready-made jobs over a folder of payment, bank and catalog tables.

Every function here takes ``(spark, data_dir)``, reads the Parquet tables it needs
from ``data_dir`` and returns a DataFrame.
"""
