"""Runnable jobs over a folder of tables.

Every function here takes ``(spark, tables_dir)``, reads the Parquet tables it
needs from that folder and returns a DataFrame.  Jobs with side effects write
into a fresh run folder under the store root (see ``corpusflow.session``) and
return what they wrote, read back from storage.
"""
